"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from candlewake.llm.documents import text_or_empty
from candlewake.llm.words import (
    Words,
    lengths_to_offsets,
    to_byte_buffer,
    iter_chunks,
    segment_ids,
    segment_positions,
)

_ID_BYTES = 4
_WORD_CACHE_SIZE = 750_000
_LATIN_CHARS = [chr(code) for code in range(0x21, 0x250)]


def tokenize(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split into pieces of `max_length` tokens (the last may be shorter).

    `tokenizer_file` uses the `tokenizers` library format and only needs to exist on the driver. Returns
    `doc_id`, `piece` (0-based), `start` (token offset within the document), `length` and `ids`
    (little-endian unsigned 32-bit integers).

    A null or empty text produces one piece containing only `eos_id`. Duplicate rows and rows with a null id
    each get their own pieces. Other columns are ignored, and empty input produces no rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches):
            encoder = (
                _Encoder(tokenizer_broadcast.value) if encoder is None else encoder
            )
            ids_with_eos = pc.binary_join_element_wise(
                encoder.encode(chunk["text"]), _pack_ids([eos_id]), b""
            )
            yield _split_into_pieces(chunk["doc_id"], ids_with_eos, max_length)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, max_length: int
) -> pa.RecordBatch:
    data, byte_offsets = to_byte_buffer(encoded)
    token_counts = np.diff(byte_offsets) // _ID_BYTES
    piece_offsets = lengths_to_offsets(-(-token_counts // max_length))
    doc_indices = segment_ids(piece_offsets)
    piece_indices = segment_positions(piece_offsets)
    starts = piece_indices * max_length
    lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
    offsets = (lengths_to_offsets(lengths) * _ID_BYTES).astype(np.int32)
    ids = pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        lengths,
        ids,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


class _Encoder(dict[str, bytes]):
    """Encodes texts as packed token ids, caching by word where possible.

    If the tokenizer splits on whitespace and discards it, a word's ids do not depend on its context. In that
    case each task caches the words it has seen and only needs to encode about a tenth of all words.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        probe = " It's  a\tprobe,\r\n\v\fof 2 lines. "
        self._by_word = self._whole(probe) == b"".join(map(self._whole, probe.split()))
        self._spelling = self._letter_spellings() if self._by_word else {}
        self._letters = frozenset(map(chr, self._spelling))
        self._marks = {
            char
            for char in ".,;:!?"
            if self._whole(f"ab{char}") == self._whole("ab") + self._whole(char)
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(map(self._whole, texts.to_pylist()), pa.binary())
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        words = Words.of(texts)
        ids = pa.array(
            [self[word] for word in words.vocabulary.to_numpy(zero_copy_only=False)],
            pa.binary(),
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.bounds, ids.take(words.codes)), b""
        )

    def __missing__(self, word: str) -> bytes:
        """Encode and cache a word.

        Words made of plain letters skip normalization and pre-tokenization, which cost more than the model itself.
        """
        if self._letters.issuperset(word):
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ]
            )
        elif (
            len(word) > 1
            and word[-1] in self._marks
            and self._letters.issuperset(word[:-1])
        ):
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _letter_spellings(self) -> dict[int, str]:
        """Map each Latin letter's code point to its normalized form, excluding letters that split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(token.content.isalpha() for token in added_tokens)
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        normalized = {
            char: "".join(pre_tokenize(char)) for char in _LATIN_CHARS if char.isalpha()
        }
        return {
            ord(char): form
            for char, form in normalized.items()
            if pre_tokenize(f"a{char}a") == [f"a{form}a"]
        }


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
