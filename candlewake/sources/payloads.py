"""Parse candle feed responses: JSON objects with a status `s` and parallel arrays `t, o, h, l, c, v`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from candlewake.functions.times import MAX_EPOCH_SECONDS, from_epoch_seconds
from candlewake.operators.selection import keep_last, with_column_no_pushdown
from candlewake.schemas import OHLCV

_ARRAY_FIELDS = ("t", *OHLCV)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_EMPTY_JSON_VALUES = ("null", "[]", "{}", '""')


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add `reason` (the validation error, or null if valid) and `candles` (a valid payload's zipped arrays).

    A response with a status other than "ok", or without timestamps, is valid but has no candles.
    Never raises on malformed content. Also supports streaming DataFrames.
    """
    text = col("payload")
    parsed_df = with_column_no_pushdown(
        payloads, "body", coalesce(_parse_typed_body(text), _parse_untyped_body(text))
    )
    arrays = [col(f"body.{name}").alias(name) for name in _ARRAY_FIELDS]
    sizes = [array_size(array) for array in arrays]
    has_bars = ((col("body.s") == "ok") & col("body.has_times")).eqNullSafe(True)
    reason = (
        when(~col("http_status").eqNullSafe(200), "http_error")
        .when(col("body").isNull(), "not_json")
        .when(~has_bars, None)
        .when(arrays_zip(*arrays).isNull(), "missing_array")
        .when(least(*sizes) != greatest(*sizes), "ragged_arrays")
        .when(~col("body.is_well_typed"), "bad_value")
        .when(
            greatest(array_max("body.t"), -array_min("body.t")) > MAX_EPOCH_SECONDS,
            "impossible_time",
        )
    )
    candles = when(has_bars & reason.isNull(), arrays_zip(*arrays))
    return parsed_df.select(
        *payloads.columns, reason.alias("reason"), candles.alias("candles")
    )


def _parse_typed_body(text: Column) -> Column:
    """Parse a body whose arrays, where present, contain only numbers and nulls. This is the common fast path."""

    def build_body(body: Column) -> Column:
        return _build_body_struct(
            body["s"],
            [body[name] for name in _ARRAY_FIELDS],
            array_size(body["t"]) > 0,
            True,
        )

    return _parse_single_json_object(text, "array<double>", build_body)


def _parse_untyped_body(text: Column) -> Column:
    """Parse the arrays as variants, as a fallback that distinguishes an invalid array from malformed JSON."""

    def build_body(body: Column) -> Column:
        arrays = [
            try_variant_get(body[name], "$", "array<double>") for name in _ARRAY_FIELDS
        ]
        return _build_body_struct(
            body["s"], arrays, ~to_json(body["t"]).isin(*_EMPTY_JSON_VALUES), False
        )

    return _parse_single_json_object(text, "variant", build_body)


def _build_body_struct(
    status: Column, arrays: list[Column], has_times: Column, is_well_typed: bool
) -> Column:
    return struct(
        status.alias("s"),
        *[array.alias(name) for array, name in zip(arrays, _ARRAY_FIELDS, strict=True)],
        has_times.alias("has_times"),
        lit(is_well_typed).alias("is_well_typed"),
    )


def _parse_single_json_object(
    text: Column, array_type: str, build_body: Callable[[Column], Column]
) -> Column:
    """Parse `text` and apply `build_body`. Return null unless it is exactly one JSON object matching the schema.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in an array
    with a sentinel as the second item. Anything trailing the object makes the sentinel check fail.
    """
    fields = ", ".join(f"{name} {array_type}" for name in _ARRAY_FIELDS)
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"s":"'), sentinel, lit('"}]}'))
    parsed = from_json(
        wrapped,
        f"items array<struct<s string, {fields}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_body(document: Column) -> Column:
        item = get(document["items"], 0)
        parsed_sentinel = get(document["items"], 1)["s"]
        return when(
            document["corrupt"].isNull()
            & (parsed_sentinel == sentinel)
            & item.isNotNull(),
            build_body(item),
        )

    # Pass the parsed JSON as a lambda argument so it is evaluated once, however often it is referenced.
    return transform(F.array(parsed), extract_body)[0]


def get_invalid_payloads(validated_df: DataFrame) -> DataFrame:
    """Return the deduplicated invalid payloads with their original content and `reason`."""
    return validated_df.where(col("reason").isNotNull()).drop("candles").distinct()


def is_complete(candle: Column) -> Column:
    """Check whether an element of `candles` has a valid timestamp and a non-null close."""
    return from_epoch_seconds(candle["t"]).isNotNull() & candle["c"].isNotNull()


def decode_candles(validated_df: DataFrame) -> DataFrame:
    """Return one bar per complete candle, with its payload metadata and zero-based position `pos`."""
    metadata_cols = ["payload_id", "batch_id", "fetched_at", "symbol"]
    return (
        validated_df.select(
            *metadata_cols, posexplode_outer("candles").alias("pos", "candle")
        )
        .where(is_complete(col("candle")))
        .select(
            *metadata_cols,
            "pos",
            from_epoch_seconds("candle.t").alias("ts"),
            *[f"candle.{n}" for n in OHLCV],
        )
    )


def get_latest_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate by symbol and timestamp, keeping the last occurrence in the latest payload."""
    return keep_last(candles, ["symbol", "ts"], ["payload_id", "pos"])


def get_payload_errors(validated_df: DataFrame) -> DataFrame:
    """Return `symbol, error` for each symbol's first invalid payload."""
    return (
        validated_df.where(col("reason").isNotNull())
        .groupBy("symbol")
        .agg(F.min(struct("payload_id", "reason")).alias("first"))
        .select(
            "symbol",
            format_string("payload %d: %s", "first.payload_id", "first.reason").alias(
                "error"
            ),
        )
    )
