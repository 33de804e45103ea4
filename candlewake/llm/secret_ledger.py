"""Incremental secret scanning across all file versions, deduplicated by content.

Each version's content is a blob addressed by its SHA-256 hash. The ledger is a Parquet table recording which
rule versions each blob has been scanned with, along with their findings. A run scans only the (blob, rule
version) pairs missing from the ledger, then joins the findings back to all paths. Texts are never aggregated:
one representative path per blob is selected by key.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from candlewake.files import SharedPath
from candlewake.llm.documents import text_or_empty
from candlewake.operators.joins import skew_join
from candlewake.session import Scratch, materialize

_FINDINGS_TYPE = "array<struct<rule: string, start: bigint, end: bigint>>"
# Each row records both a scan and its findings, so a partial append still leaves the ledger consistent.
_LEDGER_COLUMNS = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    `group` is the capture group containing the secret, and must end where the match ends. Secrets shorter than
    `min_length` are dropped. `keyword` is a prefilter: texts without it are skipped without running the regex.
    A span covers only the secret, unless `whole_match` extends it to the matched prefix, such as a setting name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keyword: str = ""
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of all the rule's fields, so any edit triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=16, keyword="AKIA"),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Other credential types with publicly documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*-----)?",
        keyword="-----BEGIN",
    ),
    Rule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}", keyword="_"),
    Rule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}", keyword="xox"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}", keyword="eyJ"),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", 1, 3, keyword="://"),
)


class SecretLedger:
    """Scan history persisted at `location`. Stores only the offsets of secrets, never their values."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    ) -> None:
        self._spark = spark
        self._location = location
        self._rules = rules
        SharedPath(spark, location).make_folder()

    def entries(self) -> DataFrame:
        """Return one row per blob scan: `blob`, `rules` (the rule versions applied) and `findings`."""
        return self._spark.read.schema(_LEDGER_COLUMNS).parquet(self._location)

    def scan(
        self, file_versions: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger from the `text` column of `file_versions` and return the secrets found in each row.

        Returns `path_cols` and `secrets`, an array of `start, end, kind` ordered by start and then by rule.
        Offsets are 0-based and measured in code points, and `end` is exclusive.

        A null text is treated as empty and has no secrets. Texts are never truncated. Duplicate rows and rows
        with a null path each get a result. Other columns are ignored, and empty input produces no rows.
        """
        texts = file_versions.select(
            struct(*path_cols).alias("path"), text_or_empty().alias("text")
        )
        texts = texts.withColumn(
            "key", struct("path", xxhash64("text").alias("content"))
        )
        paths = materialize(texts.select("key", _content_hash().alias("blob")))
        with Scratch(self._spark) as scratch:
            pending_scans = scratch.join_side(self._unseen(paths))
            if not pending_scans.isEmpty():
                to_scan = skew_join(texts, pending_scans, ["key"])
                rules = F.filter(self._versions(), lambda _, i: get("due", i)).alias(
                    "rules"
                )
                findings = [
                    _find_secrets(rule, get("due", i))
                    for i, rule in enumerate(self._rules)
                ]
                entries = to_scan.select(
                    _content_hash().alias("blob"),
                    rules,
                    concat(*findings).alias("findings"),
                )
                entries.write.mode("append").parquet(self._location)

        joined = skew_join(
            paths, Scratch(self._spark).join_side(self._secrets()), ["blob"], "left"
        )
        return joined.select(
            "key.path.*", coalesce("secrets", array()).alias("secrets")
        )

    def _versions(self) -> Column:
        return lit([rule.version for rule in self._rules])

    def _unseen(self, paths: DataFrame) -> DataFrame:
        """For each blob with pending rules, return a representative row's `key` and `due`, a mask of those rules."""
        blobs = paths.groupBy("blob").agg(F.min("key").alias("key"))
        scans = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        mask = transform(
            self._versions(),
            lambda version: ~array_contains("seen", version).eqNullSafe(True),
        )
        return (
            blobs.join(scans, "blob", "left")
            .select("key", mask.alias("due"))
            .where(array_contains("due", True))
        )

    def _secrets(self) -> DataFrame:
        """Return the findings of the current rule versions per blob, omitting blobs that have none."""
        findings = self.entries().select("blob", inline("findings"))
        ranked = findings.withColumn(
            "rank", array_position(self._versions(), col("rule")).cast("int")
        )
        spans = array_sort(collect_set(struct("start", "rank", "end")))
        kinds = lit([rule.kind for rule in self._rules])

        def resolve_kind(span: Column) -> Column:
            return span.withField("kind", element_at(kinds, span["rank"])).dropFields(
                "rank"
            )

        return (
            ranked.where("rank > 0")
            .groupBy("blob")
            .agg(transform(spans, resolve_kind).alias("secrets"))
        )


def _content_hash() -> Column:
    return unhex(sha2("text", 256))


def _find_secrets(rule: Rule, is_pending: Column) -> Column:
    """Return the findings of `rule` in `text`, or an empty array if `is_pending` is false.

    Spark returns regex matches without offsets. Splitting on the same pattern gives the text between matches,
    and the cumulative sum of gap and match lengths gives each match's end offset.
    """
    text, pattern = col("text"), lit(rule.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    secrets = regexp_extract_all(text, pattern, rule.group)
    offset_deltas = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: (length(gap) + length(match)).cast("long"),
    )
    spans = zip_with(
        _prefix_sums(offset_deltas),
        matches if rule.whole_match else secrets,
        lambda end, span_text: struct(lit(rule.version), end - length(span_text), end),
    ).cast(_FINDINGS_TYPE)
    masked_spans = zip_with(
        spans,
        secrets,
        lambda span, secret: when(length(secret) >= rule.min_length, span),
    )
    valid_spans = F.filter(masked_spans, lambda span: span.isNotNull())
    rule_applies = is_pending & text.contains(rule.keyword) & text.rlike(rule.pattern)
    return when(rule_applies, valid_spans).otherwise(array().cast(_FINDINGS_TYPE))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, which stays near-linear for texts with many matches."""

    def add_stride(sums: Column, stride: Column) -> Column:
        next_sums = transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )
        return when(stride < size(sums), next_sums).otherwise(sums)

    return aggregate(lit([1 << power for power in range(31)]), values, add_stride)
