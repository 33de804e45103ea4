"""Parsing and arithmetic for `timestamp_ntz` values. All results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    floor,
    hour,
    lit,
    minute,
    substring_index,
    trim,
    trunc,
    unix_seconds,
    weekday,
    when,
)

from candlewake.functions.numbers import as_column

# Accepted formats: yyyy-M-d, then H:m:s, then Z or an offset. A plain cast would even accept "2024".
_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_CLOCK = r"\d\d?:\d\d?:\d\d?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
PLAIN_TIME_PATTERN = rf"^ *{_DATE}(?: {_CLOCK})? *\z"
_ZONELESS_PATTERN = rf"^ *{_DATE}(?:[ T]{_CLOCK})? *\z"
_ZONED_PATTERN = rf"^ *{_DATE}[ T]{_CLOCK}{_ZONE} *\z"

_EPOCH = datetime(1970, 1, 1)
# Spark stores timestamps as 64-bit microseconds. Leave a one-day margin for time zone offsets.
MAX_EPOCH_SECONDS = 2**63 // 10**6 - 86_400
_MINUTES_PER_DAY = 24 * 60


def time_literal(value: datetime | date) -> Column:
    """Create a `timestamp_ntz` literal in UTC. Naive values are assumed to be UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.replace(tzinfo=None) - value.utcoffset()
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_plain_time(text: Column | str) -> Column:
    """Parse `yyyy-M-d H:m:s`, or `yyyy-M-d` as midnight. Return null for any other format."""
    return when(
        as_column(text).rlike(PLAIN_TIME_PATTERN), trim(text).try_cast("timestamp_ntz")
    )


def parse_wall_clock(text: Column | str) -> Column:
    """Parse a timestamp as wall-clock time, ignoring any time zone. Return null for invalid input."""
    is_well_formed = as_column(text).rlike(f"{_ZONELESS_PATTERN}|{_ZONED_PATTERN}")
    return when(is_well_formed, trim(text).try_cast("timestamp_ntz"))


def parse_utc_time(text: Column | str) -> Column:
    """Parse a timestamp and convert it to UTC, assuming UTC if it has no time zone. Return null for invalid input."""
    text = as_column(text)
    utc_ts = _from_epoch_seconds(unix_seconds(trim(text).try_cast("timestamp")))
    naive_ts = when(text.rlike(_ZONELESS_PATTERN), trim(text).try_cast("timestamp_ntz"))
    return naive_ts.when(text.rlike(_ZONED_PATTERN), utc_ts)


def format_time(ts: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring_index(as_column(ts).cast("string"), ".", 1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")


def to_epoch_seconds(ts: Column | str) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down."""
    return floor(seconds_between(time_literal(_EPOCH), ts)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp, or null if outside Spark's range (about +/-290,000 years)."""
    seconds = as_column(seconds)
    return when(
        seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        _from_epoch_seconds(seconds),
    )


def _from_epoch_seconds(seconds: Column) -> Column:
    return time_literal(_EPOCH) + expr("INTERVAL 1 SECOND") * seconds


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing `ts`, as a date."""
    day = as_column(ts).cast("date")
    return date_sub(day, weekday(day))


def period_start(ts: Column | str, resolution: str) -> Column:
    """Truncate `ts` to the start of its period: "D", "W", "M", or a number of minutes aligned to midnight."""
    day = as_column(ts).cast("date")
    if resolution == "D":
        return day.cast("timestamp_ntz")
    if resolution == "W":
        return week_start(day).cast("timestamp_ntz")
    if resolution == "M":
        return trunc(day, "month").cast("timestamp_ntz")
    if not resolution.isdecimal() or not 0 < int(resolution) <= _MINUTES_PER_DAY:
        raise ValueError(
            f"resolution must be D, W, M or the minutes of at most a day, not {resolution!r}"
        )
    minute_of_day = hour(ts) * 60 + minute(ts)
    return day.cast("timestamp_ntz") + expr("INTERVAL 1 MINUTE") * (
        minute_of_day - minute_of_day % int(resolution)
    )
