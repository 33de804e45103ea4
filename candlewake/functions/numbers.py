"""Price parsing and comparison. Missing values are always null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, rint, when

# Prices are compared in whole ticks, at a precision of eight decimal places.
TICKS_PER_UNIT = 1e8

# A decimal with optional sign and exponent. A plain cast would also accept "1d", "0x1p3" or "inf".
NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for either infinity and for NaN, which Spark orders above infinity. Nulls are preserved."""
    return F.abs(value) < math.inf


def is_price(value: Column | str) -> Column:
    """Return true for a finite, positive number. Both bounds support Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null.

    Modulo infinity preserves finite numbers and turns the rest into NaN, evaluating `value` only once.
    """
    return nan_to_null(as_column(value) % math.inf)


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def parse_number(text: Column | str) -> Column:
    """Parse a string as a finite number, ignoring surrounding spaces. Return null for anything else."""
    text = as_column(text)
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def same_price(left: Column | str, right: Column | str) -> Column:
    """Check whether two prices are equal when rounded to eight decimal places."""
    return rint(as_column(left) * TICKS_PER_UNIT) == rint(
        as_column(right) * TICKS_PER_UNIT
    )


def clip(value: Column | str, limit: float) -> Column:
    """Clip the value to `[-limit, limit]`, preserving nulls."""
    value = as_column(value)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
