"""Builders for small input DataFrames. All symbols, prices and responses in the tests are synthetic."""

import json
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewake import schemas

# Symbols that are edge cases for file systems, partition discovery or URI decoding.
AWKWARD_SYMBOLS = [
    *(
        "EX:PAIR",
        "BRK.B",
        "^IDX",
        "A+B",
        "FX=X",
        "0700",
        "A B",
        " PAD",
        "ÅLAND",
        "Case",
        "CASE",
    ),
    *("", "_HID", ".DOT", "..", "A/B", "%41", "50%", "A%20B", "[X]*", "Q'T"),
]


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_row(row: tuple, rel: float) -> tuple:
    """Wrap the row's floats in `pytest.approx` with relative tolerance `rel`."""
    return tuple(
        pytest.approx(value, rel=rel) if isinstance(value, float) else value
        for value in row
    )


def day(day_number: float | None) -> datetime | None:
    """Convert a day number to a timestamp. Day 1 is Monday, 2024-01-01."""
    return (
        None
        if day_number is None
        else datetime(2024, 1, 1) + timedelta(days=day_number - 1)
    )


def bars(spark: SparkSession, entries) -> DataFrame:
    """Build bars from `(symbol, day number, close)` tuples listed in arrival order."""
    rows = [
        (seq, symbol, day(day_number), c, c, c, c, 1.0)
        for seq, (symbol, day_number, c) in enumerate(entries)
    ]
    return create_df(spark, schemas.BARS_SCHEMA, rows)


def make_daily_bars(spark: SparkSession, **closes) -> DataFrame:
    """Build one daily series per `symbol=closes` keyword argument, starting on day 1."""
    return bars(
        spark,
        [
            (symbol, n, c)
            for symbol, values in closes.items()
            for n, c in enumerate(values, 1)
        ],
    )


def random_walk(seed: int, length: int, step: float = 0.02) -> list[float]:
    return np.round(
        100 * np.exp(np.random.default_rng(seed).normal(0, step, length).cumsum()), 2
    ).tolist()


def watchlist(spark: SparkSession, *symbols: str) -> DataFrame:
    return create_df(spark, schemas.WATCHLIST_SCHEMA, [(symbol,) for symbol in symbols])


def make_candle_payload(*entries) -> str:
    """Build a valid JSON response from `(day number, close)` pairs."""
    timestamps = [
        int((day(day_number) - datetime(1970, 1, 1)).total_seconds())
        for day_number, _ in entries
    ]
    return json.dumps(
        {"s": "ok", "t": timestamps}
        | dict.fromkeys(schemas.OHLCV, [close for _, close in entries])
    )


def payloads(spark: SparkSession, entries, first_id: int = 1) -> DataFrame:
    """Build responses from `(symbol, body)` or `(symbol, body, batch_id)` tuples listed in arrival order."""
    rows = [
        (payload_id, symbol, batch[0] if batch else 1, day(payload_id), 200, body)
        for payload_id, (symbol, body, *batch) in enumerate(entries, first_id)
    ]
    return create_df(spark, schemas.PAYLOADS_SCHEMA, rows)


def minute(offset: float | None) -> datetime | None:
    return None if offset is None else day(1) + timedelta(minutes=offset)


def ticks(spark: SparkSession, entries) -> DataFrame:
    """Build trades from `(tick_id, feed_symbol, minute traded, price, minute received)` tuples."""
    rows = [
        (tick_id, symbol, minute(traded_at), price, 1.0, minute(received_at))
        for tick_id, symbol, traded_at, price, received_at in entries
    ]
    return create_df(spark, schemas.TICKS_SCHEMA, rows)
