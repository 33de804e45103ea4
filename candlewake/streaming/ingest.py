"""Streaming ingestion jobs that keep stored prices up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from candlewake.files import SharedPath
from candlewake.operators.incremental import drop_stale_bars
from candlewake.operators.universe import filter_to_symbols
from candlewake.schemas import OHLCV_FIELDS
from candlewake.session import materialized
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.quarantine import Quarantine
from candlewake.sinks.versioned_table import Progress, Snapshot, VersionedTable
from candlewake.sources.csv_files import parse_prices_by_position
from candlewake.sources.csv_lines import require_visible_series, stream_lines
from candlewake.sources.payloads import validate_payloads, decode_candles
from candlewake.streaming.micro_batches import foreach_batch_idempotent


def update_store(
    payloads: DataFrame, store: BarStore, symbols: DataFrame, quarantine: Quarantine
) -> DataStreamWriter:
    """Upsert the tracked symbols' candles as payloads arrive. Invalid payloads are quarantined individually.

    Each stored bar records its payload ID, so a late-arriving older payload never overwrites newer data.
    """

    def upsert_batch(
        validated_df: DataFrame, base: Snapshot, progress: Progress
    ) -> None:
        quarantine.add(validated_df)
        incoming_df = decode_candles(filter_to_symbols(validated_df, symbols)).drop(
            "batch_id", "fetched_at"
        )
        existing_df = store.read(base, store.partitions_of(incoming_df))
        with materialized(
            store.spark, drop_stale_bars(incoming_df, existing_df)
        ) as updates_df:
            store.upsert(base, updates_df, progress=progress)

    # Each batch is written to scratch storage, so keep the raw text only where the quarantine needs it.
    invalid_payload = when(col("reason").isNotNull(), col("payload"))
    return foreach_batch_idempotent(
        validate_payloads(payloads).withColumn("payload", invalid_payload),
        store,
        upsert_batch,
    )


class PriceLog:
    """An append-only table of bars, ingested exactly once from each series file that lands in a CSV folder."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._prices = VersionedTable(
            spark,
            location,
            f"symbol string, ts timestamp_ntz, {OHLCV_FIELDS}",
            ["symbol"],
        )

    def read(self) -> DataFrame:
        return self._prices.read()

    def follow(self, folder: str) -> DataStreamWriter:
        source_path = SharedPath(self._prices.spark, folder)
        require_visible_series(source_path)

        def parse_batch(lines: DataFrame) -> DataFrame:
            require_visible_series(source_path)
            return parse_prices_by_position(lines).where(col("symbol").isNotNull())

        def append_batch(bars: DataFrame, base: Snapshot, progress: Progress) -> None:
            self._prices.append(base, bars, progress)

        return foreach_batch_idempotent(
            stream_lines(self._prices.spark, folder),
            self._prices,
            append_batch,
            prepare=parse_batch,
        )
