"""The batch jobs from a command line or a scheduler."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlewake.files import SharedPath
from candlewake.jobs import backfill, maintenance, publish, update, views
from candlewake.operators.incremental import plan_fetch_requests
from candlewake.operators.signals import DEFAULT_RULE, Crossover
from candlewake.plans.registry import all_plans
from candlewake.session import build_session
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.csv_store import write_csv_series
from candlewake.sinks.documents import write_summaries
from candlewake.sinks.reports import write_report
from candlewake.sinks.signal_table import SignalTable
from candlewake.sources.csv_files import read_series
from candlewake.sources.history import HistoryRange
from candlewake.sources.tables import MarketTables

_OPTIONS = {
    "plan": {
        "choices": sorted(all_plans()),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
    "--data": {"required": True, "help": "folder of the landed tables"},
    "--symbols": {"help": "comma-separated symbols to track in place of the watchlist"},
    "--store": {"required": True, "help": "location of the store"},
    "--csv": {
        "action": "store_true",
        "help": "the store is a folder of SYMBOL.csv files",
    },
    "--csv-folder": {"required": True, "help": "folder of SYMBOL.csv files"},
    "--prefix": {
        "default": views.DEFAULT_PREFIX,
        "help": "folder of the series below the store",
    },
    "--report": {"required": True, "help": "new folder for the run's JSON report"},
    "--rejects": {"required": True, "help": "location of the table of rejected lines"},
    "--warehouse": {"required": True, "help": "folder in which namespaces are created"},
    "--namespace": {"default": "market"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time of the run, in UTC unless it has a zone; default now",
    },
    "--period": {
        "default": HistoryRange.period,
        "help": "how far back to load, such as 2y, 6mo or 30d",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "help": "load from this time on, in place of a period",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "help": "load up to but not including this time, in place of a period",
    },
    "--resolution": {
        "default": "D",
        "help": "of the bars to request: D, W, M or a number of minutes",
    },
    "--past-the-mark": {
        "action": "store_true",
        "help": "take only bars after each symbol's last stored time",
    },
    "--table": {"default": "signals", "help": "name of the signal table"},
    "--folder": {
        "help": "folder for the SYMBOL_summary.json files; by default the store's own"
    },
    "--short": {"type": int, "default": DEFAULT_RULE.short},
    "--long": {"type": int, "default": DEFAULT_RULE.long},
    "--lookback": {"type": int, "default": publish.DEFAULT_LOOKBACK},
    "--skip-published": {
        "action": "store_true",
        "help": "do not append bars that the table has already",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, and print the totals of its report if it has one."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    has_report = "report" in args
    if has_report and SharedPath(spark, f"{args.report}/symbols").exists():
        raise SystemExit(f"{args.report} holds a report already")
    args.job(spark, args)
    if has_report:
        print(SharedPath(spark, f"{args.report}/run.json").read_text())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        job: Callable[[SparkSession, argparse.Namespace], None], options: str
    ) -> None:
        sub = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        for option in options.split():
            sub.add_argument(option, **_OPTIONS[option])

    tracked = "--data --symbols --store --csv"
    command(_backfill, f"{tracked} --report --as-of --period --start --end")
    command(_requests, f"{tracked} --as-of --resolution --output")
    command(_update, f"{tracked} --report --past-the-mark --as-of")
    rule = "--short --long"
    command(
        _publish,
        f"{tracked} --report --warehouse --namespace --table --as-of {rule} --lookback --skip-published",
    )
    command(_summaries, f"{tracked} --folder")
    command(_views, f"--store --prefix --symbols --warehouse --namespace {rule}")
    command(_migrate, "--csv-folder --store --rejects --report")
    command(_export, "--store --csv-folder")
    command(_compact, "--store")
    command(_run, "plan --data --output")
    return parser


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the tracked symbols' series with their history downloads."""
    inputs = _symbols(spark, args), MarketTables(spark, args.data).history_frames
    period = HistoryRange(_run_time(args), args.start, args.end, args.period)
    if args.csv:
        report = backfill.backfill_csv_store(args.store, *inputs, period)
    else:
        report = backfill.backfill_store(BarStore(spark, args.store), *inputs, period)
    write_report(report, args.report, backfill.backfill_failed())


def _requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Plan each tracked symbol's next feed request from what the store holds."""
    inputs = (
        _symbols(spark, args),
        MarketTables(spark, args.data).aliases,
        _read_stored_bars(spark, args),
    )
    _write_or_show(
        plan_fetch_requests(*inputs, _run_time(args), args.resolution), args.output
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the landed feed responses into the store."""
    inputs = (
        spark,
        args.store,
        _symbols(spark, args),
        MarketTables(spark, args.data).payloads,
    )
    mark_time = _run_time(args) if args.past_the_mark else None
    if args.csv:
        write_report(
            update.update_csv_store(*inputs, mark_time),
            args.report,
            col("error").isNotNull(),
        )
    else:
        update.run_update(*inputs, args.report, mark_time)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each tracked symbol's latest signal to the signal table."""
    table = SignalTable(spark, args.warehouse, args.namespace, args.table)
    rule = Crossover(args.short, args.long)
    publisher = publish.Publisher(
        table, _symbols(spark, args), rule, args.lookback, args.skip_published
    )
    if args.csv:
        report = publisher.publish_latest_from_csv(args.store, _run_time(args))
    else:
        report = publisher.publish_latest(
            BarStore(spark, args.store).read(), _run_time(args)
        )
    write_report(report, args.report, publish.publish_failed())


def _summaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one JSON summary for each tracked symbol of the store."""
    summaries = maintenance.summarize_symbols(
        _symbols(spark, args), _read_stored_bars(spark, args)
    )
    write_summaries(summaries, args.folder or args.store)


def _views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Define the SQL views over a CSV store in the session's catalog."""
    symbols = None if args.symbols is None else args.symbols.split(",")
    views.define_raw_prices(
        spark, args.warehouse, args.namespace, args.store, args.prefix, symbols
    )
    views.define_prices(spark, args.namespace)
    views.define_price_signals(spark, args.namespace, args.short, args.long)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a CSV store into a bar store."""
    report = maintenance.migrate_csv_store(
        args.csv_folder, BarStore(spark, args.store), args.rejects
    )
    write_report(report, args.report, col("loaded") == 0)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a bar store as one CSV series per symbol."""
    write_csv_series(BarStore(spark, args.store).read(), args.csv_folder)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a bar store with one complete bar per symbol and time, and print the folders it no longer needs."""
    store = BarStore(spark, args.store)
    maintenance.compact_store(store)
    print("\n".join(store.obsolete_folders()))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made plans on a folder of tables."""
    _write_or_show(all_plans()[args.plan](spark, args.data), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _read_stored_bars(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return read_series(spark, args.store, _symbols(spark, args)).withColumnRenamed(
            "row_no", "seq"
        )
    return BarStore(spark, args.store).read()


def _symbols(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.symbols is None:
        return MarketTables(spark, args.data).watchlist
    return spark.tvf.explode(lit(args.symbols.split(","))).toDF("symbol")


def _run_time(args: argparse.Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)
