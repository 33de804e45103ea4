"""SQL access to a CSV store.

    price_files   external table with one row per *.csv file under the folder
    price_lines   external table with one row per line of those files
    raw_prices    data lines mapped by position to a declared schema, with each row's source file
    prices        rows with a valid timestamp, along with their symbol
    price_signals every row of prices with its moving averages and crossover flags

None of the five is materialized. A session caches the file listing until both tables are refreshed.
"""

from collections.abc import Collection
from importlib.resources import files
from string import Template

from pyspark.sql import SparkSession

from candlewake.catalog import ensure_namespace, sql_string
from candlewake.files import SharedPath
from candlewake.functions.numbers import NUMBER_PATTERN
from candlewake.functions.symbols import (
    relative_path_sql,
    symbol_from_path_sql,
    unescape_name_sql,
)
from candlewake.functions.times import PLAIN_TIME_PATTERN
from candlewake.operators.segments import segment_rows
from candlewake.operators.signals import Crossover
from candlewake.schemas import OHLCV
from candlewake.sources.csv_files import TEXT_SCHEMA
from candlewake.sources.csv_lines import (
    LINE_OPTIONS,
    LISTING_OPTIONS,
    require_visible_series,
)

# Location of the series files, relative to the CSV store root.
DEFAULT_PREFIX = "data/raw"
# Approximate bytes per line. Converts rows per segment into the size limit for reading a whole file in one task.
_LINE_BYTES = 64


def define_raw_prices(
    spark: SparkSession,
    warehouse: str,
    namespace: str,
    store_root: str,
    prefix: str = DEFAULT_PREFIX,
    symbols: Collection[str] | None = None,
) -> str:
    """Create both external tables and the `raw_prices` view, and return the view's name.

    Recreating the external tables replaces their definitions but keeps the files. A query predicate on
    `symbol` prunes only small files. If `symbols` is given, the views open only those symbols' files.
    """
    ensure_namespace(spark, warehouse, namespace)
    folder = SharedPath(spark, f"{store_root}/{prefix}")
    folder.make_folder()
    require_visible_series(folder)
    _define_text_table(
        spark,
        f"{namespace}.price_files",
        folder,
        LISTING_OPTIONS | {"wholetext": "true"},
    )
    _define_text_table(spark, f"{namespace}.price_lines", folder, LINE_OPTIONS)
    symbol_sql = symbol_from_path_sql("file")
    unescaped_path_sql = f"array_join(transform(split(file, '/'), name -> {unescape_name_sql('name')}), '/')"
    return _define_view(
        spark,
        namespace,
        "raw_prices",
        relative_path=relative_path_sql(str(folder)),
        small_bytes=_LINE_BYTES * segment_rows(spark),
        wanted=(
            "true"
            if symbols is None
            else f"{symbol_sql} IN ({', '.join(map(sql_string, symbols)) or 'NULL'})"
        ),
        file_path=f"{sql_string(f'{prefix}/')} || {unescaped_path_sql}",
        symbol=symbol_sql,
        schema=sql_string(TEXT_SCHEMA),
        numbers=", ".join(f"{_number_sql(name)} AS {name}" for name in OHLCV),
    )


def define_prices(spark: SparkSession, namespace: str) -> str:
    """Create the `prices` view over `raw_prices`, and return its name."""
    return _define_view(
        spark, namespace, "prices", time_pattern=sql_string(PLAIN_TIME_PATTERN)
    )


def define_price_signals(
    spark: SparkSession, namespace: str, short: int = 20, long: int = 50
) -> str:
    """Create the `price_signals` view over `prices`, and return its name. Moving averages allow partial windows."""
    rule = Crossover(short, long, partial=True)
    params = {
        "short": short,
        "long": long,
        "reach": rule.reach,
        "segment_rows": segment_rows(spark),
    }
    # Inline the subquery in both places, because a CTE would block predicate pushdown to the file scan.
    subquery = _render_sql("placed_prices", namespace=namespace, **params)
    return _define_view(
        spark, namespace, "price_signals", placed_prices=subquery, **params
    )


def _define_text_table(
    spark: SparkSession, table: str, folder: SharedPath, options: dict[str, str]
) -> None:
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} owns its data, which replacing its definition would delete"
            )
        spark.sql(f"DROP TABLE {table}")
    options_sql = ", ".join(
        f"{sql_string(name)} {sql_string(value)}" for name, value in options.items()
    )
    spark.sql(
        f"CREATE TABLE {table} (value string) USING text OPTIONS ({options_sql}) LOCATION {sql_string(str(folder))}"
    )


def _define_view(
    spark: SparkSession, namespace: str, name: str, **params: object
) -> str:
    view = f"{namespace}.{name}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS\n{_render_sql(name, namespace=namespace, **params)}"
    )
    return view


def _render_sql(name: str, **params: object) -> str:
    return Template(
        files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    ).substitute(params)


def _number_sql(column: str) -> str:
    cast_sql = f"try_cast({column} AS double)"
    return f"if({column} RLIKE {sql_string(NUMBER_PATTERN)} AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
