"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlewake.plans import (
    backfill,
    backtests,
    models,
    monitoring,
    signals,
    steps,
    stores,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]
