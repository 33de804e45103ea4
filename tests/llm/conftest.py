from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from candlewake.session import BROADCAST_BYTES_SETTING


@pytest.fixture
def without_broadcasts(spark: SparkSession, configure) -> Iterator[None]:
    """Force shuffle joins to simulate inputs that exceed the broadcast threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set(BROADCAST_BYTES_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_SETTING)
