import pytest

from candlewake.operators.joins import skew_join
from tests.builders import create_df, collect_sorted_rows


@pytest.mark.parametrize(
    ("row_type", "fact_type"),
    [("bigint", "bigint"), ("bigint", "int"), ("smallint", "bigint")],
)
def test_join_keys_match_across_integer_types(spark, row_type, fact_type):
    left_df = create_df(spark, f"id {row_type}", [(None,), (1,), (2,)])
    right_df = create_df(
        spark,
        f"id {fact_type}, fact string",
        [(None, "no id"), (1, "one"), (65_538, "too wide")],
    )
    joined_df = skew_join(left_df, right_df, ["id"], "left")
    assert collect_sorted_rows(joined_df) == [(None, "no id"), (1, "one"), (2, None)]
    assert joined_df.dtypes[0] == ("id", row_type)
