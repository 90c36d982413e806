"""Test deduplication and per-key row selection."""

import pytest
from pyspark.sql import functions as F

from starforge.operators.dedupe import (
    drop_exact_duplicates,
    first_per_key,
    last_non_null_per_key,
    last_per_key,
)
from tests.support import (
    create_df,
    physical_plan,
    to_sorted_tuples,
    create_session_with_conf,
)

SCHEMA = "key string, day int, seq int, size int"
ROWS = [
    ("a", 2, 1, 7),
    ("a", 1, 9, None),
    ("a", 2, 3, None),
    (None, 1, 4, 1),
    (None, 1, 5, 2),
]


@pytest.mark.parametrize(
    ("threshold", "is_split"), [("-1", False), ("64k", True), ("1g", False)]
)
def test_every_strategy_drops_exact_duplicates(spark, threshold, is_split):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    )
    df = session.range(30_000).select(F.least("id", F.lit(19_999)).alias("key"))
    deduped_df = drop_exact_duplicates(df, "key")
    assert ("LeftAnti" in physical_plan(deduped_df)) == is_split
    assert sorted(deduped_df.toArrow()["key"].to_pylist()) == list(range(20_000))


def test_first_and_last_per_key_return_entire_rows_including_nulls(spark):
    df = create_df(spark, SCHEMA, ROWS)
    order_by = ["day", "seq"]
    assert to_sorted_tuples(first_per_key(df, ["key"], order_by)) == [ROWS[1], ROWS[3]]
    assert to_sorted_tuples(last_per_key(df, ["key"], order_by)) == [ROWS[2], ROWS[4]]


def test_last_non_null_per_key_skips_nulls(spark):
    latest_df = last_non_null_per_key(
        create_df(spark, SCHEMA, ROWS), ["key"], ["day", "seq"]
    )
    assert to_sorted_tuples(latest_df) == [("a", 7), (None, 2)]
