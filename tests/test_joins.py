"""Tests that lookups choose a join strategy by size and return the same rows with each strategy."""

import pytest
from pyspark.sql import functions as F

from starforge.operators.joins import lookup, resolve_foreign_keys, anti_join
from starforge.operators.skew import is_broadcastable, repartition_for_parallelism
from starforge.workspace import materialize
from tests.support import (
    create_df,
    physical_plan,
    to_sorted_tuples,
    create_session_with_conf,
)

KEYS = [None, 1, 1, 1, 2, 7]
ROWS = [(index, KEYS[index % len(KEYS)]) for index in range(600)]
NAMES = {None: "none", 1: "one", 2: "two", 3: "three"}


@pytest.fixture(params=["spark", "huge"])
def session(request):
    return request.getfixturevalue(request.param)


def test_lookup_preserves_all_rows_and_matches_null_keys(session):
    names_df = create_df(session, "key bigint, name string", NAMES.items())
    joined_df = lookup(create_df(session, "id int, key int", ROWS), names_df, ["key"])
    assert sorted(joined_df.collect()) == [
        (index, key, NAMES.get(key)) for index, key in ROWS
    ]


def test_anti_join_is_null_safe(session):
    names_df = create_df(session, "key int, name string", NAMES.items())
    unmatched_df = anti_join(
        create_df(session, "id int, key int", ROWS), names_df, ["key"]
    )
    assert sorted(unmatched_df.collect()) == [row for row in ROWS if row[1] == 7]


def test_orphan_foreign_keys_are_nulled_without_dropping_rows(session):
    parent_keys_df = create_df(session, "member int", [(1,), (3,)])
    resolved_df = resolve_foreign_keys(
        create_df(session, "id int, key int", ROWS), {"key": parent_keys_df}
    )
    assert sorted(resolved_df.collect()) == [
        (index, 1 if key == 1 else None) for index, key in ROWS
    ]


def test_hot_key_is_redistributed_from_a_single_input_partition(huge):
    skewed_df = huge.range(0, 4000, numPartitions=1).withColumn(
        "key", F.least("id", F.lit(1))
    )
    joined_df = lookup(
        skewed_df, create_df(huge, "key bigint, name string", NAMES.items()), ["key"]
    )
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("name").alias("size"))
        .collect()
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert max(row.size for row in partition_sizes) < 1200


def test_salting_is_independent_of_row_order_for_task_retries(huge):
    def get_partition_assignments(sort_order):
        skewed_df = huge.range(0, 400, numPartitions=2).withColumn(
            "key", F.least("id", F.lit(1))
        )
        names_df = create_df(huge, "key bigint, name string", NAMES.items())
        joined_df = lookup(
            skewed_df.sortWithinPartitions(sort_order).checkpoint(), names_df, ["key"]
        )
        return to_sorted_tuples(joined_df.select("id", "name", F.spark_partition_id()))

    assert get_partition_assignments(F.asc("id")) == get_partition_assignments(
        F.desc("id")
    )


def test_small_batch_prefilters_large_table_with_semi_join_before_shuffle(spark):
    large_df = spark.range(10**9).withColumn("twice", F.col("id") * 2)
    plan = physical_plan(lookup(spark.range(3), large_df, ["id"]))
    assert (
        plan.index("SortMergeJoin")
        < plan.index("BroadcastHashJoin")
        < plan.index("LeftSemi")
    )


def test_wide_rows_are_not_shuffled_to_find_a_few_orphan_keys(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}
    )
    df = session.range(100_000).withColumn("key", F.col("id") + 2)
    resolved_df = resolve_foreign_keys(df, {"key": session.range(100_000)})
    assert "hashpartitioning" not in physical_plan(resolved_df)
    assert to_sorted_tuples(resolved_df.filter(F.col("key").isNull())) == [
        (99_998, None),
        (99_999, None),
    ]


def test_table_of_unknown_size_is_not_broadcastable(spark):
    assert not is_broadcastable(spark.sparkContext.parallelize([(1,)]).toDF("key int"))


def test_repartitions_only_inputs_that_leave_cores_idle(spark):
    single_file_df = materialize(
        spark.range(0, 200_000, numPartitions=1).select(F.rand(0).alias("x"))
    )
    large_df = spark.range(10**12)
    assert (repartition_for_parallelism(single_file_df) is not single_file_df) == (
        spark.sparkContext.defaultParallelism > 2
    )
    assert repartition_for_parallelism(large_df) is large_df
