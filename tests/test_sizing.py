"""Test that approximate aggregates stay within their error bounds of the exact results."""

import bisect

import pytest
from pyspark.sql import functions as F

from starforge.operators.sketches import estimate_distinct_growth
from starforge.plans import sizing, sizing_sql
from tests.support import assert_same_rows, require_data_dir, to_sorted_tuples, run_sql


@pytest.fixture(params=["samples", "edge_cases"])
def folder(request, awkward_dir) -> str:
    return awkward_dir if request.param == "edge_cases" else require_data_dir("sf0.1")


def test_distinct_counts_are_within_five_percent(spark, folder):
    estimated = to_sorted_tuples(sizing.approx_dimension_sizes(spark, folder))
    exact = to_sorted_tuples(run_sql(sizing_sql.EXACT_DIMENSION_SIZES, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_distinct_counts_are_unaffected_by_duplicates_order_and_partitioning(spark):
    unique_df = spark.range(0, 60_000, numPartitions=1).withColumn(
        "month", F.length("id")
    )
    duplicated_df = unique_df.union(unique_df).orderBy(F.rand(0)).repartition(5)
    keys = {"key": F.col("id")}
    counts = (
        estimate_distinct_growth(df, "month", keys).drop("n_records")
        for df in (unique_df, duplicated_df)
    )
    assert_same_rows(*counts)


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, folder):
    prices_by_state = dict(to_sorted_tuples(run_sql(sizing_sql.SORTED_PRICES, folder)))
    quantiles = to_sorted_tuples(sizing.approx_price_quantiles(spark, folder))
    assert len(quantiles) == 5 * len(prices_by_state)
    for state, percentile, count, price in quantiles:
        min_rank = bisect.bisect_left(prices_by_state[state], price) + 1
        max_rank = bisect.bisect_right(prices_by_state[state], price)
        tolerance = 0.01 * count + 1
        assert count == len(prices_by_state[state]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
