"""Approximate aggregations using fixed-size sketches to minimise shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def fingerprint(*columns: str) -> Column:
    """Hash the columns to 64 bits. Unlike plain ``xxhash64``, null positions affect the result."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))


def estimate_distinct_growth(
    df: DataFrame, period_col: str, keys: Mapping[str, Column]
) -> DataFrame:
    """Estimate per-period and cumulative counts of distinct non-null values for each named key.

    One scan builds a HyperLogLog sketch per period and key; running totals merge the sketches.
    """
    sketches = [
        F.hll_sketch_agg(key, _REGISTER_BITS).alias(name) for name, key in keys.items()
    ]
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("key_name").orderBy(period_col)
    )
    return (
        df.groupBy(period_col)
        .agg(F.count("*").alias("n_records"), *sketches)
        .unpivot([period_col, "n_records"], list(keys), "key_name", "sketch")
        .select(
            "key_name",
            period_col,
            "n_records",
            _estimate_cardinality(F.col("sketch")).alias("distinct_in_period"),
            _estimate_cardinality(cumulative_sketch).alias("distinct_so_far"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Count each column's non-null values whose relative frequency is at least ``min_support``.

    A Misra-Gries summary finds at most ``2 / min_support`` candidates per column, and a second scan
    counts only those. All columns must have the same type.
    """
    frequent_items = df.stat.freqItems(list(columns), min_support / 2).first()
    candidates = df.select(
        *(
            F.when(F.col(name).isin(values), F.col(name)).alias(name)
            for name, values in zip(columns, frequent_items)
        )
    )
    return (
        candidates.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_matches"))
        .withColumn(
            "n_rows", F.sum("n_matches").over(Window.partitionBy("column_name"))
        )
        .filter(
            F.col("value").isNotNull()
            & (F.col("n_matches") / F.col("n_rows") >= min_support)
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself, since an unmerged sketch's estimate depends on insertion order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
