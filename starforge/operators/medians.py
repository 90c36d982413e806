"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import join_null_safe
from starforge.operators.ordering import ROW_INDEX, PARTITION_ID, range_partition


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Compute ``n_values`` and ``median`` of each group's non-null values; null keys form groups.

    A row counts ``weight`` times. For an even count, the two middle values are averaged.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. Here
    value counts are range-partitioned, and only partitions containing a middle value are reread.
    """
    value_counts_df = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).cast("double").alias("_value"))
        .agg(F.sum(weight or F.lit(1)).alias("_count"))
    )
    partitioned_df = range_partition(value_counts_df, [*keys, "_value"])

    group_window = Window.partitionBy(*keys)
    median_partitions_df = (
        partitioned_df.groupBy(*keys, PARTITION_ID)
        .agg(F.sum("_count").alias("_in_slice"))
        .withColumns(
            {
                "_earlier": F.sum("_in_slice").over(group_window.orderBy(PARTITION_ID))
                - F.col("_in_slice"),
                "n_values": F.sum("_in_slice").over(group_window),
            }
        )
        .filter(_contains_median(F.col("_earlier"), F.col("_in_slice")))
    )

    partition_window = Window.partitionBy(*keys, PARTITION_ID).orderBy(ROW_INDEX)
    n_preceding = (
        F.col("_earlier") + F.sum("_count").over(partition_window) - F.col("_count")
    )
    return (
        join_null_safe(
            partitioned_df, median_partitions_df, [*keys, PARTITION_ID], "inner"
        )
        .withColumn("_below", n_preceding)
        .filter(_contains_median(F.col("_below"), F.col("_count")))
        .groupBy(*keys)
        .agg(F.max("n_values").alias("n_values"), F.avg("_value").alias("median"))
    )


def _contains_median(n_preceding: Column, count: Column) -> Column:
    """Return whether ``count`` sorted values at offset ``n_preceding`` include a middle value."""
    return F.col("n_values").between(2 * n_preceding, 2 * (n_preceding + count))
