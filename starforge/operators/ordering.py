"""Order-dependent operations that avoid a window over an entire table or hot key.

Rows are range-partitioned into consecutive ranges of about one task's size. Results are computed
within each partition and then adjusted using a summary with one row per partition.
"""

import itertools
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import join_null_safe
from starforge.workspace import materialize

PARTITION_ID = "_slice"
ROW_INDEX = "_place"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
_ROWS_PER_FINE_PARTITION = 20_000


def range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows and add their `PARTITION_ID` and `ROW_INDEX` within it, both zero-based.

    Partition boundaries come from sampling, so the result is materialised to keep them stable.
    """
    position_columns = {
        PARTITION_ID: F.spark_partition_id(),
        ROW_INDEX: row_index_in_partition(),
    }
    return materialize(rows.orderBy(*order).withColumns(position_columns))


def add_row_numbers(
    rows: DataFrame, order: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_column`` with consecutive row numbers beginning at ``start``."""
    partitioned_df = range_partition(rows, order)
    row_number = (
        partition_offset(dict(partitioned_df.groupBy(PARTITION_ID).count().collect()))
        + F.col(ROW_INDEX)
        + start
    )
    return partitioned_df.select(row_number.alias(output_column), *rows.columns)


def row_index_in_partition() -> Column:
    """Return a zero-based index within the partition, counting only rows it is evaluated for."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def partition_offset(totals: Mapping[int, int]) -> Column:
    """Sum the ``totals`` of all partitions before a row's `PARTITION_ID`, without a join."""
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets = list(itertools.accumulate(ordered_totals, initial=0))
    return F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col(PARTITION_ID)]


def get_first_rows(
    rows: DataFrame, order: str, limit: int, output_column: str
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1 in a prepended ``output_column``."""
    row_number = F.row_number().over(Window.orderBy(order))
    return rows.orderBy(order).limit(limit).select(row_number.alias(output_column), "*")


def with_neighbours(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add an ``_around`` struct with each row's position and lag/lead values within its key.

    It holds the one-based ``position``, the group's ``size``, and the ``previous`` and ``next``
    row's ``value``. Each key is handled by one task; see `with_neighbours_sliced` for hot keys.
    """
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(*order)
    window_values = F.struct(
        F.row_number().over(ordered_window).cast("bigint").alias("position"),
        F.count("*").over(group_window).alias("size"),
        F.lag(value).over(ordered_window).alias("previous"),
        F.lead(value).over(ordered_window).alias("next"),
    )
    return rows.withColumn("_around", window_values)


def with_neighbours_sliced(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Compute the same result as `with_neighbours`, splitting hot keys across partitions."""
    # Ranges are assigned to tasks by hash, so load balances only if each task gets many small ones.
    subpartition_id = F.struct(
        PARTITION_ID,
        F.floor(F.col(ROW_INDEX) / _ROWS_PER_FINE_PARTITION).alias("piece"),
    )
    partitioned_df = range_partition(rows, [*keys, *order]).withColumn(
        PARTITION_ID, subpartition_id
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(PARTITION_ID)
    partition_stats_df = partitioned_df.groupBy(*keys, PARTITION_ID).agg(
        F.count("*").alias("_rows"),
        F.min_by(value, ROW_INDEX).alias("_first"),
        F.max_by(value, ROW_INDEX).alias("_last"),
    )
    boundaries_df = partition_stats_df.select(
        *keys,
        PARTITION_ID,
        (F.sum("_rows").over(ordered_window) - F.col("_rows")).alias("_earlier"),
        F.sum("_rows").over(group_window).alias("_size"),
        F.lag("_last").over(ordered_window).alias("_before"),
        F.lead("_first").over(ordered_window).alias("_after"),
    )
    local_df = with_neighbours(
        partitioned_df, [*keys, PARTITION_ID], [ROW_INDEX], value
    )
    position, size, previous_value, next_value = (
        F.col("_around")[field] for field in ("position", "size", "previous", "next")
    )
    window_values = F.struct(
        (F.col("_earlier") + position).alias("position"),
        F.col("_size").alias("size"),
        F.when(position == 1, F.col("_before"))
        .otherwise(previous_value)
        .alias("previous"),
        F.when(position == size, F.col("_after")).otherwise(next_value).alias("next"),
    )
    joined_df = join_null_safe(local_df, boundaries_df, [*keys, PARTITION_ID], "inner")
    return joined_df.select(*rows.columns, window_values.alias("_around"))
