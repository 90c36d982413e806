"""Deduplication and per-key row selection. Rows are reduced map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.skew import is_broadcastable, repartition_for_parallelism
from starforge.workspace import materialize


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, assuming rows that share a key are identical.

    If the duplicate keys are few enough to broadcast, only their rows are shuffled.
    """
    if is_broadcastable(df):
        return df.dropDuplicates([key])
    duplicate_keys_df = materialize(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if not is_broadcastable(duplicate_keys_df):
        return df.dropDuplicates([key])
    unique_df = repartition_for_parallelism(df).join(
        F.broadcast(duplicate_keys_df), key, "left_anti"
    )
    duplicates_df = df.join(F.broadcast(duplicate_keys_df), key, "left_semi")
    return unique_df.unionByName(duplicates_df.dropDuplicates([key]))


def first_seen(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Return each distinct value of ``columns`` with its lowest ``order``. Nulls compare equal."""
    return df.groupBy(*columns).agg(F.min(order).alias(order))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order``, plus any aggregates over all its rows."""
    return _aggregate_per_key(F.min_by, df, keys, order, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order``, plus any aggregates over all its rows."""
    return _aggregate_per_key(F.max_by, df, keys, order, aggregates)


def last_non_null_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's last non-null value per value column, plus any aggregates over its rows."""
    last_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias(name)
        for name in df.columns
        if name not in (*keys, *order)
    )
    return df.groupBy(*keys).agg(*last_values, *aggregates)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return each key's first ``limit`` rows, numbered from 1 in ``rank_column``.

    Spark pushes a limit of up to 1,000 into each map task, so few rows of a hot key are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def _aggregate_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    aggregated_df = df.groupBy(*keys).agg(
        agg_fn(payload, sort_key).alias("_row"), *aggregates
    )
    aggregate_columns = aggregated_df.columns[len(keys) + 1 :]
    original_columns = (name if name in keys else f"_row.{name}" for name in df.columns)
    return aggregated_df.select(*original_columns, *aggregate_columns)
