"""Input size estimation and hot key detection for handling data skew."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.workspace import materialize

# Session config key for the row count at which a hot key is split across multiple tasks.
HOT_KEY_ROWS = "spark.starforge.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 2_000
_SAMPLED_ROWS_PER_HOT_KEY = 20
_MIN_BYTES_PER_TASK = 128 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins. It is huge if the true size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= _get_conf_bytes(
        df, "spark.sql.autoBroadcastJoinThreshold"
    )


def with_size_statistics(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate to get accurate size statistics, unless already broadcastable.

    Spark otherwise estimates an aggregate to be about as large as its input.
    """
    return (
        aggregated_df if is_broadcastable(aggregated_df) else materialize(aggregated_df)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks adaptive query execution would use for a shuffle of this scan."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    advisory_bytes = _get_conf_bytes(
        df, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return min(
        max(cores, math.ceil(size_bytes / advisory_bytes)), get_shuffle_partitions(df)
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that would leave cores idle during expensive per-row work.

    A Parquet row group cannot be split, so a table with few files may get only one scan task per
    file. Large tables are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if size_bytes > cores * _get_conf_bytes(df, "spark.sql.files.maxPartitionBytes"):
        return df
    n_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions) if n_partitions > 2 * len(df.inputFiles()) else df
    )


def find_hot_key_hashes(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """For each set of key columns, map the ``xxhash64`` of each hot key to its sampled row count.

    The output only affects partitioning. A missed key or a hash collision can hurt performance but
    never correctness.
    """
    hot_key_counts: list[dict[int, int]] = [{} for _ in key_sets]
    if not key_sets or is_broadcastable(df):
        return hot_key_counts
    row_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    hashes = F.array(*(F.xxhash64(*keys) for keys in key_sets))
    # Unlike ``sample``, a filter is applied before any expensive key column is computed.
    hot_keys_df = (
        df.filter(F.rand(seed=0) < fraction)
        .select(F.posexplode(hashes).alias("key_set", "hash"))
        .groupBy("key_set", "hash")
        .count()
        .filter(F.col("count") >= row_threshold * fraction)
        .orderBy(F.desc("count"))
    )
    # With N partitions, at most 2 * N keys can each fill half of an average partition.
    for key_set, key_hash, count in hot_keys_df.take(
        2 * get_shuffle_partitions(df) * len(key_sets)
    ):
        hot_key_counts[key_set][key_hash] = count
    return hot_key_counts


def _get_conf_bytes(df: DataFrame, conf_key: str) -> int:
    """Parse a session config value such as ``128m`` or ``-1`` into a byte count."""
    conf_value = df.sparkSession.conf.get(conf_key).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", conf_value).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
