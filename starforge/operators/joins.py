"""Null-safe many-to-one joins with skew handling."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from starforge.operators.skew import (
    find_hot_key_hashes,
    is_broadcastable,
    get_shuffle_partitions,
)
from starforge.workspace import run_concurrently, materialize

_SALT_COLUMN = "_salt"
# Salts are hash-partitioned, so too few of them would be spread unevenly across tasks.
_FEWEST_SALTS, _SALTS_PER_TASK = 256, 4


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left_df``."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join ``lookup_df``, whose join keys must be unique. Unmatched rows get nulls."""
    return lookup_all(df, [(lookup_df, on)])


def lookup_all(
    df: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Apply several `lookup` joins. All join keys must already be columns of ``df``.

    Lookup tables under the session's broadcast threshold are broadcast. For the others, hot keys
    are detected in a single pass over ``df`` and salted.
    """
    shuffle_join_keys = {
        index: on
        for index, (lookup_df, on) in enumerate(lookups)
        if not is_broadcastable(lookup_df)
    }
    hot_keys = dict(
        zip(
            shuffle_join_keys, find_hot_key_hashes(df, list(shuffle_join_keys.values()))
        )
    )
    joined_df = df
    for index, (lookup_df, on) in enumerate(lookups):
        if index not in shuffle_join_keys:
            joined_df = join_null_safe(joined_df, F.broadcast(lookup_df), on, "left")
        elif hot_keys[index]:
            joined_df = _salted_lookup(
                joined_df, prefilter_by_keys(lookup_df, df, on), on, hot_keys[index]
            )
        else:
            joined_df = join_null_safe(
                joined_df, prefilter_by_keys(lookup_df, df, on), on, "left"
            )
    return joined_df


def anti_join(left_df: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left_df`` with no null-safe key match in ``right_df``."""
    return join_null_safe(
        left_df, prefilter_by_keys(right_df.select(*on), left_df, on), on, "left_anti"
    )


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large ``df`` to the keys in ``batch_df``, if they are few enough to broadcast.

    Joining a small batch then scans a large stored table without shuffling it.
    """
    keys_df = batch_df.select(*on)
    if is_broadcastable(df) or not is_broadcastable(keys_df):
        return df
    return join_null_safe(df, F.broadcast(keys_df), on, "left_semi")


def resolve_foreign_keys(
    df: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Set orphaned foreign keys to null, keeping their rows.

    ``parent_keys`` maps each foreign key column to a single-column table of distinct keys. If that
    table is large, orphans are first computed from the key column alone. They are usually few
    enough to broadcast, which avoids shuffling the wide rows once per foreign key.
    """

    def plan_lookup(name: str) -> tuple[DataFrame, Column]:
        parent_keys_df = parent_keys[name].toDF(name)
        flag_column = f"_listed_{name}"
        if is_broadcastable(parent_keys_df):
            return (
                parent_keys_df.withColumn(flag_column, F.lit(True)),
                F.col(flag_column).isNotNull(),
            )
        orphans_df = materialize(
            anti_join(df.select(name).distinct(), parent_keys_df, [name])
        )
        return (
            orphans_df.withColumn(flag_column, F.lit(True)),
            F.col(flag_column).isNull(),
        )

    plans = dict(
        zip(parent_keys, run_concurrently(df.sparkSession, plan_lookup, parent_keys))
    )
    joined_df = lookup_all(
        df, [(keys_df, [name]) for name, (keys_df, _) in plans.items()]
    )
    resolved_columns = {
        name: F.when(is_valid, F.col(name)) for name, (_, is_valid) in plans.items()
    }
    return joined_df.withColumns(resolved_columns).select(*df.columns)


def _salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_key_counts: Mapping[int, int],
) -> DataFrame:
    """Left join with salted hot keys, replicating each matching lookup row once per salt.

    Salts are allocated in proportion to row counts, which balances tasks and limits replication.
    A row's salt is derived from its partition ID and first numeric or string non-key column. It
    must be deterministic: a task retried after executor loss must partition its rows the same way.
    """
    n_salts = max(_SALTS_PER_TASK * get_shuffle_partitions(df), _FEWEST_SALTS)
    total_count = sum(hot_key_counts.values())
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in hot_key_counts.items():
        hashes_by_salt_count[1 << (n_salts * count // total_count).bit_length()].append(
            key_hash
        )
    join_key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    salt_count = F.coalesce(
        *(
            F.when(join_key_hash.isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ),
        F.lit(1),
    )
    non_key_columns = [
        field.name
        for field in df.schema
        if field.name not in on
        and isinstance(field.dataType, (NumericType, StringType))
    ]
    salted_df = df.withColumn(
        _SALT_COLUMN,
        F.pmod(F.hash(F.spark_partition_id(), *non_key_columns[:1]), salt_count),
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*on, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )
