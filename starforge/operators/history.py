"""Change tracking: SCD Type 2 validity periods, upserts and snapshot diffs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.ordering import with_neighbours, with_neighbours_sliced
from starforge.operators.skew import find_hot_key_hashes

_LagLeadFn = Callable[[DataFrame, Sequence[str], Sequence[str], str], DataFrame]


def build_validity_periods(
    df: DataFrame, key: str, order: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_columns`` into validity periods.

    The first ``order`` column is the timestamp. Each period has ``version_no`` from 1,
    ``valid_from``, ``valid_to`` (null for the current version), ``n_records`` and the tracked
    values. Non-skewed keys need a single shuffle; hot keys are split across tasks and merged.
    """
    states_df = df.select(key, *order, F.struct(*tracked_columns).alias("_state"))
    (hot_hashes,) = find_hot_key_hashes(states_df, [[key]])
    if not hot_hashes:
        return _build_periods(states_df, key, order, with_neighbours)
    is_hot = F.xxhash64(key).isin(*hot_hashes)
    non_skewed_df = _build_periods(
        states_df.filter(~is_hot), key, order, with_neighbours
    )
    return non_skewed_df.unionByName(
        _build_periods(states_df.filter(is_hot), key, order, with_neighbours_sliced)
    )


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``. Both need the same columns and a unique ``key``.

    ``outcome`` marks each row as ``inserted``, ``updated``, ``unchanged`` (identical update)
    or ``untouched`` (no matching update).
    """
    old, new = F.col("_old"), F.col("_new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        _join_snapshots(target_df, updates_df, key)
        .select(key, F.coalesce(new, old).alias("_row"), outcome.alias("outcome"))
        .select(key, "_row.*", "outcome")
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two snapshots, each with a unique ``key``.

    ``change`` is ``added``, ``removed`` or ``changed``. For changed rows, ``changed_columns`` lists
    the columns of ``old_df`` that differ. Comparisons are null-safe.
    """
    value_columns = [name for name in old_df.columns if name != key]
    old, new = F.col("_old"), F.col("_new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_names = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in value_columns
    )
    changed_columns = F.when(change_type == "changed", F.concat_ws(",", *changed_names))
    return (
        _join_snapshots(old_df, new_df, key)
        .filter(~old.eqNullSafe(new))
        .select(
            key, change_type.alias("change"), changed_columns.alias("changed_columns")
        )
    )


def _join_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    payload = F.struct(*(name for name in old_df.columns if name != key))
    old_df, new_df = old_df.select(key, payload.alias("_old")), new_df.select(
        key, payload.alias("_new")
    )
    return old_df.join(new_df, key, "full")


def _build_periods(
    states_df: DataFrame, key: str, order: Sequence[str], lag_lead_fn: _LagLeadFn
) -> DataFrame:
    period_start = F.struct(
        F.col(order[0]).alias("time"), "_around.position", "_around.size"
    )
    period_starts_df = (
        lag_lead_fn(states_df, [key], order, "_state")
        .filter(~F.col("_state").eqNullSafe(F.col("_around.previous")))
        .select(key, *order, "_state", period_start.alias("_start"))
    )
    end_position = F.coalesce("_around.next.position", F.col("_start.size") + 1)
    return lag_lead_fn(period_starts_df, [key], order, "_start").select(
        key,
        F.col("_around.position").cast("int").alias("version_no"),
        F.col("_start.time").alias("valid_from"),
        F.col("_around.next.time").alias("valid_to"),
        (end_position - F.col("_start.position")).alias("n_records"),
        "_state.*",
    )
