"""The repeat-sales index of Bailey, Muth and Nourse (JASA, 1963)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE_VALUE = 100.0
_SCHEMA = pa.schema(
    {"period": pa.int32(), "n_pairs": pa.int64(), "index": pa.float64()}
)


def compute_chained_index(pairs: DataFrame) -> DataFrame:
    """Fit a least-squares index to price ``ratio``s between ``earlier`` and ``later`` periods.

    Returns ``period``, ``n_pairs`` and ``index`` for every period connected through sale pairs to
    the latest period, whose index is 100. Same-period pairs carry no information and are excluded.

    Spark aggregates the pairs to a count and a sum per combination of periods. These define the
    normal equations, whose size depends only on the number of periods.
    """
    pair_stats = (
        pairs.filter(F.col("earlier") != F.col("later"))
        .groupBy("earlier", "later")
        .agg(F.count("*"), F.sum(F.log("ratio")))
        .collect()
    )
    rows = (
        [dict(zip(_SCHEMA.names, row)) for row in _solve_index(pair_stats)]
        if pair_stats
        else []
    )
    return pairs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))


def _solve_index(
    pair_stats: list[tuple[int, int, int, float]],
) -> list[tuple[int, int, float]]:
    periods = sorted({period for row in pair_stats for period in row[:2]})
    positions = {period: index for index, period in enumerate(periods)}
    counts = np.zeros((len(periods), len(periods)))
    log_growth = np.zeros(len(periods))
    for earlier, later, n_pairs, log_ratio_sum in sorted(pair_stats):
        counts[positions[earlier], positions[later]] += n_pairs
        log_growth[positions[later]] += log_ratio_sum
        log_growth[positions[earlier]] -= log_ratio_sum
    counts = counts + counts.T
    n_pairs = counts.sum(axis=1)

    *free_indices, base_index = _find_periods_connected_to_last(counts)
    normal_matrix = (np.diag(n_pairs) - counts)[np.ix_(free_indices, free_indices)]
    log_levels = [*np.linalg.solve(normal_matrix, log_growth[free_indices]), 0.0]
    return [
        (periods[index], int(n_pairs[index]), _BASE_VALUE * float(np.exp(log_level)))
        for index, log_level in zip([*free_indices, base_index], log_levels)
    ]


def _find_periods_connected_to_last(counts: np.ndarray) -> list[int]:
    visited, frontier = set(), {len(counts) - 1}
    while frontier:
        visited |= frontier
        frontier = (
            set(np.flatnonzero(counts[list(frontier)].sum(axis=0)).tolist()) - visited
        )
    return sorted(visited)
