"""Exact k-nearest-neighbour search by great-circle distance, with no distance limit.

Points are indexed in a multi-resolution grid of cubic cells. A sample from the smallest cell with
enough targets bounds each query point's search radius. The point is then joined only to targets in
nearby cells of about that size, so the resolution adapts to both dense and sparse regions.

Points are shuffled as latitude and longitude, and cells as a hash; Cartesian coordinates are
computed afterwards. A hash collision only adds candidates, which the distance filter removes.
"""

import itertools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.binding import let
from starforge.operators.dedupe import top_n_per_key
from starforge.operators.joins import lookup
from starforge.specs import quoted
from starforge.workspace import materialize

EARTH_RADIUS_M = 6_371_000
COORDINATE_COLUMNS = ["latitude", "longitude"]
SITE = "site"

_TARGET_COORDINATE_COLUMNS = [f"target_{name}" for name in COORDINATE_COLUMNS]
_GRID_CELL_KEYS = ["level", "cube"]
# Grid cells have an edge length of 2 ** level metres. The largest contains the whole globe.
_FINEST, _COARSEST = 2, 25
_BOUNDING_LEVELS = range(_COARSEST, _FINEST, -2)
# Binary search steps. Starting at _COARSEST + 2, combinations of these reach every bounding level.
_STRIDES = (16, 8, 4, 2)
# A cell covers 16 times the area of the next smaller one, so the smallest with enough targets has
# about 1 to 16 times the required count. A larger sample gives a tighter search radius.
_OVERSAMPLING = 8


def find_nearest_neighbours(
    places: DataFrame, targets_df: DataFrame, key: str, count: int
) -> DataFrame:
    """Find the ``count`` nearest targets for each distinct location, or all if there are fewer.

    Returns `COORDINATE_COLUMNS`, a ``target`` struct and ``distance_m`` in whole metres. Ties are
    broken by lowest ``key``. Both inputs may contain duplicate locations. The result is partitioned
    by `SITE`, a numeric location ID, so a grouping that includes it needs no shuffle.
    """
    aliases = {name: f"target_{name}" for name in targets_df.columns}
    targets_df = top_n_per_key(
        targets_df, COORDINATE_COLUMNS, [F.col(key)], count, "_rank"
    ).drop("_rank")
    targets_df = materialize(targets_df.toDF(*aliases.values()))
    sites_df = _with_search_radius(
        places.select(*COORDINATE_COLUMNS).distinct(), targets_df, count
    )
    queries_df = materialize(sites_df.withColumn(SITE, F.monotonically_increasing_id()))

    levels = [level for (level,) in queries_df.select("level").distinct().collect()]
    candidates_df = _assign_grid_cells(targets_df, levels).join(
        _explode_search_cells(queries_df), _GRID_CELL_KEYS
    )
    chord_length = _chord_distance(
        _to_cartesian(COORDINATE_COLUMNS), _to_cartesian(_TARGET_COORDINATE_COLUMNS)
    )
    half_angle = F.asin(F.least(chord_length / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    distance = F.round(2 * EARTH_RADIUS_M * half_angle).cast("bigint")
    within_radius_df = candidates_df.filter(chord_length <= F.col("reach")).withColumn(
        "distance_m", distance
    )
    order = [F.col("distance_m"), F.col(f"target_{key}")]
    target = F.struct(
        *(F.col(quoted(alias)).alias(name) for name, alias in aliases.items())
    )
    nearest_df = top_n_per_key(within_radius_df, [SITE], order, count, "_rank")
    return nearest_df.select(
        *COORDINATE_COLUMNS, target.alias("target"), "distance_m", SITE
    )


def _with_search_radius(
    sites_df: DataFrame, targets_df: DataFrame, count: int
) -> DataFrame:
    """Add a search radius ``reach`` covering ``count`` targets, and the grid ``level`` to search.

    If a cell has enough targets, so does every enclosing cell. The smallest can therefore be found
    by binary search over the levels, with one row per site.
    """
    target_cells_df = _assign_grid_cells(
        targets_df.select(*_TARGET_COORDINATE_COLUMNS), _BOUNDING_LEVELS
    )
    sampled_df = top_n_per_key(
        target_cells_df,
        _GRID_CELL_KEYS,
        [F.xxhash64(*_TARGET_COORDINATE_COLUMNS)],
        _OVERSAMPLING * count,
        "_rank",
    )
    cell_samples_df = sampled_df.groupBy(*_GRID_CELL_KEYS).agg(
        F.collect_list(_to_cartesian(_TARGET_COORDINATE_COLUMNS)).alias("sample")
    )
    dense_cells_df = materialize(cell_samples_df.filter(F.size("sample") >= count))

    def compute_radius(query_point: Column) -> Column:
        chord_lengths = F.transform(
            "sample", lambda target_point: _chord_distance(query_point, target_point)
        )
        # The margin includes every target whose distance rounds to the same metre.
        return F.ceil(F.sort_array(chord_lengths)[count - 1] + 1.5)

    level, start_level = F.col("level"), _COARSEST + 2
    sites_df = sites_df.withColumns(
        {"level": F.lit(start_level), "reach": F.lit(2 * EARTH_RADIUS_M + 2)}
    )
    for stride in _STRIDES:
        probes_df = materialize(sites_df).withColumn("level", level - stride)
        candidate_cells_df = dense_cells_df.filter(
            (start_level - level) % (2 * stride) == stride
        )
        joined_df = lookup(
            probes_df.withColumn(
                "cube", _grid_cell_id(_to_cartesian(COORDINATE_COLUMNS))
            ),
            candidate_cells_df,
            _GRID_CELL_KEYS,
        )
        sites_df = joined_df.select(
            *COORDINATE_COLUMNS,
            F.when(F.col("sample").isNull(), level + stride)
            .otherwise(level)
            .alias("level"),
            F.least(
                "reach", let(_to_cartesian(COORDINATE_COLUMNS), compute_radius)
            ).alias("reach"),
        )
    # Targets are replicated for every level in use, so only even levels are used.
    search_level = 2 * F.ceil(F.log2(2 * F.col("reach") + 1) / 2)
    return sites_df.withColumn("level", search_level.cast("int"))


def _assign_grid_cells(targets_df: DataFrame, levels: Iterable[int]) -> DataFrame:
    exploded_df = targets_df.withColumn(
        "level", F.explode(F.lit(list(levels)).cast("array<int>"))
    )
    return exploded_df.withColumn(
        "cube", _grid_cell_id(_to_cartesian(_TARGET_COORDINATE_COLUMNS))
    )


def _explode_search_cells(queries_df: DataFrame) -> DataFrame:
    """Explode each query into one row per grid cell that its bounding box overlaps.

    The box is smaller than a cell, so every overlapping cell contains one of its corners.
    """
    radius = F.col("reach")
    corners = itertools.product([-radius, radius], repeat=3)
    cell_ids = F.array_distinct(
        F.array(*(_grid_cell_id(F.col("here"), corner) for corner in corners))
    )
    return queries_df.withColumn("here", _to_cartesian(COORDINATE_COLUMNS)).withColumn(
        "cube", F.explode(cell_ids)
    )


def _grid_cell_id(point: Column, offsets: Sequence[Column | int] = (0, 0, 0)) -> Column:
    return F.xxhash64(
        *(
            _grid_index(point[axis] + offset, F.col("level"))
            for axis, offset in zip("xyz", offsets)
        )
    )


def _grid_index(coordinate: Column, level: Column) -> Column:
    return F.floor((coordinate + 2 * EARTH_RADIUS_M) / F.pow(2.0, level))


def _to_cartesian(place: Sequence[str]) -> Column:
    latitude, longitude = (F.col(name) * (math.pi / 180) for name in place)
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return F.struct(
        (xy_radius * F.cos(longitude)).alias("x"),
        (xy_radius * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * F.sin(latitude)).alias("z"),
    )


def _chord_distance(one: Column, other: Column) -> Column:
    return F.sqrt(sum((one[axis] - other[axis]) ** 2 for axis in "xyz"))
