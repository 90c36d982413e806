"""Tests for nearest neighbour search: correctness on skewed points and shuffle behaviour."""

import math
import random
import re

from pyspark.sql import functions as F

from starforge.operators import neighbours
from starforge.operators.neighbours import (
    EARTH_RADIUS_M,
    COORDINATE_COLUMNS,
    find_nearest_neighbours,
)
from starforge.workspace import materialize
from tests.support import create_df, physical_plan, to_sorted_tuples

SCHEMA = "id int, latitude double, longitude double"


def compute_haversine_metres(origin: tuple, target: tuple) -> int:
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *target))
    haversine = (
        math.sin((lat1 - lat2) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    )
    return round(2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine)))


def create_points_df(spark, points):
    return create_df(
        spark, SCHEMA, [(point_id, *point) for point_id, point in enumerate(points)]
    )


def test_neighbours_match_brute_force_across_densities_and_at_a_hotspot(huge):
    rng = random.Random(0)
    points = [
        (rng.gauss(42.5, stddev), rng.gauss(-71, stddev))
        for stddev in (1e-5, 1e-4, 1e-3, 1e-2, 0.1, 1, 10)
        for _ in range(70)
    ]
    points += [(42.5, -71.0)] * 120
    rng.shuffle(points)
    points_df = create_points_df(huge, points)
    neighbours_df = find_nearest_neighbours(
        points_df, points_df.filter("id < 450"), "id", 3
    )

    def find_nearest_by_brute_force(point: tuple) -> list[tuple]:
        return sorted(
            (compute_haversine_metres(point, target), n)
            for n, target in enumerate(points[:450])
        )[:3]

    assert sorted(
        to_sorted_tuples(
            neighbours_df.select(*COORDINATE_COLUMNS, "distance_m", "target.id")
        )
    ) == sorted(
        (*point, *neighbour)
        for point in set(points)
        for neighbour in find_nearest_by_brute_force(point)
    )


def test_drops_null_coordinates_and_keeps_duplicate_and_null_keys(huge):
    null_coordinate_rows = [(7, None, None), (8, 0.0, None), (9, None, 0.0)] * 5
    points_df = create_df(
        huge,
        SCHEMA,
        [(1, 0.0, 0.0), (1, -0.0, 0.0), (None, 0.0, 0.0), *null_coordinate_rows],
    )
    neighbours_df = find_nearest_neighbours(points_df, points_df, "id", 4).select(
        *COORDINATE_COLUMNS, "target.id", "distance_m"
    )
    assert to_sorted_tuples(neighbours_df) == [
        (0, 0, 1, 0),
        (0, 0, 1, 0),
        (0, 0, None, 0),
    ]


def test_empty_query_points_or_targets_return_no_neighbours(spark):
    points_df = create_points_df(spark, [(1.0, 2.0)])
    empty_df = create_points_df(spark, [])
    assert (
        find_nearest_neighbours(points_df, empty_df, "id", 2).isEmpty()
        and find_nearest_neighbours(empty_df, points_df, "id", 2).isEmpty()
    )


def test_avoids_exploding_query_points_to_all_grid_levels_and_reshuffling_results(
    huge, monkeypatch
):
    plans = []

    def spy_materialize(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(neighbours, "materialize", spy_materialize)
    points_df = create_points_df(huge, [(n / 7, n / 3) for n in range(20)])
    neighbours_df = find_nearest_neighbours(points_df, points_df, "id", 2)
    assert sum("Generate explode([25,23," in plan for plan in plans) == 1

    grouped_df = neighbours_df.groupBy(neighbours.SITE, *COORDINATE_COLUMNS).agg(
        F.collect_list("target.id")
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(([a-z]+)", physical_plan(grouped_df)
    )
    assert shuffle_keys == ["site", "level", "level"]
