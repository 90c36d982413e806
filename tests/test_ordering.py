"""Tests that range-partitioned operations match their unpartitioned equivalents."""

import random
import statistics

from starforge.operators.history import build_validity_periods
from starforge.operators.medians import exact_median
from starforge.operators.ordering import (
    add_row_numbers,
    with_neighbours,
    with_neighbours_sliced,
)
from tests.support import create_df, to_sorted_tuples

SCHEMA = "key string, place bigint, value int"


def generate_skewed_rows(num_rows: int) -> list[tuple]:
    rng = random.Random(num_rows)
    positions = rng.sample(range(-(10**12), 10**12), num_rows)
    keys = ["hot"] * 30 + [None] * 10 + [f"key {index}" for index in range(40)]
    return [
        (rng.choice(keys), position, rng.choice([None, *range(-3, 20)]))
        for position in positions
    ]


def test_row_numbers_are_consecutive_across_partitions(huge):
    rows = generate_skewed_rows(500)
    numbered_df = add_row_numbers(
        create_df(huge, SCHEMA, rows), ["place"], "number", start=10
    )
    sorted_rows = sorted(rows, key=lambda row: row[1])
    assert sorted(numbered_df.collect()) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 10)
    ]


def test_range_partitioned_lag_and_lead_match_plain_window(huge):
    df = create_df(huge, SCHEMA, generate_skewed_rows(400))
    actual, expected = (
        add_neighbours(df, ["key"], ["place"], "value").orderBy("place").collect()
        for add_neighbours in (with_neighbours_sliced, with_neighbours)
    )
    assert actual == expected


def test_exact_median_matches_python_statistics(huge):
    rows = generate_skewed_rows(900)
    values_by_key = {}
    for key, _, value in rows:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    medians = exact_median(create_df(huge, SCHEMA, rows), ["key"], "value").collect()
    assert {key: (count, median) for key, count, median in medians} == {
        key: (len(values), statistics.median(values))
        for key, values in values_by_key.items()
    }


def test_weighted_median_treats_weights_as_frequencies(huge):
    rows = [
        ("odd", 1, 5),
        ("odd", 9, 4),
        ("even", 1, 3),
        ("even", 2, 1),
        ("even", 9, 2),
    ]
    weighted_df = create_df(huge, "key string, value int, weight int", rows)
    medians_df = exact_median(weighted_df, ["key"], "value", "weight")
    assert to_sorted_tuples(medians_df) == [("even", 6, 1.5), ("odd", 9, 1.0)]


def test_validity_period_of_hot_key_can_span_multiple_partitions(huge):
    values = [None] * 10 + [5] * 280 + [None] * 10
    df = create_df(
        huge,
        SCHEMA,
        [("hot", position, value) for position, value in enumerate(values)],
    )
    assert to_sorted_tuples(
        build_validity_periods(df, "key", ["place"], ["value"])
    ) == [
        ("hot", 1, 0, 10, 10, None),
        ("hot", 2, 10, 290, 280, 5),
        ("hot", 3, 290, None, 10, None),
    ]
