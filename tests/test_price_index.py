"""Tests comparing the repeat-sales index to a least-squares fit with one equation per sale pair."""

import itertools
import json
import random

import numpy as np
import pytest

from starforge.plans.resales import repeat_sales_index
from tests.awkward_tables import write_tables
from tests.support import to_sorted_tuples

YEARS = list(range(2010, 2018))


def record(record_seq: int, property_id: str | None, sales: dict[str, float]) -> dict:
    history = {
        sale_date: {"event": "Sale", "price": price}
        for sale_date, price in reversed(sales.items())
    }
    return {"record_seq": record_seq, "id": property_id, "history": json.dumps(history)}


def test_index_matches_least_squares_fit_over_connected_years(spark, tmp_path):
    rng, records, sale_pairs = random.Random(0), [], []
    for record_seq in range(60):
        years = sorted(rng.sample(YEARS, rng.randint(1, 4)))
        sales = [
            (year, round(1e5 * 1.05 ** (year - 2010) * rng.uniform(1, 2)))
            for year in years
        ]
        records.append(
            record(
                record_seq,
                f"P-{record_seq}",
                {f"{y}-06-01": price for y, price in sales},
            )
        )
        sale_pairs += itertools.pairwise(sales)
    excluded_records = [
        record(100, "unlinked years", {"1990-01-01": 5000, "1995-01-01": 9000}),
        record(101, "one year", {"2020-01-01": 5000, "2020-12-31": 9000}),
        record(102, "token price", {"2010-01-01": 1000, "2017-01-01": 9000}),
        record(103, "no real day", {"2010-02-30": 5000, "2017-01-01": 9000}),
        record(104, "P-0", {"2010-01-01": 5000, "2017-01-01": 9000}),
        record(105, None, {"2010-01-01": 5000, "2017-01-01": 9000}),
    ]
    input_dir = write_tables(tmp_path, {"property_records": excluded_records + records})

    design_matrix = np.array(
        [
            [(y == resale[0]) - (y == sale[0]) for y in YEARS]
            for sale, resale in sale_pairs
        ]
    )
    log_returns = np.log([resale[1] / sale[1] for sale, resale in sale_pairs])
    log_index = np.linalg.lstsq(design_matrix[:, :-1], log_returns)[0]
    years, pair_counts, price_index = zip(
        *to_sorted_tuples(repeat_sales_index(spark, input_dir))
    )
    assert list(years) == YEARS
    assert list(pair_counts) == list(np.abs(design_matrix).sum(axis=0))
    assert price_index == pytest.approx([*(100 * np.exp(log_index)), 100])


def test_index_is_empty_without_sale_pairs(spark, tmp_path):
    assert repeat_sales_index(spark, write_tables(tmp_path, {})).isEmpty()
