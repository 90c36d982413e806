"""Test reports on small synthetic datasets against hand-calculated boundary cases."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from starforge.plans import (
    audits,
    extract,
    maintenance,
    market,
    monitoring,
    nested,
    ownership,
    quality,
    staging,
)
from starforge.sources.evolving import EvolvingTable
from tests.awkward_tables import write_tables
from tests.support import to_sorted_tuples

DAY = date(2020, 1, 1)
MOMENT = datetime(2024, 5, 1, tzinfo=timezone.utc)
BOSTON_LOCATION = {
    "location_id": 1,
    "city": "Boston",
    "state": "MA",
    "zip_code": "2134",
    "county": "North",
}


@pytest.fixture
def report(spark, tmp_path):
    """Provide a runner that executes a job and returns the selected columns (all by default)."""

    def run(job, *columns: str, **tables: list[dict]) -> list[tuple]:
        return to_sorted_tuples(
            job(spark, write_tables(tmp_path / "in", tables)).select(*columns or "*")
        )

    return run


def fact(
    property_id: str, price: int, sale_date: date | None = DAY, **overrides
) -> dict:
    base_row = {
        "id": property_id,
        "location_id": 1,
        "bedrooms": 2,
        "square_footage": Decimal(1),
    }
    return base_row | {
        "last_sale_date": sale_date,
        "last_sale_price": Decimal(price),
        **overrides,
    }


def sale(sales_id: int, sale_date: date | None, price: str) -> dict:
    return {
        "sales_id": sales_id,
        "last_sale_date": sale_date,
        "last_sale_price": Decimal(price),
    }


def records(*rows: dict) -> list[dict]:
    return [
        {"record_seq": record_seq, "batch_id": 1, "fetched_at": MOMENT, "id": "a"}
        | {
            name: json.dumps(value) if isinstance(value, dict) else value
            for name, value in row.items()
        }
        for record_seq, row in enumerate(rows)
    ]


def lines(*rows: dict) -> list[dict]:
    return [{"line_no": line_no, **row} for line_no, row in enumerate(rows, 1)]


def test_comparables_sold_1_to_365_days_earlier_and_within_one_bedroom(report):
    def make_prior_sale(days: int, price: int, bedrooms: int = 2) -> dict:
        return fact(
            f"{days}-{bedrooms}", price, DAY - timedelta(days), bedrooms=bedrooms
        )

    candidates = [
        make_prior_sale(0, 1),
        make_prior_sale(1, 10, 3),
        make_prior_sale(365, 30, 1),
        make_prior_sale(366, 1),
    ]
    facts = [
        fact("own", 7, square_footage=Decimal(5)),
        *candidates,
        make_prior_sale(9, 1, 4),
    ]
    assert ("own", 2, 20.0, 100.0) in report(
        market.comparable_sales_value, stored_fact=facts
    )


def test_price_trend_uses_calendar_months_despite_gaps(report):
    months = [date(2020, 1, 1), date(2020, 2, 1), date(2021, 1, 1), date(2021, 3, 1)]
    sale_dates = [date(2020, 1, 31), *months]
    sales = [
        sale(n, sale_date, price)
        for n, (sale_date, price) in enumerate(zip(sale_dates, "14579"))
    ]
    facts = [fact(str(n), 0, sales_id=n) for n in range(5)]
    tables = {
        "stored_fact": facts,
        "stored_sale": sales,
        "stored_location": [BOSTON_LOCATION],
    }
    assert report(market.monthly_price_trend, **tables) == [
        ("MA", months[0], 2, 2.5, None, 2),
        ("MA", months[1], 1, 5.0, None, 3),
        ("MA", months[2], 1, 7.0, 2.8, 2),
        ("MA", months[3], 1, 9.0, None, 2),
    ]


def test_outliers_require_five_peers_and_more_than_fourfold_deviation(report):
    price_groups = [
        [25, 100, 100, 100, 401],
        [24, 100, 100, 100, 400],
        [1, 100, 100, 9_000],
    ]
    facts = [
        fact(f"{group}-{index}", price, location_id=group)
        for group, prices in enumerate(price_groups)
        for index, price in enumerate(prices)
    ]
    locations = [
        BOSTON_LOCATION | {"location_id": group, "zip_code": str(group)}
        for group in range(3)
    ]
    tables = {"stored_fact": facts, "stored_location": locations}
    actual = report(market.price_outliers, "id", "direction", "n_peers", **tables)
    assert actual == [("0-4", "high", 5), ("1-0", "low", 5)]


def test_top_sales_break_ties_by_date_then_id_code_point(report):
    ranked_ids = ["dear", "late", *"ABZabéｚ🏠", "undated"]
    facts = [fact(key, 5) for key in ranked_ids[2:-1]]
    facts += [
        fact("dear", 6),
        fact("late", 5, DAY + timedelta(1)),
        fact("undated", 5, None),
    ]
    tables = {"stored_fact": facts[::-1], "stored_location": [BOSTON_LOCATION]}
    actual = report(market.top_sales_per_county, "price_rank", "id", **tables)
    assert sorted(actual) == list(enumerate(ranked_ids[:10], 1))


def test_rollup_treats_zero_price_as_missing(report):
    facts = [fact("a", 1), fact("b", 4), fact("c", 0), fact("d", 10, location_id=9)]
    actual = report(
        market.price_rollup_by_location,
        stored_fact=facts,
        stored_location=[BOSTON_LOCATION],
    )
    assert ("city", "MA", "North", "Boston", 3, 2, 5, 2.5) in actual
    assert ("all", None, None, None, 4, 3, 15, 4.0) in actual and len(actual) == 7


def test_housing_stock_is_binned_by_decade_and_bedroom_count(report):
    facts = [fact(str(n), 1, bedrooms=n, year_built=1990 + n) for n in range(6)]
    facts += [fact("new", 1, year_built=2000), fact("undated", 1, year_built=0)]
    columns = ["decade", "n_small", "n_medium", "n_large", "n_unknown", "state_share"]
    assert report(market.housing_stock_by_decade, *columns, stored_fact=facts) == [
        (1990, 2, 2, 1, 1, 0.75),
        (2000, 1, 0, 0, 0, 0.125),
        (None, 1, 0, 0, 0, 0.125),
    ]


def test_price_by_feature_ignores_float_and_null_values(report):
    feature_rows = [
        {
            "features_id": 1,
            "features": '{"pool": true, "floors": 2, "x": 2.0, "y": null}',
        }
    ]
    facts = [fact(key, price, features_id=1) for key, price in zip("abc", [10, 30, 0])]
    assert report(
        market.price_by_feature, stored_fact=facts, stored_features=feature_rows
    ) == [
        ("floors", "2", 3, 2, 20.0),
        ("pool", "true", 3, 2, 20.0),
    ]


def test_flatten_features_uses_first_record_without_type_coercion(report):
    first_record = {
        "features": {"pool": "yes", "garage": True, "floorCount": 2},
        "hoa": {"fee": 9},
    }
    rows = records(first_record, {"features": {"pool": True}})
    columns = ["pool", "garage", "floor_count", "hoa_fee"]
    assert report(nested.flatten_features, *columns, property_records=rows) == [
        (None, True, 2, 9)
    ]


def test_value_ratio_requires_consecutive_tax_years(report):
    assessments = {
        "2019": {"value": 100},
        "2020": {"value": 150},
        "2022": {"value": 0},
        "22": {},
    }
    taxes = {"2020": {"total": 3}, "2022": {"total": 1}}
    rows = records({"tax_assessments": assessments, "property_taxes": taxes})
    columns = ["tax_year", "tax_rate", "value_ratio"]
    actual = report(nested.flatten_tax_years, *columns, property_records=rows)
    assert actual == [(2019, None, None), (2020, 0.02, 1.5), (2022, None, None)]


def test_sale_history_uses_latest_record_for_each_date(report):
    old_history = {
        "2020-01-01": {"event": "Listing", "price": 1},
        "2021-02-29": {"event": "Sale"},
    }
    rows = records(
        {"history": old_history}, {"history": {"2020-01-01": {"event": "Sale"}}}
    )
    actual = report(nested.flatten_sale_history, property_records=rows)
    assert actual == [("a", DAY, "Sale", None, 2)]


def test_owner_portfolios_group_by_normalized_name(report):
    rows = records(
        {
            "owner": {"names": ["Ann  Lee", " ann lee", ""]},
            "state": "MA",
            "owner_occupied": False,
        },
        {"id": "b", "owner": {"names": ["ANN LEE", "Bo"]}},
    )
    actual = report(ownership.owner_portfolios, property_records=rows)
    assert actual == [("ANN LEE", 2, 1, 1, 1), ("BO", 1, 1, 0, 0)]


def test_duplicates_are_counted_per_batch_and_compared_with_first_record(report):
    second_batch = [{"bedrooms": math.nan}, {"zip_code": "1"}, {"id": "b"}, {"id": ""}]
    rows = records({}, *(row | {"batch_id": 2} for row in second_batch))
    columns = ["batch_id", "n_no_id", "n_new", "n_repeated", "n_new_locations"]
    actual = report(quality.batch_yield_report, *columns, property_records=rows)
    assert actual == [(1, 0, 1, 0, 1), (2, 1, 1, 2, 1)]
    actual = report(quality.duplicate_id_conflicts, property_records=rows)
    assert actual == [("a", 3, 0, 1, "zip_code")]


def test_reconciliation_distinguishes_truncated_price_from_stale_key(report):
    facts = [
        fact("a", 5, sales_id=1),
        fact("b", 6, sales_id=1),
        fact("c", 5, sales_id=2),
    ]
    tables = {"stored_fact": facts, "stored_sale": [sale(1, DAY, "5.75")]}
    assert report(
        quality.reconcile_fact_and_sale, "id", "finding", "price_gap", **tables
    ) == [
        ("a", "fraction_lost", 0.75),
        ("b", "mismatch", -0.25),
        ("c", "no_member", None),
    ]


def test_ties_resolve_to_first_spelling_and_lowest_sorting_county(report):
    spellings = [("zed", "north"), ("Zed ", "South"), ("Other", "UNKNOWN")]
    rows = records(
        *(
            BOSTON_LOCATION | {"city": city, "county": county}
            for city, county in spellings
        )
    )
    columns = ["city", "canonical_city"]
    actual = report(quality.location_spelling_variants, *columns, property_records=rows)
    assert actual == [("Zed ", "zed"), ("zed", "zed")]
    actual = report(quality.fill_county_from_zip, property_records=rows)
    assert actual == [(2, "MA", "2134", "South", 1, 2)]


def test_source_coverage_is_estimated_from_singleton_and_doubleton_counts(report):
    rows = records(*({"id": key} for key in "abcdeefff"))
    actual = report(monitoring.estimate_source_coverage, property_records=rows)
    assert actual == [(None, 9, 6, 4, 1, 9.0, 4 / 9)]


def test_json_columns_are_merged_like_other_columns(report):
    initial_record = {
        "city": "Zed",
        "features": "[1]",
        "owner": "[2]",
        "hoa": "[3]",
        "history": "[4]",
    }
    rows = records(
        initial_record,
        {"city": "", "features": "NaN", "owner": " null", "history": "[5]"},
    )
    actual = report(
        maintenance.merge_property_records, *initial_record, property_records=rows
    )
    assert actual == [("Zed", "[1]", "[2]", "[3]", "[5]")]


def test_change_report_detects_location_changes_and_ignores_renumbered_keys(report):
    stored = [
        {"id": key, "location_id": 1, "features_id": 1}
        for key in ("moved", "same", "gone")
    ]
    staged = [("moved", "1"), ("same", "2"), ("new", "2")]
    assert report(
        audits.refresh_change_report,
        stored_fact=stored,
        stored_location=[{"location_id": 1, "city": "Boston"}],
        stored_features=[{"features_id": 1, "features": '{"pool":true}'}],
        next_fact=lines(
            *(
                {"id": property_id, "location_id": key, "features_id": "5"}
                for property_id, key in staged
            )
        ),
        next_location=lines(
            {"location_id": "1", "city": "Austin"},
            {"location_id": "2", "city": "Boston"},
        ),
        next_features=lines({"features_id": "5", "features": '{"pool": true}'}),
    ) == [
        ("gone", "removed", None),
        ("moved", "changed", "location"),
        ("new", "added", None),
    ]


def test_orphan_keys_are_counted_only_for_loadable_rows(report):
    facts = lines(
        {"id": "a", "sales_id": "1", "bedrooms": "three"},
        {"id": "a", "sales_id": "2"},
        {"id": "a", "sales_id": "3"},
    )
    actual = report(audits.orphan_key_report, staged_fact=facts)
    assert actual == [("sales_id", "2", "no_member", 1, 2)]


def test_export_preserves_state_matching_hive_default_partition(report):
    states = ["__HIVE_DEFAULT_PARTITION__", "__HIVE_DEFAULT_PARTITION___", None]
    locations = [
        {"location_id": key, "state": state} for key, state in enumerate(states)
    ]
    facts = [fact(str(key), 1, location_id=key) for key in range(3)]
    tables = {"stored_fact": facts, "stored_location": locations}
    actual = report(maintenance.export_wide_properties, "id", "state", **tables)
    assert actual == list(zip("012", states))


def test_typed_csv_column_names_come_from_headers(spark, tmp_path):
    fact_files = [{"file_id": 1, "csv_text": "Index,row_no\n3,x\n"}]
    typed_df = staging.read_csv_typed(
        spark, write_tables(tmp_path, {"fact_csv_files": fact_files})
    )
    assert typed_df.first().asDict() == {
        "file_id": 1,
        "row_no": 1,
        "index": 3,
        "row_no_2": "x",
    }


def test_incremental_loads_add_columns_and_widen_types_without_losing_text(
    spark, tmp_path
):
    csv_texts = ["a,b,\n007,1,x\n", "B,c,d\n2,TRUE,n/a\n", "a,b\nx,2.5\n"]
    fact_files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(csv_texts)
    ]
    for n_files in (1, 2, 3):
        input_dir = write_tables(
            tmp_path / str(n_files), {"fact_csv_files": fact_files[:n_files]}
        )
        result_df = staging.load_evolving_csv(spark, input_dir, f"{tmp_path}/out")
    assert to_sorted_tuples(result_df) == [
        (0, "a", "bigint", "bigint", 1, 7),
        (0, "b", "bigint", "bigint", 1, 1),
        (1, "b", "bigint", "bigint", 1, 2),
        (1, "c", "boolean", "boolean", 1, None),
        (1, "d", "void", "void", 0, None),
        (2, "a", "string", "string", 1, None),
        (2, "b", "double", "double", 1, 2.5),
    ]
    stored_df = (
        EvolvingTable(spark, f"{tmp_path}/out").read().select("file_id", "cells.*")
    )
    assert to_sorted_tuples(stored_df) == [
        (0, "007", 1, None),
        (1, None, 2, True),
        (2, "x", 2.5, None),
    ]
    assert len(list(tmp_path.glob("out/typed/*"))) == 2


@pytest.mark.parametrize("n_sold", [3, 150])
def test_nearest_neighbours_handle_distant_and_identical_coordinates(
    huge, tmp_path, n_sold
):
    rng = random.Random(0)
    coords = [
        (90, 0),
        (90, 77),
        (-90, 0),
        (0, 180),
        (0, -179.9999),
        *[(42.5, -71)] * 40,
    ]
    coords += [(42.5 + rng.random() / 1e3, -71 + rng.random() / 1e3) for _ in range(90)]
    coords += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    rng.shuffle(coords)
    properties = [
        {
            "id": str(n),
            "latitude": lat,
            "longitude": lon,
            "lastSalePrice": int(n < n_sold),
        }
        for n, (lat, lon) in enumerate([*coords, (91, 0), ("1", 0)])
    ]

    def haversine_metres(origin: tuple, destination: tuple) -> int:
        lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
        haversine = (
            math.sin((lat1 - lat2) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
        )
        return round(2 * 6_371_000 * math.asin(math.sqrt(haversine)))

    def rank_sold_neighbours(index: int) -> list[tuple]:
        return sorted(
            (haversine_metres(coords[index], coords[n]), str(n))
            for n in range(n_sold)
            if n != index
        )

    responses = [
        {
            "request_id": 1,
            "status_code": 200,
            "body": json.dumps([*properties, {"id": "0"}]),
        }
    ]
    result_df = extract.nearest_sold_neighbours(
        huge, write_tables(tmp_path, {"api_responses": responses})
    )
    assert sorted(to_sorted_tuples(result_df)) == sorted(
        (str(index), rank, neighbour_id, distance, 1.0)
        for index in range(len(coords))
        for rank, (distance, neighbour_id) in enumerate(
            rank_sold_neighbours(index)[:5], 1
        )
    )
