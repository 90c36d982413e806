"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re
from datetime import date
from decimal import Decimal

import pytest

from starforge.plans import (
    extract,
    market,
    nested,
    quality,
    resales,
    staging,
    transform,
)
from tests.awkward_tables import write_tables
from tests.support import physical_plan

EXPECTED_SHUFFLE_COUNTS = {
    transform.fill_record_defaults: 0,
    nested.unwrap_features: 0,
    nested.repair_nested_json: 0,
    nested.parse_staged_features: 0,
    staging.read_csv_text: 0,
    quality.preview_records: 0,
    extract.parse_typed_records: 1,
    nested.flatten_features: 1,
    nested.flatten_tax_years: 1,
    nested.flatten_sale_history: 1,
    resales.repeat_sale_gains: 1,
    staging.infer_csv_types: 1,
    quality.profile_records: 1,
    quality.json_type_census: 1,
    quality.coercion_loss_report: 1,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS, ids=lambda job: job.__name__)
def test_row_level_jobs_scan_once_without_extra_shuffles(huge, awkward_dir, job):
    plan = physical_plan(job(huge, awkward_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange ") == EXPECTED_SHUFFLE_COUNTS[job]
    assert "EvalPython" not in plan


@pytest.mark.parametrize(
    "job",
    [
        market.comparable_sales_value,
        market.price_outliers,
        quality.duplicate_id_conflicts,
    ],
)
def test_skewed_group_is_salted_without_cartesian_product(huge, tmp_path, job):
    sale_fields = {"last_sale_date": date(2020, 1, 1), "last_sale_price": Decimal(9)}
    property_fields = {
        "location_id": 1,
        "bedrooms": 2,
        "square_footage": Decimal(3),
        **sale_fields,
    }
    tables = {
        "stored_location": [{"location_id": 1, "zip_code": "2134"}],
        "stored_fact": [{"id": str(key), **property_fields} for key in range(50)],
        "property_records": [{"record_seq": key, "id": "hot"} for key in range(50)],
    }
    plan = physical_plan(job(huge, write_tables(tmp_path, tables)))
    assert not re.search(
        "CartesianProduct|Broadcast|collect_list|SinglePartition", plan
    )
    assert "_salt" in plan


def test_filters_projection_and_limit_are_pushed_down(spark, awkward_dir):
    plan = physical_plan(market.top_sales_per_county(spark, awkward_dir))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(last_sale_price", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "legal_description" not in plan


def test_document_is_parsed_once_regardless_of_fields_selected(huge, awkward_dir):
    features_df = nested.flatten_features(huge, awkward_dir)
    projected_plan = physical_plan(features_df.select("pool", "hoa_fee"))
    assert physical_plan(features_df.filter("pool")).count(
        "from_json"
    ) == projected_plan.count("from_json")
