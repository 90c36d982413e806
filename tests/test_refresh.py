"""Tests for end-to-end jobs on a batch with hand-computed results, and for idempotent reruns."""

import json
import posixpath
from datetime import date
from decimal import Decimal

import pytest
from starforge.plans import maintenance, refresh
from starforge.plans.inputs import read_table
from tests.awkward_tables import write_tables
from tests.support import SimulatedInterruption, assert_same_rows, to_sorted_tuples

ZED_CITY_FIELDS = {
    "city": "Zed",
    "state": "MA",
    "zipCode": "02134",
    "county": "North",
    "lastSalePrice": 100.75,
}
TEXAS_FIELDS = {"state": "TX", "zipCode": "75001"}
MIDNIGHT = "2022-05-03T00:00:00.000Z"
NOON = "2022-05-03T12:00:00.000Z"
# Synthetic test data.
BATCH = [
    {
        "id": "a",
        **ZED_CITY_FIELDS,
        "bathrooms": 2.5,
        "assessorID": "007",
        "lastSaleDate": MIDNIGHT,
    }
    | {"ownerOccupied": True, "features": {"pool": True}},
    {"id": "b", **TEXAS_FIELDS},
    {"id": "c", **TEXAS_FIELDS, "county": "unknown", "features": '{"pool": true}'},
    {"id": "a", "city": "Alpha", "state": "CA", "zipCode": "90001", "features": "junk"},
    {
        "id": "d",
        **ZED_CITY_FIELDS,
        "assessorID": "1-2",
        "lastSaleDate": NOON,
        "features": None,
    },
]
SOLD, PRICE = date(2022, 5, 3), Decimal("100.75")


def test_parsed_records_are_cached_before_building_dimensions(
    spark, tmp_path, monkeypatch
):
    def mock_stage_star(records_df, staging_dir):
        cache = records_df._jdf.queryExecution().withCachedData().cacheBuilder()
        assert cache.isCachedColumnBuffersLoaded()
        raise SimulatedInterruption

    monkeypatch.setattr(refresh, "stage_star", mock_stage_star)
    (tmp_path / "1.json").write_text(json.dumps(BATCH))
    with pytest.raises(SimulatedInterruption):
        refresh.refresh_from_files(spark, f"{tmp_path}/*.json", f"{tmp_path}/out")


def write_api_response(directory, status: int, body: str) -> str:
    response = {"request_id": 1, "status_code": status, "body": body}
    return write_tables(directory, {"api_responses": [response]})


def test_full_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = to_sorted_tuples(
        refresh.full_refresh(spark, awkward_dir, str(tmp_path))
    )
    assert (
        to_sorted_tuples(refresh.full_refresh(spark, awkward_dir, str(tmp_path)))
        == first_run
    )


def test_extend_dim_sale_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = to_sorted_tuples(
        maintenance.extend_dim_sale(spark, awkward_dir, str(tmp_path))
    )
    assert (
        to_sorted_tuples(maintenance.extend_dim_sale(spark, awkward_dir, str(tmp_path)))
        == first_run
    )


def test_upsert_latest_properties_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = to_sorted_tuples(
        maintenance.upsert_latest_properties(spark, awkward_dir, f"{tmp_path}/out")
    )
    second_run = to_sorted_tuples(
        maintenance.upsert_latest_properties(spark, awkward_dir, f"{tmp_path}/out")
    )
    assert [row[:-1] for row in second_run] == [row[:-1] for row in first_run]
    assert {row[-1] for row in second_run} == {"unchanged", "untouched"}


def test_facts_join_to_same_sale_after_deduplication_or_pruning(
    spark, awkward_dir, tmp_path
):
    def join_sales(facts_df, sales_df):
        dim_sale_df = sales_df.toDF("sales_id", "sold_on", "sold_for")
        return facts_df.join(dim_sale_df, "sales_id", "left").drop("sales_id")

    facts_df, sales_df = (
        read_table(spark, awkward_dir, name) for name in ("stored_fact", "stored_sale")
    )
    maintenance.merge_equal_sales(spark, awkward_dir, f"{tmp_path}/merged")
    maintenance.prune_unused_members(spark, awkward_dir, f"{tmp_path}/pruned")
    merged_facts_df, merged_sales_df, pruned_sales_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("merged/fact_property", "merged/dim_sale", "pruned/dim_sale")
    )
    assert merged_sales_df.count() == sales_df.drop("sales_id").distinct().count()
    assert_same_rows(
        join_sales(merged_facts_df, merged_sales_df), join_sales(facts_df, sales_df)
    )
    assert_same_rows(
        join_sales(facts_df, pruned_sales_df), join_sales(facts_df, sales_df)
    )
