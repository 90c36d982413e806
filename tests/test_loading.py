"""Tests for loading staged text into the warehouse: ordering, rejects, restarts and key checks."""

from datetime import date
from decimal import Decimal

import pytest

from starforge.errors import (
    KeyViolationError,
    RejectedLinesError,
    SchemaError,
    StarforgeError,
)
from starforge.sources.loading import load_report, load_staged, load_whole_files
from starforge.sources.warehouse import Warehouse
from starforge.specs import TableSpec
from tests.support import SimulatedInterruption, create_df, to_sorted_tuples

SHOP_SPEC = TableSpec(
    "shop", {"shop_id": "bigint", "zip": "string", "opened": "date"}, by_name=True
)
SALE_SPEC = TableSpec(
    "sale",
    {"id": "string", "shop_id": "bigint", "amount": "decimal(9,2)"},
    foreign_keys={"shop_id": SHOP_SPEC},
    ignored=["note"],
)
SHOP_ROWS = [(1, None, date(2020, 1, 2))]
SALE_ROWS = [("a", 1, Decimal("2.50")), ("b", None, None)]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path), [SALE_SPEC, SHOP_SPEC])


@pytest.fixture
def staged(spark):
    shops = [(2, "1999-01-01", "1"), (1, "2020-01-02T23:00Z", "1"), (3, "soon", "2")]
    sales = [(1, "a", "1", "2.5", "x"), (2, "b", "2", "", "x"), (3, "a", "1", "9", "x")]
    return {
        "sale": create_df(
            spark, "line_no int, p string, q string, r string, note string", sales
        ),
        "shop": create_df(spark, "line_no int, OPENED string, shopId string", shops),
    }


def test_every_line_is_loaded_skipped_or_quarantined(spark, warehouse, staged):
    report_df = load_report(warehouse, load_staged(warehouse, staged, "line_no"))
    assert to_sorted_tuples(report_df) == [
        ("sale", 3, 2, 1, 0, 1),
        ("shop", 3, 1, 1, 1, 0),
    ]
    assert to_sorted_tuples(warehouse.read(SHOP_SPEC)) == SHOP_ROWS
    assert to_sorted_tuples(spark.table(warehouse.name_of(SALE_SPEC))) == SALE_ROWS
    (rejected_row,) = spark.read.parquet(warehouse.quarantine_path(SHOP_SPEC)).collect()
    assert rejected_row == (3, [("opened", "soon", "not_a_date")], ("soon", "2"))


def test_reload_does_not_update_existing_rows(warehouse, staged):
    load_staged(warehouse, staged, "line_no")
    load_staged(
        warehouse, {"sale": staged["sale"].replace({"2.5": "7", "b": "c"})}, "line_no"
    )
    assert to_sorted_tuples(warehouse.read(SALE_SPEC)) == [
        *SALE_ROWS,
        ("c", None, None),
    ]


def test_strict_load_fails_before_reset(warehouse, staged):
    load_staged(warehouse, staged, "line_no")
    with pytest.raises(RejectedLinesError, match="shop"):
        load_staged(warehouse, staged, "line_no", reset=True, strict=True)
    assert to_sorted_tuples(warehouse.read(SALE_SPEC)) == SALE_ROWS


def test_reset_empties_tables_and_preserves_schemas(spark, warehouse, staged):
    load_staged(warehouse, staged, "line_no")
    warehouse.reset()
    assert warehouse.table_names() == ["sale", "shop"]
    for spec in (SALE_SPEC, SHOP_SPEC):
        table_df = spark.table(warehouse.name_of(spec))
        assert table_df.isEmpty() and dict(table_df.dtypes) == spec.columns


def test_reset_refuses_to_drop_tables_not_owned_by_warehouse(spark, warehouse):
    spark.sql(f"CREATE SCHEMA {warehouse.schema}")
    spark.range(1).write.saveAsTable(warehouse.name_of(SHOP_SPEC))
    with pytest.raises(StarforgeError, match="do not belong"):
        warehouse.reset()
    assert to_sorted_tuples(spark.table(warehouse.name_of(SHOP_SPEC))) == [(0,)]


def test_resumed_load_skips_completed_tables(spark, warehouse, staged, monkeypatch):
    original_insert_new = warehouse.insert_new

    def interrupt_sale_insert(spec, *args):
        if spec is SALE_SPEC:
            raise SimulatedInterruption
        original_insert_new(spec, *args)

    monkeypatch.setattr(warehouse, "insert_new", interrupt_sale_insert)
    with pytest.raises(SimulatedInterruption):
        load_staged(warehouse, staged, "line_no", reset=True, load_id="monday")

    restarted = Warehouse(spark, warehouse.location, [SALE_SPEC, SHOP_SPEC])
    assert restarted.can_resume("monday") and not restarted.can_resume("tuesday")
    assert list(load_staged(restarted, staged, "line_no", load_id="monday")) == ["sale"]
    assert (
        to_sorted_tuples(restarted.read(SHOP_SPEC)),
        to_sorted_tuples(restarted.read(SALE_SPEC)),
    ) == (SHOP_ROWS, SALE_ROWS)


@pytest.mark.parametrize(("table", "column"), [("sale", "r"), ("shop", "shopId")])
def test_missing_column_raises_schema_error(warehouse, staged, table, column):
    with pytest.raises(SchemaError):
        load_staged(warehouse, {table: staged[table].drop(column)}, "line_no")


@pytest.mark.parametrize(
    "keys", [[("a", 1)], [("c", 1), ("c", 1)], [(None, 1)], [("c", 9)]]
)
def test_append_with_key_violation_commits_no_rows(spark, warehouse, keys):
    warehouse.create()
    warehouse.append(
        SHOP_SPEC, create_df(spark, "shop_id bigint", [(1,)]), verify=False
    )
    warehouse.append(
        SALE_SPEC,
        create_df(spark, "id string, shop_id bigint", [("a", None)]),
        verify=False,
    )
    with pytest.raises(KeyViolationError):
        warehouse.append(
            SALE_SPEC,
            create_df(spark, "id string, shop_id bigint", [("fine", 1), *keys]),
        )
    assert to_sorted_tuples(warehouse.keys(SALE_SPEC)) == [("a",)]


def test_one_invalid_line_rejects_the_entire_file(spark, warehouse):
    lines = [(1, 1, "5", "A"), (1, 2, "x", "B"), (2, 1, "5", "C"), (3, 1, "5", "D")]
    lines_df = create_df(
        spark, "file_id bigint, row_no int, shop_id string, zip string", lines
    )
    report_df = load_whole_files(warehouse, SHOP_SPEC, lines_df)
    assert to_sorted_tuples(report_df) == [(1, 2, 1, 0), (2, 1, 0, 1), (3, 1, 0, 0)]
    assert to_sorted_tuples(warehouse.read(SHOP_SPEC)) == [(5, "C", None)]
