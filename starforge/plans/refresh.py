"""End-to-end jobs for full and incremental warehouse refreshes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.errors import ExtractError
from starforge.operators.dedupe import first_per_key
from starforge.operators.dimensions import extend_dimension
from starforge.operators.joins import lookup, lookup_all, prefilter_by_keys
from starforge.operators.skew import is_broadcastable, repartition_for_parallelism
from starforge.plans import loaded_form, model
from starforge.plans.extract import build_page_requests
from starforge.plans.inputs import LINE_NO, STORED, has_id, read_table
from starforge.plans.load import property_warehouse, publish
from starforge.plans.staging import stage_star
from starforge.registry import job
from starforge.sources import http, landing
from starforge.sources.jdbc import Database
from starforge.sources.loading import load_staged
from starforge.sources.record_fields import typed_records
from starforge.sources.warehouse import SOURCE, Warehouse
from starforge.specs import DimensionSpec, TableSpec
from starforge.workspace import (
    run_concurrently,
    materialize,
    scratch_path,
    short_lived_steps,
)


def refresh(
    responses: DataFrame,
    staging: str,
    warehouse: Warehouse,
    strict: bool = False,
    sliced: bool = False,
) -> dict[str, DataFrame]:
    """Land the responses, stage the star schema as CSV, then reset and reload the warehouse.

    Landed data and CSV files are kept in ``landing`` and ``csv`` under ``staging``. With
    ``strict``, a failed response or an invalid staged row fails the run before the warehouse is
    modified. An empty extract (e.g. after an outage) always fails the run if it would overwrite
    existing rows. ``sliced`` is passed to ``land_responses``. Returns each table's conformed rows.
    """
    landed = landing.land_responses(responses, f"{staging}/landing", strict, sliced)
    if warehouse.has_rows() and landed.isEmpty():
        raise ExtractError(f"no response holds a record; see {staging}/landing/failed")
    raw_records = landed.select(
        F.col("record_no").alias(model.PROPERTY_STAR.order), "record_json"
    )
    fields = {**model.SCALAR_FIELDS, "features": model.NESTED_FIELDS["features"]}
    # Lost cache blocks are recomputed from the landed files.
    records = (
        typed_records(repartition_for_parallelism(raw_records), fields)
        .drop("n_mistyped")
        .persist()
    )
    try:
        # Populate the cache first, or each concurrent dimension build would reparse uncached rows.
        records.count()
        staged = stage_star(records, f"{staging}/csv")
    finally:
        records.unpersist()
    return load_staged(
        warehouse, staged, LINE_NO, reset=True, strict=strict, verify=True
    )


def append_extract(records: DataFrame, warehouse: Warehouse) -> None:
    """Insert the first record of each new property, leaving existing rows unchanged.

    New dimension rows are committed before the facts that reference them, and each step inserts
    only missing rows. The load is therefore idempotent, even after an interrupted run.
    """
    fact = model.FACT_PROPERTY
    star = model.PROPERTY_STAR
    measures = [
        name
        for name in fact.columns
        if name != fact.key and name not in fact.foreign_keys
    ]
    candidates = records.filter(has_id()).select(*star.input_columns)
    existing_ids = prefilter_by_keys(warehouse.keys(fact), candidates, [fact.key])
    if is_broadcastable(existing_ids):
        unmatched = candidates.join(F.broadcast(existing_ids), fact.key, "left_anti")
        deduplicated = first_per_key(unmatched, [fact.key], [star.order])
    else:
        # Deduplicate first to reduce skewed ids before the single shuffle shared with the join.
        deduplicated = first_per_key(candidates, [fact.key], [star.order])
        deduplicated = deduplicated.join(existing_ids, fact.key, "left_anti")
    new_records = materialize(
        deduplicated.select(
            fact.key,
            star.order,
            *loaded_form.location_columns(),
            *loaded_form.sale_columns(),
            "features",
            F.struct(*map(loaded_form.fact_column, measures)).alias("measures"),
        )
    )
    # Existing facts may have orphaned foreign keys, which new dimension rows must not reuse.
    used_keys = warehouse.read(fact).select(*fact.foreign_keys)
    for table in fact.foreign_keys.values():
        used_keys = used_keys.unionByName(
            warehouse.keys(table), allowMissingColumns=True
        )
    max_keys = used_keys.agg(
        *(F.max(key).alias(key) for key in fact.foreign_keys)
    ).first()

    def load_dimension(dimension: DimensionSpec) -> tuple[DataFrame, Sequence[str]]:
        table = fact.foreign_keys[dimension.key]
        max_key = max_keys[dimension.key] or 0
        new_members, key_lookup = extend_dimension(
            new_records, warehouse.read(table), dimension, star.order, max_key
        )
        warehouse.append(table, new_members, verify=False)
        return key_lookup, dimension.columns

    new_facts = lookup_all(
        new_records, run_concurrently(warehouse.spark, load_dimension, star.dimensions)
    )
    source = F.col(star.order).alias(SOURCE)
    warehouse.append(
        fact, new_facts.select(fact.key, *fact.foreign_keys, "measures.*", source)
    )


def copy_stored_tables(
    data_dir: str, warehouse: Warehouse, specs: list[TableSpec]
) -> None:
    """Seed the warehouse with the stored tables, unmodified. Each table is copied only once."""

    def copy_table(spec: TableSpec) -> None:
        if warehouse.is_new(spec):
            stored = read_table(warehouse.spark, data_dir, STORED[spec.name])
            warehouse.append(spec, stored, verify=False)

    warehouse.create()
    run_concurrently(warehouse.spark, copy_table, specs)


@job
def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    database: Database | None = None,
) -> DataFrame:
    """Rebuild the star schema from the logged API responses and return the fact rows.

    If ``database`` is given, its star schema is also replaced.
    """
    output = output or scratch_path(spark, "refresh")
    warehouse = _rebuild(
        read_table(spark, data_dir, "api_responses"), output, strict, database
    )
    zip_codes = warehouse.read(model.DIM_LOCATION).select("location_id", "zip_code")
    return lookup(
        warehouse.read(model.FACT_PROPERTY), zip_codes, ["location_id"]
    ).select(
        "id",
        *model.FACT_PROPERTY.foreign_keys,
        "zip_code",
        "bathrooms",
        "last_sale_date",
        "last_sale_price",
    )


@job
def refresh_from_service(
    spark: SparkSession,
    endpoint: str,
    output: str,
    headers: Mapping[str, str],
    pages: int = 1,
    strict: bool = False,
    database: Database | None = None,
) -> DataFrame:
    """Rebuild the warehouse from the HTTP API (100,000 records per page) and return the facts."""
    responses = http.fetch_responses(
        build_page_requests(spark, endpoint, pages), headers
    )
    return _rebuild(responses, output, strict, database).read(model.FACT_PROPERTY)


@job
def refresh_from_files(
    spark: SparkSession,
    json_path: str,
    output: str,
    strict: bool = False,
    database: Database | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse from saved extracts, in path order, and return the fact rows.

    A file that is not a single JSON array is reported and quarantined under ``landing/failed`` in
    the staging directory. Records from other files are unaffected.
    """
    responses = landing.read_json_arrays(spark, json_path)
    warehouse = _rebuild(responses, output, strict, database, staging, sliced=True)
    return warehouse.read(model.FACT_PROPERTY)


@job
def incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append records to a copy of the stored star schema, preserving keys, and return all facts.

    ``old_location_id`` and ``old_sales_id`` are set only if the dimension row already existed.
    """
    warehouse = property_warehouse(spark, output)
    copy_stored_tables(data_dir, warehouse, model.TABLES)
    append_extract(read_table(spark, data_dir, "property_records"), warehouse)

    def build_lookup(spec: TableSpec, **columns: str) -> tuple[DataFrame, list[str]]:
        key = F.col(spec.key)
        max_stored_key = (
            read_table(spark, data_dir, STORED[spec.name]).select(F.max(key)).scalar()
        )
        dim_lookup = warehouse.read(spec).select(
            key,
            F.when(key <= max_stored_key, key).alias(f"old_{spec.key}"),
            *(F.col(name).alias(alias) for alias, name in columns.items()),
        )
        return dim_lookup, [spec.key]

    facts = warehouse.read_with_source(model.FACT_PROPERTY)
    locations = build_lookup(model.DIM_LOCATION, zip_code="zip_code", county="county")
    sales = build_lookup(
        model.DIM_SALE, sale_date="last_sale_date", sale_price="last_sale_price"
    )
    return lookup_all(facts, [locations, sales]).select(
        "id",
        F.col(SOURCE).isNotNull().alias("inserted"),
        "old_location_id",
        "old_sales_id",
        "zip_code",
        "county",
        "sale_date",
        "sale_price",
    )


def _rebuild(
    responses: DataFrame,
    output: str,
    strict: bool,
    database: Database | None,
    staging: str | None = None,
    sliced: bool = False,
) -> Warehouse:
    warehouse = property_warehouse(responses.sparkSession, f"{output}/warehouse")
    with short_lived_steps(responses.sparkSession):
        refresh(responses, staging or f"{output}/staging", warehouse, strict, sliced)
        # Skip publishing an empty extract so that it cannot wipe the database.
        if database and warehouse.has_rows():
            publish(warehouse, database)
    return warehouse
