"""Star schema maintenance jobs: key lookups, dimension appends, merges, pruning and export."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import files
from starforge.functions.cells import empty_to_null, sentinels_to_null
from starforge.operators.columns import nans_to_null
from starforge.operators.dedupe import last_non_null_per_key, last_per_key
from starforge.operators.dimensions import (
    attach_surrogate_keys,
    deduplicate_stored_members,
    extend_dimension,
)
from starforge.operators.history import upsert, build_validity_periods
from starforge.operators.joins import lookup, lookup_all
from starforge.plans import loaded_form, model
from starforge.plans.inputs import STORED, read_records_with_id, read_table
from starforge.plans.load import property_warehouse
from starforge.plans.refresh import copy_stored_tables
from starforge.registry import job
from starforge.sources.tables import replace_partitioned, replace_tables
from starforge.workspace import materialize, scratch_path

_MEASURES = ["bedrooms", "square_footage", "last_sale_date", "last_sale_price"]
_MISSING_DOCUMENT_PATTERN = rf"^[ \t\r\n]*+(?:NaN|null|{model.UNKNOWN})?[ \t\r\n]*+\z"


def with_stored_location(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the lowest matching ``location_id`` and ``n_matches`` to each record.

    Location columns are converted to the warehouse format. If ``records`` already has a
    ``location_id`` column, it is returned unchanged.
    """
    if model.LOCATION.key in records.columns:
        return records
    other_columns = [
        name for name in records.columns if name not in model.LOCATION.columns
    ]
    normalised = records.select(*other_columns, *loaded_form.location_columns())
    members = deduplicate_stored_members(locations, model.LOCATION)
    keyed = attach_surrogate_keys(
        normalised, [model.LOCATION], {model.LOCATION.name: members}
    )
    return keyed.withColumnRenamed("n_members", "n_matches").fillna({"n_matches": 0})


@job
def attach_stored_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's key in the stored location dimension using a null-safe join."""
    records = read_table(spark, data_dir, "property_records")
    keyed = with_stored_location(
        records, read_table(spark, data_dir, "stored_location")
    )
    return keyed.select("record_seq", "id", "location_id", "n_matches")


@job
def extend_dim_sale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new sales to a copy of the sale dimension, continuing from its maximum key."""
    warehouse = property_warehouse(spark, output)
    copy_stored_tables(data_dir, warehouse, [model.DIM_SALE])
    records = read_table(spark, data_dir, "property_records")
    sales = records.select("record_seq", *loaded_form.sale_columns())
    new_sales, _ = extend_dimension(
        sales, warehouse.read(model.DIM_SALE), model.SALE, "record_seq"
    )
    warehouse.append(model.DIM_SALE, new_sales, verify=False)

    max_stored_key = (
        read_table(spark, data_dir, "stored_sale").select(F.max("sales_id")).scalar()
    )
    is_new = F.coalesce(F.col("sales_id") > max_stored_key, F.lit(True))
    return warehouse.read(model.DIM_SALE).withColumn("is_new", is_new)


@job
def upsert_latest_properties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each property's latest record into a measures table seeded from the fact table.

    The ``outcome`` column records how this upsert affected each row.
    """
    output = output or scratch_path(spark, "measures")
    files.finish_replacement(output)
    if files.exists(f"{output}/measures"):
        target = spark.read.parquet(f"{output}/measures")
    else:
        target = read_table(spark, data_dir, "stored_fact")
    measure_columns = map(loaded_form.fact_column, _MEASURES)
    records = read_records_with_id(spark, data_dir, "fetched_at", *measure_columns)
    latest = last_per_key(records, ["id"], ["fetched_at", "record_seq"])
    merged = upsert(target.select("id", *_MEASURES), latest, "id")
    return replace_tables({"measures": merged}, output)["measures"]


@job
def property_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each property's SCD Type 2 history, which a first-row-wins load would lose."""
    tracked_columns = [*_MEASURES, "owner_occupied"]
    records = nans_to_null(
        read_records_with_id(spark, data_dir, "fetched_at", *tracked_columns)
    )
    return build_validity_periods(
        records, "id", ["fetched_at", "record_seq"], tracked_columns
    )


@job
def merge_property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each property's records into one, taking the latest non-missing value per column.

    When the latest record lacks a value, an earlier value is often a better fallback than a
    default. Null, NaN, empty strings, ``unknown`` and JSON null documents count as missing.
    """
    scalar_columns = (
        (
            sentinels_to_null(F.col(name), ["", model.UNKNOWN]).alias(name)
            if sql_type == "string"
            else name
        )
        for name, (_, sql_type) in model.SCALAR_FIELDS.items()
        if name != "id"
    )
    nested_columns = (
        F.when(~F.col(name).rlike(_MISSING_DOCUMENT_PATTERN), F.col(name)).alias(name)
        for name in model.NESTED_FIELDS
    )
    records = nans_to_null(
        read_records_with_id(
            spark, data_dir, "fetched_at", *scalar_columns, *nested_columns
        )
    )
    n_records = F.count("*").alias("n_records")
    return last_non_null_per_key(
        records, ["id"], ["fetched_at", "record_seq"], n_records
    )


@job
def prune_unused_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dimensions without their unreferenced members and return the removed keys."""
    facts = read_table(spark, data_dir, "stored_fact")
    specs = model.FACT_PROPERTY.foreign_keys.values()
    stored = {
        spec.name: read_table(spark, data_dir, STORED[spec.name]) for spec in specs
    }
    referenced = {
        spec.name: stored[spec.name].join(
            facts.select(spec.key).distinct(), spec.key, "left_semi"
        )
        for spec in specs
    }
    retained = replace_tables(referenced, output or scratch_path(spark, "pruned"))
    removed = (
        stored[spec.name]
        .join(retained[spec.name], spec.key, "left_anti")
        .select(
            F.lit(spec.name.removeprefix("dim_")).alias("dimension_name"),
            F.col(spec.key).alias("member_id"),
        )
        for spec in specs
    )
    return functools.reduce(DataFrame.unionByName, removed)


@job
def merge_equal_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate sale members made equal by date truncation and remap facts to the lowest key."""
    sales = read_table(spark, data_dir, "stored_sale")
    facts = read_table(spark, data_dir, "stored_fact")
    deduplicated = deduplicate_stored_members(sales, model.SALE)
    members = sales.withColumnRenamed("sales_id", "old_sales_id")
    key_mapping = lookup(members, deduplicated, model.SALE.columns)
    remapped = lookup(
        facts.withColumnRenamed("sales_id", "old_sales_id"),
        materialize(key_mapping.select("old_sales_id", "sales_id", "n_members")),
        ["old_sales_id"],
    )
    replace_tables(
        {
            model.DIM_SALE.name: deduplicated.select(*sales.columns),
            model.FACT_PROPERTY.name: remapped.select(*facts.columns),
        },
        output or scratch_path(spark, "merged-sales"),
    )
    return remapped.select("id", "old_sales_id", "sales_id", "n_members").fillna(
        {"n_members": 0}
    )


@job
def export_wide_properties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the fact table to its dimensions and export one wide table partitioned by state."""
    sales = read_table(spark, data_dir, "stored_sale").toDF(
        "sales_id", "sale_date", "sale_price"
    )
    # Join the largest dimension first, while the rows are still narrow.
    dimensions = [
        (sales, ["sales_id"]),
        (read_table(spark, data_dir, "stored_features"), ["features_id"]),
        (read_table(spark, data_dir, "stored_location"), ["location_id"]),
    ]
    denormalised = lookup_all(
        read_table(spark, data_dir, "stored_fact"), dimensions
    ).select(
        "id",
        "city",
        empty_to_null(F.col("state")).alias("state"),
        "zip_code",
        "county",
        "bedrooms",
        "bathrooms",
        "square_footage",
        "year_built",
        "legal_description",
        "sale_date",
        "sale_price",
        "features",
    )
    return replace_partitioned(
        denormalised, output or scratch_path(spark, "export"), "state", "id"
    )
