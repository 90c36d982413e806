"""Schemas and readers for the Parquet input tables in a job's data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.columns import serialize_nested_columns, project
from starforge.operators.dedupe import first_per_key
from starforge.operators.joins import lookup
from starforge.plans import model
from starforge.sources.http import RESPONSE_COLUMNS
from starforge.specs import TableSpec

# First column of every staged table: the position of the record or dimension row in the extract.
LINE_NO = "line_no"

STAGED = {
    model.DIM_LOCATION.name: "staged_location",
    model.DIM_SALE.name: "staged_sale",
    model.DIM_FEATURES.name: "staged_features",
    model.FACT_PROPERTY.name: "staged_fact",
}
STORED = {
    table: staged.replace("staged_", "stored_") for table, staged in STAGED.items()
}
# A later extract that mostly overlaps the stored properties, staged but not yet loaded.
NEXT = {table: staged.replace("staged_", "next_") for table, staged in STAGED.items()}
EXTRACTS = {"staged": STAGED, "next": NEXT}


def _staged_columns(spec: TableSpec) -> dict[str, str]:
    return {
        LINE_NO: "bigint",
        **dict.fromkeys([*spec.columns, *spec.ignored], "string"),
    }


SCHEMAS = {
    "api_responses": RESPONSE_COLUMNS,
    "property_records": {
        "record_seq": "bigint",
        "batch_id": "bigint",
        "fetched_at": "timestamp",
        **{name: sql_type for name, (_, sql_type) in model.SCALAR_FIELDS.items()},
        **dict.fromkeys(model.NESTED_FIELDS, "string"),
    },
    "fact_csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "csv_text": "string",
    },
    "events": {
        "event_id": "bigint",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
    **{STAGED[spec.name]: _staged_columns(spec) for spec in model.TABLES},
    **{NEXT[spec.name]: _staged_columns(spec) for spec in model.TABLES},
    **{STORED[spec.name]: spec.columns for spec in model.TABLES},
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, serializing nested columns to JSON strings."""
    return project(
        serialize_nested_columns(spark.read.parquet(table_path(data_dir, table_name))),
        SCHEMAS[table_name],
    )


def has_id() -> Column:
    """Return a predicate for records whose property ID is not null, empty or ``unknown``."""
    return F.col("id").isNotNull() & ~F.col("id").isin("", model.UNKNOWN)


def read_records_with_id(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Read ``id``, ``record_seq`` and ``columns`` from the records that have a property ID."""
    records = read_table(spark, data_dir, "property_records")
    return records.filter(has_id()).select("id", "record_seq", *columns)


def read_first_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``id`` and ``columns`` from each property's first record, the one the loader keeps."""
    records = read_records_with_id(spark, data_dir, *columns)
    return first_per_key(records, ["id"], ["record_seq"]).drop("record_seq")


def with_location(df: DataFrame, data_dir: str, *columns: str | Column) -> DataFrame:
    """Left join ``columns`` from the stored location dimension on ``location_id``."""
    locations = read_table(df.sparkSession, data_dir, "stored_location")
    return lookup(df, locations.select("location_id", *columns), ["location_id"])
