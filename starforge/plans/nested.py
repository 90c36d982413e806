"""Jobs that repair, validate and flatten the nested JSON columns of property records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import documents, parts
from starforge.functions.binding import let
from starforge.functions.cells import parse_day
from starforge.functions.parts import as_boolean, as_number, as_string
from starforge.operators.columns import with_costly_columns
from starforge.operators.dedupe import last_per_key
from starforge.operators.skew import repartition_for_parallelism
from starforge.plans import model
from starforge.plans.inputs import read_first_records, read_records_with_id, read_table
from starforge.registry import job

_FEATURE_COLUMNS = {
    "architecture_type": ("architectureType", as_string),
    "roof_type": ("roofType", as_string),
    "heating_type": ("heatingType", as_string),
    "cooling": ("cooling", as_boolean),
    "garage": ("garage", as_boolean),
    "pool": ("pool", as_boolean),
    "floor_count": ("floorCount", as_number),
    "garage_spaces": ("garageSpaces", as_number),
}


def document_fields(column_name: str, *keys: str) -> Column:
    """Extract ``keys`` from a JSON object column that may be string-encoded multiple times."""
    return parts.extract_fields(parts.from_document(F.col(column_name)), keys)


def yearly_fields(column_name: str, *keys: str) -> Column:
    """Map each four-digit year in a JSON object column to its fields named in ``keys``."""

    def parse_year_entry(entry: Column) -> Column:
        return F.struct(
            entry["key"].cast("int"), parts.extract_fields(entry["value"], keys)
        )

    entries = parts.extract_entries(parts.from_document(F.col(column_name)))
    year_entries = F.filter(entries, lambda entry: entry["key"].rlike(r"^\d{4}\z"))
    return F.map_from_entries(F.transform(year_entries, parse_year_entry))


def history_events() -> Column:
    """Return a record's dated events as structs of ``event_date``, ``event_name`` and ``price``."""

    def parse_event(entry: Column) -> Column:
        event_date = F.when(
            F.length(entry["key"]) == len("yyyy-MM-dd"), parse_day(entry["key"])
        )
        return let(
            parts.extract_fields(entry["value"], ["event", "price"]),
            lambda fields: F.struct(
                F.when(fields.isNotNull(), event_date).alias("event_date"),
                as_string(fields["event"]).alias("event_name"),
                as_number(fields["price"]).alias("price"),
            ),
        )

    events = F.transform(
        parts.extract_entries(parts.from_document(F.col("history"))), parse_event
    )
    return F.filter(events, lambda event: event["event_date"].isNotNull())


@job
def unwrap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all string-encoding layers of the features JSON and report the encoding depth."""
    records = read_table(spark, data_dir, "property_records").select(
        "record_seq", "features"
    )
    is_missing = documents.is_missing_json(F.col("features"))
    value = F.col("value")
    fallback = F.when(is_missing, documents.MISSING_TOKEN).otherwise(
        documents.EMPTY_OBJECT
    )
    outcome = (
        F.when(is_missing, "absent")
        .when(value.isNull(), "fallback")
        .otherwise("decoded")
    )
    return (
        repartition_for_parallelism(records)
        .transform(with_costly_columns, peeled=documents.peel(F.col("features")))
        .transform(with_costly_columns, value=documents.decode(F.col("peeled.text")))
        .select(
            "record_seq",
            F.coalesce(documents.normalize_json(value), fallback).alias("features"),
            outcome.alias("outcome"),
            F.col("peeled.layers").alias("n_layers"),
        )
    )


@job
def repair_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert double-encoded or malformed tax, history, owner and HOA documents to valid JSON."""
    columns = [name for name in model.NESTED_FIELDS if name != "features"]
    records = read_table(spark, data_dir, "property_records").select(
        "record_seq", *columns
    )
    repaired = F.transform(F.array(*columns), documents.repair)
    return with_costly_columns(
        repartition_for_parallelism(records), repaired=repaired
    ).select(
        "record_seq",
        *(F.col("repaired")[index].alias(name) for index, name in enumerate(columns))
    )


@job
def parse_staged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged features JSON, decoding each document exactly once."""
    staged = read_table(spark, data_dir, "staged_features")
    raw_json = F.col("features")
    value = F.col("value")
    is_missing = (
        documents.is_missing_json(raw_json)
        | (raw_json == "")
        | value.eqNullSafe("null")
    )
    kind = F.when(is_missing, "missing").when(value.isNull(), "malformed")
    return with_costly_columns(staged, value=documents.decode(raw_json)).select(
        "line_no",
        "features_id",
        kind.otherwise(documents.kind(value)).alias("kind"),
        F.when(~is_missing, documents.normalize_json(value)).alias("parsed"),
        F.array_size(parts.keys(value)).alias("n_keys"),
    )


@job
def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each property's features and HOA fee into typed columns."""
    properties = with_costly_columns(
        read_first_records(spark, data_dir, "features", "hoa"),
        traits=document_fields(
            "features", *(key for key, _ in _FEATURE_COLUMNS.values())
        ),
        dues=document_fields("hoa", "fee"),
    )
    features = F.col("traits")
    typed_cols = (
        cast(features[key]).alias(name)
        for name, (key, cast) in _FEATURE_COLUMNS.items()
    )
    return properties.select(
        "id", *typed_cols, as_number(F.col("dues.fee")).alias("hoa_fee")
    )


@job
def flatten_tax_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's yearly assessment, tax, tax rate and year-over-year value ratio."""
    properties = with_costly_columns(
        read_first_records(spark, data_dir, "tax_assessments", "property_taxes"),
        assessed=yearly_fields("tax_assessments", "value", "land", "improvements"),
        taxed=yearly_fields("property_taxes", "total"),
    )
    assessments = F.col("assessed")
    taxes = F.col("taxed")

    def build_year_row(year: Column) -> Column:
        return F.struct(
            year.alias("tax_year"),
            as_number(assessments[year]["value"]).alias("assessed_value"),
            as_number(assessments[year]["land"]).alias("land_value"),
            as_number(assessments[year]["improvements"]).alias("improvement_value"),
            as_number(taxes[year]["total"]).alias("tax_total"),
            as_number(assessments[year - 1]["value"]).alias("value_before"),
        )

    years = F.flatten(
        F.array_compact(F.array(F.map_keys(assessments), F.map_keys(taxes)))
    )
    value = F.col("assessed_value")
    prior_value = F.col("value_before")
    return (
        properties.select(
            "id", F.inline(F.transform(F.array_distinct(years), build_year_row))
        )
        .withColumn("tax_rate", F.when(value > 0, F.col("tax_total") / value))
        .withColumn("value_ratio", F.when(prior_value > 0, value / prior_value))
        .drop("value_before")
    )


@job
def flatten_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all records' history events, keeping the latest record per property and date."""
    records = repartition_for_parallelism(
        read_records_with_id(spark, data_dir, "fetched_at", "history")
    )
    order_by = ["fetched_at", "record_seq"]
    events = records.select("id", *order_by, F.inline(history_events()))
    latest = last_per_key(
        events, ["id", "event_date"], order_by, F.count("*").alias("n_records")
    )
    return latest.drop(*order_by)
