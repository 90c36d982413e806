"""Streaming jobs that land, load and monitor data as files arrive.

Each job streams one table from the data folder. Rerunning with the same ``output`` resumes from the
checkpoint; with an ``interval`` the job keeps running. Results do not depend on batch boundaries.
"""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.values import nan_to_null, to_utc_date
from starforge.plans import loaded_form, model
from starforge.plans.inputs import SCHEMAS, has_id, read_table, table_path
from starforge.registry import job
from starforge.sources.record_fields import record_string
from starforge.streaming import sinks
from starforge.streaming.runner import upsert_streaming_aggregate, read_parquet_stream
from starforge.workspace import scratch_path


@job
def stream_land_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Land incoming responses once per request, and return each one's outcome and record counts."""
    responses = _read_table_stream(spark, data_dir, "api_responses")
    requests, records = sinks.land(
        responses, output or scratch_path(spark, "landing"), interval
    )
    counts = records.groupBy("request_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(record_string("id") != "").alias("n_with_id"),
    )
    return requests.join(counts, "request_id", "left").fillna(0)


@job
def stream_insert_first_seen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Insert the first record of each new property. Existing rows are never updated.

    Files must arrive in ``record_seq`` order.
    """
    measures = map(
        loaded_form.fact_column, ["bedrooms", "bathrooms", "last_sale_price"]
    )
    records = _read_table_stream(spark, data_dir, "property_records").filter(has_id())
    return sinks.insert_first_seen(
        records.select("id", "record_seq", "fetched_at", *measures),
        stored_keys=read_table(spark, data_dir, "stored_fact").select("id"),
        order="record_seq",
        folder=output or scratch_path(spark, "first-seen"),
        interval=interval,
    )


@job
def stream_upsert_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each property's latest state. Late-arriving older records never overwrite it."""
    property_state = F.struct(
        "record_seq",
        "fetched_at",
        "zip_code",
        nan_to_null(F.col("square_footage")).alias("square_footage"),
        "last_sale_date",
        nan_to_null(F.col("last_sale_price")).alias("last_sale_price"),
    )
    latest_df = (
        _read_table_stream(spark, data_dir, "property_records")
        .filter(has_id())
        .groupBy("id")
        .agg(
            F.max_by(property_state, F.struct("fetched_at", "record_seq")).alias(
                "latest"
            ),
            F.count("*").alias("n_records"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .select("id", "latest.*", "n_records", "first_fetched_at")
    )
    return upsert_streaming_aggregate(
        latest_df, ["id"], output or scratch_path(spark, "latest"), interval
    )


@job
def stream_maintain_star(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally load the location and sale dimensions and add surrogate keys to each record.

    Existing keys never change. If files arrive in ``record_seq`` order, the keys match those of a
    single batch run.
    """
    spec = dataclasses.replace(
        model.PROPERTY_STAR,
        dimensions=[model.LOCATION, model.SALE],
        fact_columns=["id", "location_id", "sales_id"],
    )
    records = _read_table_stream(spark, data_dir, "property_records")
    star_tables = sinks.append_to_star(
        records, spec, output or scratch_path(spark, "star"), interval
    )
    return star_tables[spec.fact_name]


@job
def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count records and missing values per UTC day and state, including all late-arriving data."""
    blank_location_flags = (
        F.coalesce(name, F.lit("")) == "" for name in model.LOCATION.columns
    )
    price = F.coalesce(nan_to_null(F.col("last_sale_price")), F.lit(0.0))
    counts = (
        _read_table_stream(spark, data_dir, "property_records")
        .groupBy(to_utc_date(F.col("fetched_at")).alias("fetch_day"), "state")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(~has_id()).alias("n_no_id"),
            F.count_if(F.greatest(*blank_location_flags)).alias(
                "n_incomplete_location"
            ),
            F.count_if(price == 0).alias("n_no_price"),
            F.count_if(F.col("features").isNull()).alias("n_no_features"),
        )
    )
    folder = output or scratch_path(spark, "daily-quality")
    return upsert_streaming_aggregate(counts, ["fetch_day", "state"], folder, interval)


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )
