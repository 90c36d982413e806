"""Source monitoring jobs: API response health, coverage estimates and data drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.values import to_utc_date
from starforge.operators.dedupe import first_per_key
from starforge.operators.profiling import missing_value_drift
from starforge.plans import model
from starforge.plans.inputs import read_records_with_id, read_table
from starforge.registry import job
from starforge.sources import landing


@job
def response_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by UTC date, status code and outcome to detect throttling and outages."""
    n_requests = F.col("n_requests")
    return (
        landing.parse_responses(read_table(spark, data_dir, "api_responses"))
        .groupBy(
            to_utc_date(F.col("fetched_at")).alias("fetch_day"),
            "status_code",
            "outcome",
        )
        .agg(
            F.count("*").alias("n_requests"),
            F.coalesce(F.sum(F.array_size("records")), F.lit(0)).alias("n_records"),
        )
        .withColumn(
            "day_share",
            n_requests / F.sum(n_requests).over(Window.partitionBy("fetch_day")),
        )
    )


@job
def estimate_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the source's property count per state to help decide when to stop fetching.

    The source returns random samples, so the number of unseen properties can be estimated from
    those seen exactly once and twice. ``estimated_properties`` is the bias-corrected Chao1 lower
    bound. ``new_record_chance`` is the Good-Turing probability that the state's next record is a
    new property. Each property is assigned to the state of its first record.
    """
    records = read_records_with_id(spark, data_dir, "state")
    n_seen_once = F.col("n_seen_once").cast("double")
    n_seen_twice = F.col("n_seen_twice")
    estimated_unseen = n_seen_once * (n_seen_once - 1) / (2 * (n_seen_twice + 1))
    return (
        first_per_key(records, ["id"], ["record_seq"], F.count("*").alias("sightings"))
        .groupBy("state")
        .agg(
            F.sum("sightings").alias("n_records"),
            F.count("*").alias("n_properties"),
            F.count_if(F.col("sightings") == 1).alias("n_seen_once"),
            F.count_if(F.col("sightings") == 2).alias("n_seen_twice"),
        )
        .withColumn("estimated_properties", F.col("n_properties") + estimated_unseen)
        .withColumn("new_record_chance", n_seen_once / F.col("n_records"))
    )


@job
def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's missing-value rate per column against all other batches.

    If the source stops sending a field, it is filled with defaults and loads without errors.
    This report surfaces it as a large ``z_score``.
    """
    records = read_table(spark, data_dir, "property_records")
    return missing_value_drift(
        records.select("batch_id", *model.RECORD_FIELDS), "batch_id"
    )
