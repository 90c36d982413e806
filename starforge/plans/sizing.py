"""Low-cost estimates for planning a load: cardinalities, quantiles and hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.values import to_utc_date
from starforge.operators.columns import fill_defaults
from starforge.operators.sketches import (
    estimate_distinct_growth,
    fingerprint,
    find_frequent_values,
)
from starforge.plans import model
from starforge.plans.inputs import read_table, with_location
from starforge.registry import job

_PERCENTILES = [5, 25, 50, 75, 95]
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
_HOT_KEY_SHARE = 0.01


@job
def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly growth in distinct properties, locations, sales and feature strings."""
    records = fill_defaults(
        read_table(spark, data_dir, "property_records"), model.DEFAULTS
    )
    monthly = records.withColumn(
        "fetch_month", F.trunc(to_utc_date(F.col("fetched_at")), "month")
    )
    keys = {
        "property": F.when(F.col("id").isNotNull(), fingerprint("id")),
        "location": fingerprint(*model.LOCATION.columns),
        "sale": fingerprint(*model.SALE.columns),
        "features": fingerprint("features"),
    }
    growth = estimate_distinct_growth(monthly, "fetch_month", keys)
    return growth.withColumnRenamed("distinct_in_period", "distinct_in_month")


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five sale price percentiles per state, with a rank error of at most 0.2%."""
    facts = read_table(spark, data_dir, "stored_fact").filter(
        F.col("last_sale_price") > 0
    )
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    price = F.col("last_sale_price").cast("double")
    quantiles = F.percentile_approx(price, probabilities, _QUANTILE_ACCURACY)
    price_by_percentile = F.map_from_arrays(F.lit(_PERCENTILES), quantiles)
    return (
        with_location(facts, data_dir, "state")
        .groupBy("state")
        .agg(F.count("*").alias("n_priced"), price_by_percentile.alias("at"))
        .select("*", F.explode("at").alias("pct", "price"))
        .select("state", "pct", "n_priced", "price")
    )


@job
def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that occur in at least 1% of fact rows, such as the no-sale key."""
    facts = read_table(spark, data_dir, "stored_fact")
    hot_keys = find_frequent_values(
        facts, list(model.FACT_PROPERTY.foreign_keys), _HOT_KEY_SHARE
    )
    return hot_keys.toDF("column_name", "key_value", "estimated_rows", "n_facts")
