"""Market reports on the loaded star schema.

The loader stores missing numbers as 0, so only positive values count as known. Where possible,
reports pre-aggregate the fact table by foreign key to reduce the size of the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import documents, parts
from starforge.operators.dedupe import top_n_per_key
from starforge.operators.joins import join_null_safe, lookup, lookup_all
from starforge.operators.medians import exact_median
from starforge.operators.skew import with_size_statistics
from starforge.plans.inputs import read_table, with_location
from starforge.registry import job

_LOCATION_COLUMNS = ["state", "county", "city"]
_TOP_SALES = 10
_COMPARABLE_DAYS = 365
_OUTLIER_FACTOR = 4
_MIN_PEERS = 5


def _positive_or_null(name: str) -> Column:
    return F.when(F.col(name) > 0, F.col(name))


def _ratio(numerator: Column, denominator: Column) -> Column:
    # Cast to double: dividing two high-precision decimals would keep only six decimal places.
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _has_price_and_area() -> Column:
    return (F.col("last_sale_price") > 0) & (F.col("square_footage") > 0)


@job
def price_rollup_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up property count, total and median sale price by city, county, state and overall."""

    def build_rollup_key(depth: int) -> Column:
        name = _LOCATION_COLUMNS[depth - 1] if depth else "all"
        null_columns = (
            F.lit(None).cast("string").alias(column)
            for column in _LOCATION_COLUMNS[depth:]
        )
        return F.struct(
            F.lit(name).alias("level_name"), *_LOCATION_COLUMNS[:depth], *null_columns
        )

    facts = read_table(spark, data_dir, "stored_fact")
    price = _positive_or_null("last_sale_price").alias("price")
    counts = with_size_statistics(facts.groupBy("location_id", price).count())
    levels = F.array(*map(build_rollup_key, range(len(_LOCATION_COLUMNS) + 1)))
    prices = with_location(counts, data_dir, *_LOCATION_COLUMNS).select(
        F.inline(levels), "price", "count"
    )

    group_keys = ["level_name", *_LOCATION_COLUMNS]
    totals = prices.groupBy(*group_keys).agg(
        F.sum("count").alias("n_properties"),
        F.sum(F.col("price") * F.col("count")).alias("total_price"),
    )
    medians = exact_median(prices, group_keys, "price", weight="count")
    return join_null_safe(totals, medians, group_keys, "left").select(
        *group_keys,
        "n_properties",
        F.coalesce("n_values", F.lit(0)).alias("n_priced"),
        "total_price",
        F.col("median").alias("median_price"),
    )


@job
def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sale count, median price and year-over-year price ratio by state and month."""
    sales = (
        read_table(spark, data_dir, "stored_sale")
        .filter(F.col("last_sale_date").isNotNull() & (F.col("last_sale_price") > 0))
        .withColumn("sale_month", F.trunc("last_sale_date", "month"))
        .select("sales_id", "sale_month", F.col("last_sale_price").alias("price"))
    )
    states = read_table(spark, data_dir, "stored_location").select(
        "location_id", "state"
    )
    facts = read_table(spark, data_dir, "stored_fact")
    joined = lookup_all(facts, [(sales, ["sales_id"]), (states, ["location_id"])])

    month_index = F.year("sale_month") * 12 + F.month("sale_month")
    window = Window.partitionBy("state").orderBy(month_index)
    return exact_median(joined, ["state", "sale_month"], "price").select(
        "state",
        "sale_month",
        F.col("n_values").alias("n_sales"),
        F.col("median").alias("median_price"),
        (F.col("median") / F.max("median").over(window.rangeBetween(-12, -12))).alias(
            "year_ratio"
        ),
        F.sum("n_values").over(window.rangeBetween(-11, 0)).alias("n_sales_12m"),
    )


@job
def top_sales_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-priced properties per county, breaking ties by latest sale date."""
    output_columns = ["id", "city", "last_sale_date", "last_sale_price"]
    facts = read_table(spark, data_dir, "stored_fact").filter(
        F.col("last_sale_price") > 0
    )
    joined = with_location(
        facts, data_dir, *_LOCATION_COLUMNS, F.lit(True).alias("located")
    ).filter("located")
    order = [
        F.desc("last_sale_price"),
        F.desc_nulls_last("last_sale_date"),
        F.asc("id"),
    ]
    ranked = top_n_per_key(joined, ["state", "county"], order, _TOP_SALES, "price_rank")
    return ranked.select("state", "county", "price_rank", *output_columns)


@job
def price_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the property count and price per square foot for each feature value."""
    is_priced = _has_price_and_area()
    feature_totals = (
        read_table(spark, data_dir, "stored_fact")
        .groupBy("features_id")
        .agg(
            F.count("*").alias("n_properties"),
            F.count_if(is_priced).alias("n_priced"),
            F.sum(F.when(is_priced, F.col("last_sale_price"))).alias("price"),
            F.sum(F.when(is_priced, F.col("square_footage"))).alias("area"),
        )
    )
    value = F.col("value")
    entries = parts.extract_entries(
        parts.from_compact(documents.decode(F.col("features")))
    )
    is_bool_or_int = parts.as_boolean(value).isNotNull() | parts.is_integer(value)
    feature_value = F.when(is_bool_or_int, value).otherwise(parts.as_string(value))
    return (
        feature_totals.join(
            read_table(spark, data_dir, "stored_features"), "features_id"
        )
        .select("*", F.inline(entries))
        .filter(feature_value.isNotNull())
        .groupBy(
            F.col("key").alias("feature_name"), feature_value.alias("feature_value")
        )
        .agg(
            F.sum("n_properties").alias("n_properties"),
            F.sum("n_priced").alias("n_priced"),
            _ratio(F.sum("price"), F.sum("area")).alias("price_per_sqft"),
        )
    )


@job
def housing_stock_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate housing stock by state and decade of construction, treating zeros as missing."""
    year = _positive_or_null("year_built")
    bedrooms = F.col("bedrooms")
    facts = with_location(read_table(spark, data_dir, "stored_fact"), data_dir, "state")
    return (
        facts.groupBy("state", (year - year % 10).alias("decade"))
        .agg(
            F.count("*").alias("n_properties"),
            F.count_if(bedrooms.between(1, 2)).alias("n_small"),
            F.count_if(bedrooms.between(3, 4)).alias("n_medium"),
            F.count_if(bedrooms >= 5).alias("n_large"),
            F.count_if(_positive_or_null("bedrooms").isNull()).alias("n_unknown"),
            F.avg(_positive_or_null("square_footage").cast("double")).alias(
                "mean_square_footage"
            ),
            F.avg(_positive_or_null("lot_size").cast("double")).alias("mean_lot_size"),
            (F.count_if(F.col("owner_occupied") == 1) / F.count("*")).alias(
                "owner_occupied_share"
            ),
        )
        .withColumn(
            "state_share",
            F.col("n_properties")
            / F.sum("n_properties").over(Window.partitionBy("state")),
        )
    )


@job
def comparable_sales_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale's price from comparable sales in the preceding year.

    Comparables share the sale's location and differ by at most one bedroom. A sliding window over
    daily aggregates avoids a pairwise self-join, so even a heavily skewed location contributes at
    most one row per calendar day and bedroom count to the window.
    """
    group_keys = ["location_id", "bedrooms", "day"]
    sales = (
        read_table(spark, data_dir, "stored_fact")
        .filter(_has_price_and_area() & (F.col("bedrooms") > 0))
        .dropna(subset=["location_id", "last_sale_date"])
        .select(
            "id",
            "location_id",
            F.col("bedrooms").cast("bigint"),
            F.unix_date("last_sale_date").alias("day"),
            F.col("last_sale_price").cast("double").alias("price"),
            F.col("square_footage").cast("double").alias("area"),
        )
    )
    comparable_bedrooms = F.explode(
        F.sequence(F.col("bedrooms") - 1, F.col("bedrooms") + 1)
    )
    lookback_window = (
        Window.partitionBy("location_id", "bedrooms")
        .orderBy("day")
        .rangeBetween(-_COMPARABLE_DAYS, -1)
    )
    unit_price = F.sum("price").over(lookback_window) / F.sum("area").over(
        lookback_window
    )
    unit_prices = (
        sales.withColumn("bedrooms", comparable_bedrooms)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n"),
            F.sum("price").alias("price"),
            F.sum("area").alias("area"),
        )
        .select(
            *group_keys,
            F.coalesce(F.sum("n").over(lookback_window), F.lit(0)).alias(
                "n_comparables"
            ),
            unit_price.alias("price_per_sqft"),
        )
    )
    return lookup(sales, with_size_statistics(unit_prices), group_keys).select(
        "id",
        "n_comparables",
        "price_per_sqft",
        (F.col("price_per_sqft") * F.col("area")).alias("estimated_price"),
    )


@job
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices per square foot far from their ZIP's median, such as nominal sales and typos."""
    zip_keys = ["state", "zip_code"]
    unit_price = F.col("price_per_sqft")
    median = F.col("median")
    facts = read_table(spark, data_dir, "stored_fact").filter(_has_price_and_area())
    unit_prices = (
        with_location(facts, data_dir, *zip_keys)
        .filter(F.col("zip_code").isNotNull())
        .withColumn(
            "price_per_sqft", _ratio(F.col("last_sale_price"), F.col("square_footage"))
        )
    )
    medians = exact_median(unit_prices, zip_keys, "price_per_sqft").filter(
        F.col("n_values") >= _MIN_PEERS
    )
    is_high = unit_price > median * _OUTLIER_FACTOR
    is_low = unit_price < median / _OUTLIER_FACTOR
    direction = F.when(is_high, "high").when(is_low, "low")
    return (
        lookup(unit_prices, with_size_statistics(medians), zip_keys)
        .select(
            "id",
            *zip_keys,
            direction.alias("direction"),
            unit_price,
            median.alias("median_price_per_sqft"),
            F.col("n_values").alias("n_peers"),
        )
        .filter(F.col("direction").isNotNull())
    )
