"""Models that impute missing values instead of filling in a default.

Each supervised model is trained on rows before a cutoff and evaluated on later rows. The output
labels these splits ``train`` and ``test``.
"""

import math
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import parts
from starforge.functions.cells import parse_day, sentinels_to_null
from starforge.functions.values import positive_or_null
from starforge.operators.columns import with_costly_columns
from starforge.operators.joins import lookup_all
from starforge.operators.learning import classify, cluster, estimate_positive
from starforge.plans import model
from starforge.plans.inputs import read_table
from starforge.plans.nested import document_fields
from starforge.registry import job

SOLD_CUTOFF = date(2023, 1, 1)
FETCHED_CUTOFF = datetime(2024, 6, 1, tzinfo=timezone.utc)

_PRICED_FEATURES = ["architectureType", "cooling", "fireplace", "garage", "pool"]
_SEGMENTS = 8
# Values outside these ranges are data entry errors and would dominate a linear model.
_PLAUSIBLE_RANGES = {
    "bedrooms": (1, 10),
    "bathrooms": (0.5, 10),
    "square_footage": (200, 10_000),
    "lot_size": (100, 1_000_000),
    "year_built": (1850, 2050),
    "last_sale_price": (10_000, 10_000_000),
}


@job
def predict_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on size, age, sale date, location and features to predict the prices of later sales."""
    sales = read_table(spark, data_dir, "stored_fact").filter(
        F.col("last_sale_date").isNotNull() & (F.col("last_sale_price") > 0)
    )
    locations = read_table(spark, data_dir, "stored_location")
    stored_features = read_table(spark, data_dir, "stored_features")
    parsed_features = with_costly_columns(
        stored_features, traits=document_fields("features", *_PRICED_FEATURES)
    )
    features = parsed_features.select(
        "features_id",
        *(parts.as_text(F.col("traits")[key]).alias(key) for key in _PRICED_FEATURES),
    )
    sale_date = F.col("last_sale_date")
    enriched_sales = lookup_all(
        sales, [(locations, ["location_id"]), (features, ["features_id"])]
    ).transform(
        _with_split,
        "actual_price",
        F.col("last_sale_price").cast("double"),
        sale_date < SOLD_CUTOFF,
    )
    # Piecewise linear trend with a knot every four years, so later sales follow the latest slope.
    years_from_cutoff = F.datediff(sale_date, F.lit(SOLD_CUTOFF)) / 365.25
    trend = {
        f"last_{span}_years": F.greatest(years_from_cutoff, F.lit(-span))
        for span in range(4, 21, 4)
    }
    predictions = estimate_positive(
        enriched_sales,
        target=_training_value("actual_price"),
        numbers=_centred_log_features(
            "square_footage", "lot_size", "bedrooms", "bathrooms", "year_built"
        )
        | trend,
        categories={
            name: F.col(name) for name in ["state", "zoning", *_PRICED_FEATURES]
        },
        group=_neighbourhood_key(),
        keep=["id", "split", "actual_price"],
    )
    return predictions.withColumnRenamed("estimate", "predicted_price")


@job
def impute_square_footage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each record's floor area from room counts, type, lot size, price and location."""
    records = _split_records(
        spark, data_dir, "known_area", positive_or_null(F.col("square_footage"))
    )
    has_price = _null_if_implausible("last_sale_price").isNotNull()
    predictions = estimate_positive(
        records,
        target=_training_value("known_area"),
        numbers=_centred_log_features("lot_size", "year_built", "last_sale_price"),
        categories={
            "property_type": F.col("property_type"),
            "zoning": F.col("zoning"),
            "bedrooms": _null_if_implausible("bedrooms"),
            "bathrooms": _null_if_implausible("bathrooms"),
            "sale_year": F.when(has_price, F.year(parse_day(F.col("last_sale_date")))),
        },
        # Price only predicts floor area relative to the local price level.
        group=F.when(has_price, _neighbourhood_key()),
        keep=["record_seq", "split", "known_area"],
    )
    return predictions.withColumnRenamed("estimate", "estimated_area")


@job
def classify_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the property type from size, zoning and other features to impute missing types."""
    known_type = sentinels_to_null(F.col("property_type"), ["", model.UNKNOWN])
    size_features = _centred_log_features("square_footage", "lot_size", "bedrooms")
    predictions = classify(
        _split_records(spark, data_dir, "known_type", known_type),
        label=_training_value("known_type"),
        categories={
            **{name: F.floor(size * 4) for name, size in size_features.items()},
            "zoning": F.col("zoning"),
            "has_unit": F.col("address_line2").isNotNull(),
            "has_association": F.col("hoa").isNotNull(),
        },
        keep=["record_seq", "split", "known_type"],
    )
    return predictions.withColumnRenamed("predicted", "predicted_type")


@job
def segment_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored properties into eight segments by size, lot, age and bedrooms."""
    feature_cols = ["square_footage", "lot_size", "year_built", "bedrooms"]
    is_complete = F.least(
        *(F.coalesce(F.col(name) > 0, F.lit(False)) for name in feature_cols)
    )
    facts = read_table(spark, data_dir, "stored_fact").withColumn(
        "is_complete", is_complete
    )
    features = facts.filter("is_complete").select(
        "id",
        F.log("square_footage").alias("size"),
        F.log("lot_size").alias("lot"),
        F.col("year_built").cast("double"),
        F.col("bedrooms").cast("double"),
    )
    segmented_df = cluster(features, "id", _SEGMENTS).withColumn(
        "is_complete", F.lit(True)
    )
    incomplete_df = facts.filter(~F.col("is_complete")).select("id", "is_complete")
    return incomplete_df.unionByName(segmented_df, allowMissingColumns=True)


def _with_split(
    rows: DataFrame, name: str, known: Column, is_early: Column
) -> DataFrame:
    split = F.when(known.isNull(), "missing").when(is_early, "train").otherwise("test")
    return rows.withColumns({name: known, "split": split})


def _split_records(
    spark: SparkSession, data_dir: str, name: str, known: Column
) -> DataFrame:
    records = read_table(spark, data_dir, "property_records")
    return _with_split(records, name, known, F.col("fetched_at") < FETCHED_CUTOFF)


def _training_value(name: str) -> Column:
    return F.when(F.col("split") == "train", F.col(name))


def _null_if_implausible(name: str) -> Column:
    return F.when(
        F.col(name).between(*_PLAUSIBLE_RANGES[name]), F.col(name).cast("double")
    )


def _centred_log_features(*names: str) -> dict[str, Column]:
    """Log-transform plausible values, centred on the geometric midpoint of their range."""
    centres = {name: math.sqrt(math.prod(_PLAUSIBLE_RANGES[name])) for name in names}
    return {
        name: F.log(_null_if_implausible(name) / centre)
        for name, centre in centres.items()
    }


def _neighbourhood_key() -> Column:
    """Build a key from state and five-digit ZIP code, ignoring leading zeros and any suffix."""
    return F.concat_ws(" ", "state", F.regexp_extract("zip_code", r"[1-9]\d*", 0))
