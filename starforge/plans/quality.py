"""Reports on data quality issues and on data that would be lost during a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cells import is_one_of
from starforge.functions.values import normalize_name
from starforge.operators import profiling
from starforge.operators.columns import fill_defaults, nans_to_null
from starforge.operators.joins import lookup
from starforge.operators.ordering import get_first_rows
from starforge.operators.skew import with_size_statistics, repartition_for_parallelism
from starforge.plans import model
from starforge.plans.inputs import has_id, read_records_with_id, read_table
from starforge.registry import job

_COMPARED_COLUMNS = [
    "zip_code",
    "bedrooms",
    "bathrooms",
    "square_footage",
    "assessor_id",
    "last_sale_date",
    "last_sale_price",
]


@job
def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records in arrival order."""
    records = read_table(spark, data_dir, "property_records").select(
        "record_seq",
        "id",
        "city",
        "state",
        "zip_code",
        "property_type",
        "last_sale_date",
        "features",
    )
    return get_first_rows(records, "record_seq", 5, "row_no")


@job
def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's missing values and the placeholders that look missing after a load."""
    placeholders = {"string": ["", model.UNKNOWN], "double": [0.0]}
    return profiling.profile_columns(
        read_table(spark, data_dir, "property_records"), placeholders
    )


@job
def json_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON types per nested column to detect missing, malformed or string-encoded values."""
    records = read_table(spark, data_dir, "property_records")
    nested = repartition_for_parallelism(
        records.select("record_seq", *model.NESTED_FIELDS)
    )
    return profiling.profile_json_types(nested, list(model.NESTED_FIELDS), "record_seq")


@job
def nested_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the JSON string columns."""
    nested = repartition_for_parallelism(
        read_table(spark, data_dir, "property_records").select(*model.NESTED_FIELDS)
    )
    return profiling.profile_json_keys(nested, list(model.NESTED_FIELDS))


@job
def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fractions, leading zeros and placeholders a fact load would lose to coercion."""
    fact = model.FACT_PROPERTY
    staged = repartition_for_parallelism(read_table(spark, data_dir, "staged_fact"))
    return profiling.count_coercion_losses(staged, list(fact.columns), fact.rules)


@job
def batch_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new properties, new locations and duplicate records in each extract batch."""
    records = fill_defaults(
        read_table(spark, data_dir, "property_records"), model.DEFAULTS
    )

    def count_new_keys(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        first_seen = df.groupBy(*keys).agg(
            F.min_by("batch_id", "record_seq").alias("batch_id")
        )
        return first_seen.groupBy("batch_id").agg(F.count("*").alias(output_col))

    batches = records.groupBy("batch_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count("*").alias("n_records"),
        F.count_if(~has_id()).alias("n_no_id"),
    )
    return (
        batches.join(
            count_new_keys(records.filter(has_id()), ["id"], "n_new"),
            "batch_id",
            "left",
        )
        .join(
            count_new_keys(records, model.LOCATION.columns, "n_new_locations"),
            "batch_id",
            "left",
        )
        .fillna(0)
        .withColumn(
            "n_repeated", F.col("n_records") - F.col("n_no_id") - F.col("n_new")
        )
        .select(*batches.columns, "n_new", "n_repeated", "n_new_locations")
    )


@job
def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids and the column conflicts that keep-first deduplication would hide."""
    records = nans_to_null(read_records_with_id(spark, data_dir, *_COMPARED_COLUMNS))
    duplicate_ids = (
        records.groupBy("id")
        .agg(
            F.count("*").alias("n_records"),
            F.min(F.struct("record_seq", *_COMPARED_COLUMNS)).alias("kept"),
        )
        .filter(F.col("n_records") > 1)
    )
    diff_flags = {
        name: ~F.col(name).eqNullSafe(F.col("kept")[name]) for name in _COMPARED_COLUMNS
    }
    conflict_cols = (F.when(F.bool_or(flag), name) for name, flag in diff_flags.items())
    return (
        lookup(records, with_size_statistics(duplicate_ids), ["id"])
        .filter(F.col("kept").isNotNull())
        .groupBy("id", "n_records", F.col("kept.record_seq").alias("kept_record_seq"))
        .agg(
            F.count_if(F.greatest(*diff_flags.values())).alias("n_conflicting"),
            F.concat_ws(",", *conflict_cols).alias("conflict_columns"),
        )
    )


@job
def reconcile_fact_and_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile facts with the sale dimension, distinguishing truncated prices from stale keys."""
    sales = read_table(spark, data_dir, "stored_sale")
    sale_dim = sales.select("sales_id", F.struct(*model.SALE.columns).alias("member"))
    fact_date = F.col("last_sale_date")
    fact_price = F.col("last_sale_price")
    dim_date = F.col("member.last_sale_date")
    dim_price = F.col("member.last_sale_price")
    finding = (
        F.when(F.col("member").isNull(), "no_member")
        .when(~fact_date.eqNullSafe(dim_date), "mismatch")
        .when(fact_price.eqNullSafe(dim_price), None)
        .when(fact_price == dim_price - dim_price % 1, "fraction_lost")
        .otherwise("mismatch")
    )
    return (
        lookup(read_table(spark, data_dir, "stored_fact"), sale_dim, ["sales_id"])
        .select(
            "id",
            "sales_id",
            finding.alias("finding"),
            F.try_subtract(dim_price, fact_price).alias("price_gap"),
            F.datediff(dim_date, fact_date).alias("day_gap"),
        )
        .filter(F.col("finding").isNotNull())
    )


@job
def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants that split a city across dimension rows to the most frequent one."""
    normalized_cols = {
        "folded_city": normalize_name(F.col("city")),
        "folded_state": normalize_name(F.col("state")),
    }
    spellings = with_size_statistics(
        read_table(spark, data_dir, "property_records")
        .filter((F.trim("city") != "") & (F.trim("state") != ""))
        .groupBy("city", "state")
        .agg(F.count("*").alias("n_records"), F.min("record_seq").alias("first_seen"))
        .withColumns(normalized_cols)
    )
    frequency_order = F.struct(-F.col("n_records"), "first_seen")
    canonical_spellings = spellings.groupBy(*normalized_cols).agg(
        F.min_by(F.struct("city", "state"), frequency_order).alias("best"),
        F.count("*").alias("n_spellings"),
    )
    return (
        lookup(spellings, canonical_spellings, list(normalized_cols))
        .filter(F.col("n_spellings") > 1)
        .select(
            "city",
            "state",
            F.col("best.city").alias("canonical_city"),
            F.col("best.state").alias("canonical_state"),
            "n_records",
            "n_spellings",
        )
    )


@job
def fill_county_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record missing a county, propose the most frequent one for its state and ZIP."""
    records = read_table(spark, data_dir, "property_records")
    join_keys = ["state", "zip_code"]
    county = F.col("county")
    is_unknown = county.isNull() | is_one_of(
        county, ["", model.UNKNOWN], ignore_case=True
    )
    proposals = (
        records.filter(~is_unknown & (F.col("state") != "") & (F.col("zip_code") != ""))
        .groupBy(*join_keys, county)
        .agg(F.count("*").alias("votes"))
        .groupBy(*join_keys)
        .agg(
            F.min_by(county, F.struct(-F.col("votes"), county)).alias(
                "proposed_county"
            ),
            F.max("votes").alias("n_support"),
            F.sum("votes").alias("n_evidence"),
        )
    )
    missing_county = records.filter(is_unknown).select("record_seq", *join_keys)
    return lookup(missing_county, with_size_statistics(proposals), join_keys).fillna(
        {"n_support": 0, "n_evidence": 0}
    )
