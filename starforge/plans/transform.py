"""Jobs that transform records into dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.columns import count_true, fill_defaults, is_missing
from starforge.operators.dimensions import build_dimension, build_star_schema
from starforge.plans import model
from starforge.plans.inputs import read_table
from starforge.registry import job
from starforge.sources.tables import replace_tables
from starforge.specs import DimensionSpec, StarSpec
from starforge.workspace import scratch_path

EVENT_STAR = StarSpec(
    fact_name="fact_event",
    order="event_id",
    defaults={"event_type": model.UNKNOWN, "value": 0.0},
    dimensions=[
        DimensionSpec("dim_actor", "actor_id", ["user_id", "event_type"]),
        DimensionSpec("dim_props", "props_id", ["props"]),
    ],
    fact_columns=["event_id", "actor_id", "props_id", "value"],
)


def build_property_dimension(records: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build a property dimension, filling defaults first so they deduplicate with equal values."""
    return build_dimension(
        fill_defaults(records, model.DEFAULTS), spec, model.PROPERTY_STAR.order
    )


@job
def fill_record_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with the standard defaults and count the filled values per record."""
    missing_flags = (
        is_missing(name, model.SCALAR_FIELDS[name][1]) for name in model.DEFAULTS
    )
    records = read_table(spark, data_dir, "property_records").select(
        "record_seq", *model.SCALAR_FIELDS, count_true(missing_flags).alias("n_filled")
    )
    return fill_defaults(records, model.DEFAULTS)


@job
def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to distinct locations in first-seen order, starting at 1."""
    return build_property_dimension(
        read_table(spark, data_dir, "property_records"), model.LOCATION
    )


@job
def build_dim_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to distinct (sale date string, price) pairs in first-seen order."""
    return build_property_dimension(
        read_table(spark, data_dir, "property_records"), model.SALE
    )


@job
def build_dim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to feature documents, normalising spacing, escaping and encoding."""
    return build_property_dimension(
        read_table(spark, data_dir, "property_records"), model.FEATURES
    )


@job
def build_fact_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with defaults filled and location, sale and features foreign keys."""
    star = build_star_schema(
        read_table(spark, data_dir, "property_records"), model.PROPERTY_STAR
    )
    return star[model.PROPERTY_STAR.fact_name]


@job
def star_from_other_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write a star schema for the event log, driven entirely by ``EVENT_STAR``."""
    star = build_star_schema(read_table(spark, data_dir, "events"), EVENT_STAR)
    written_tables = replace_tables(star, output or scratch_path(spark, "event-star"))
    return written_tables[EVENT_STAR.fact_name]
