"""Jobs for ownership analysis and property entity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import parts
from starforge.functions.cells import sentinels_to_null
from starforge.functions.values import normalize_name
from starforge.operators.columns import with_costly_columns
from starforge.operators.components import label_components
from starforge.operators.joins import lookup
from starforge.operators.skew import with_size_statistics
from starforge.plans import model
from starforge.plans.inputs import read_first_records, read_records_with_id
from starforge.plans.nested import document_fields
from starforge.registry import job
from starforge.workspace import materialize

_PARCEL_KEY = ["state", "county", "assessor_id"]


@job
def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate property counts and the number of distinct states for each owner."""
    return (
        _with_owners(
            read_first_records(spark, data_dir, "owner", "state", "owner_occupied")
        )
        .withColumn("is_shared", F.size("owners") > 1)
        .withColumn("owner_name", F.explode("owners"))
        .groupBy("owner_name")
        .agg(
            F.count("*").alias("n_properties"),
            F.count_if("is_shared").alias("n_shared"),
            F.count_if(~F.col("owner_occupied")).alias("n_not_occupied"),
            F.count_distinct("state").alias("n_states"),
        )
    )


@job
def co_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners into connected components by shared property and report each group's size.

    Each owner has an edge only to the property's alphabetically first owner. This yields the same
    components as all-pairs edges and counts each property once per group, through its first owner.
    """
    holdings = materialize(
        _with_owners(read_first_records(spark, data_dir, "owner"))
        .withColumn("first_owner", F.array_min("owners"))
        .select(F.explode("owners").alias("owner_name"), "first_owner")
        .groupBy("owner_name", "first_owner")
        .count()
    )
    n_as_first_owner = F.sum(
        F.when(F.col("owner_name") == F.col("first_owner"), F.col("count"))
    )
    owners = holdings.groupBy("owner_name").agg(n_as_first_owner.alias("n_first"))
    edges = holdings.select("owner_name", "first_owner")
    components = materialize(label_components(owners, "owner_name", edges))
    groups = components.groupBy("component").agg(
        F.min("owner_name").alias("group_name"),
        F.count("*").alias("n_owners"),
        F.sum("n_first").alias("n_properties"),
    )
    return lookup(components, groups, ["component"]).drop("component", "n_first")


@job
def resolve_same_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ids that are transitively linked by shared parcel numbers to one canonical id."""
    records = read_records_with_id(spark, data_dir, *_PARCEL_KEY)
    sentinels = ["", model.UNKNOWN.upper()]
    parcel_cols = (
        sentinels_to_null(F.upper(F.trim(name)), sentinels).alias(name)
        for name in _PARCEL_KEY
    )
    id_parcels = materialize(records.select("id", *parcel_cols).dropna().distinct())
    parcels = id_parcels.groupBy(*_PARCEL_KEY).agg(
        F.min("id").alias("anchor"), F.count("*").alias("n")
    )
    shared_parcels = with_size_statistics(parcels.filter(F.col("n") > 1))
    edges = lookup(id_parcels, shared_parcels, _PARCEL_KEY).select("id", "anchor")

    nodes = records.groupBy("id").agg(
        F.min("record_seq").alias("first_seen"), F.count("*").alias("n")
    )
    components = materialize(label_components(nodes, "id", edges))
    properties = components.groupBy("component").agg(
        F.min_by("id", "first_seen").alias("canonical_id"),
        F.count("*").alias("n_ids"),
        F.sum("n").alias("n_records"),
    )
    return lookup(components.select("id", "component"), properties, ["component"]).drop(
        "component"
    )


def _with_owners(properties: DataFrame) -> DataFrame:
    """Add an ``owners`` array of distinct owner names, normalized for case and spacing."""
    raw_names = parts.elements(document_fields("owner", "names")["names"])
    names = F.transform(raw_names, lambda name: normalize_name(parts.as_string(name)))
    owners = F.array_distinct(F.filter(names, lambda name: name != ""))
    return with_costly_columns(properties, owners=owners)
