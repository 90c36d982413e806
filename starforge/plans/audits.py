"""Read-only dry runs that report how loading the staged tables would affect the warehouse."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cells import parse_cell
from starforge.operators.conform import clean_cell, conform, has_validation_errors
from starforge.operators.dedupe import first_per_key
from starforge.operators.dimensions import normalize_dimension_values
from starforge.operators.history import diff_snapshots
from starforge.operators.joins import lookup_all
from starforge.operators.skew import repartition_for_parallelism
from starforge.plans import model
from starforge.plans.inputs import EXTRACTS, LINE_NO, STAGED, STORED, read_table
from starforge.registry import job
from starforge.specs import TableSpec
from starforge.workspace import run_concurrently, materialize


@job
def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged foreign key values that a load would silently set to null, and why.

    ``reason`` is ``not_a_key`` if the value is not a valid bigint, ``member_rejected`` if every
    matching dimension row fails validation, and ``no_member`` if no dimension row matches. Fact
    rows that the load rejects or drops as duplicate ids are not counted.
    """
    fact = model.FACT_PROPERTY
    key_value = F.col("key_value")
    loadable_df = _read_loadable_rows(spark, data_dir, fact).select(LINE_NO)
    staged_df = read_table(spark, data_dir, STAGED[fact.name]).select(
        LINE_NO, *fact.foreign_keys
    )
    foreign_keys_df = materialize(staged_df.join(loadable_df, LINE_NO, "left_semi"))
    reason = (
        F.when(F.col("rejected"), "member_rejected")
        .when(parse_cell(key_value, "bigint").isNull(), "not_a_key")
        .otherwise("no_member")
    )

    def find_orphan_keys(column: str, dimension: TableSpec) -> DataFrame:
        members = (
            _read_conformed(spark, data_dir, dimension)
            .groupBy(F.col("row")[dimension.key].cast("string").alias("key_value"))
            .agg(F.bool_and(has_validation_errors()).alias("rejected"))
        )
        return (
            foreign_keys_df.groupBy(
                clean_cell(F.col(column), fact.rules).alias("key_value")
            )
            .agg(F.count("*").alias("n_lines"), F.min(LINE_NO).alias("first_line_no"))
            .join(members, "key_value", "left")
            .filter(key_value.isNotNull() & ~F.col("rejected").eqNullSafe(False))
            .withColumns({"column_name": F.lit(column), "reason": reason})
            .select("column_name", "key_value", "reason", "n_lines", "first_line_no")
        )

    reports = (
        find_orphan_keys(column, dimension)
        for column, dimension in fact.foreign_keys.items()
    )
    return functools.reduce(DataFrame.unionByName, reports)


@job
def staged_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged dimension key to the lowest stored key with the same attribute values.

    Surrogate keys restart at 1 in every extract, so they do not correspond to existing warehouse
    keys. ``key_status`` describes the staged key in a load without a reset: ``free`` if unused,
    ``same`` if the stored values match, or ``clash`` if facts would reference the wrong member.
    """

    def build_crosswalk(spec: TableSpec) -> DataFrame:
        value_cols = [name for name in spec.columns if name != spec.key]
        stored_df = read_table(spark, data_dir, STORED[spec.name])
        by_value_df = stored_df.groupBy(*value_cols).agg(
            F.min(spec.key).alias("stored_key")
        )
        by_key_df = stored_df.select(spec.key, F.struct(*value_cols).alias("holder"))
        status = (
            F.when(F.col("holder").isNull(), "free")
            .when(F.col("holder") == F.struct(*value_cols), "same")
            .otherwise("clash")
        )
        members = materialize(_read_loadable_rows(spark, data_dir, spec))
        return lookup_all(
            members, [(by_key_df, [spec.key]), (by_value_df, value_cols)]
        ).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("staged_key"),
            "stored_key",
            status.alias("key_status"),
        )

    dimensions = model.FACT_PROPERTY.foreign_keys.values()
    return functools.reduce(
        DataFrame.unionByName, run_concurrently(spark, build_crosswalk, dimensions)
    )


@job
def refresh_change_report(
    spark: SparkSession, data_dir: str, extract: str = "next"
) -> DataFrame:
    """List the properties that a full refresh would add, remove or change, for sign-off.

    Every extract reassigns surrogate keys, so both snapshots are denormalized before comparison.
    Changes to dimension attributes appear as ``location``, ``sale`` or ``features`` in the changed
    columns. Formatting differences in the features JSON are ignored.
    """
    fact = model.FACT_PROPERTY

    def denormalize_fact(read_rows: Callable[[TableSpec], DataFrame]) -> DataFrame:
        lookups = []
        for dimension in (model.LOCATION, model.SALE, model.FEATURES):
            members = normalize_dimension_values(
                read_rows(fact.foreign_keys[dimension.key]), dimension
            )
            attributes = F.struct(*dimension.columns).alias(
                dimension.name.removeprefix("dim_")
            )
            lookups.append(
                (
                    materialize(members.select(dimension.key, attributes)),
                    [dimension.key],
                )
            )
        return lookup_all(read_rows(fact).select(*fact.columns), lookups).drop(
            *fact.foreign_keys
        )

    def read_stored(spec: TableSpec) -> DataFrame:
        return read_table(spark, data_dir, STORED[spec.name])

    def read_staged(spec: TableSpec) -> DataFrame:
        return materialize(_read_loadable_rows(spark, data_dir, spec, extract))

    return diff_snapshots(
        *run_concurrently(spark, denormalize_fact, [read_stored, read_staged]), fact.key
    )


def _read_conformed(
    spark: SparkSession, data_dir: str, spec: TableSpec, extract: str = "staged"
) -> DataFrame:
    raw_df = read_table(spark, data_dir, EXTRACTS[extract][spec.name])
    return conform(repartition_for_parallelism(raw_df), spec, [LINE_NO])


def _read_loadable_rows(
    spark: SparkSession, data_dir: str, spec: TableSpec, extract: str = "staged"
) -> DataFrame:
    valid_df = _read_conformed(spark, data_dir, spec, extract).filter(
        ~has_validation_errors()
    )
    return first_per_key(valid_df.select(LINE_NO, "row.*"), [spec.key], [LINE_NO])
