"""Jobs that write, resume and read CSV staging data between the transform and load steps."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import files
from starforge.operators.columns import count_true, generate_unique_column_names
from starforge.operators.dimensions import build_star_schema
from starforge.operators.skew import repartition_for_parallelism
from starforge.operators.type_inference import infer_cell_types, with_inferred_types
from starforge.plans import model
from starforge.plans.inputs import LINE_NO, read_table
from starforge.registry import job
from starforge.sources import csv_files, csv_tables
from starforge.sources.evolving import EvolvingTable
from starforge.workspace import run_concurrently, materialize, scratch_path


def build_staging_datasets(records: DataFrame) -> dict[str, DataFrame]:
    """Build the four star schema datasets, using the source column names."""
    star = build_star_schema(records, model.PROPERTY_STAR)
    datasets = {}
    for spec in model.TABLES:
        order_column = (
            model.PROPERTY_STAR.order if spec is model.FACT_PROPERTY else spec.key
        )
        df = star[spec.name].select(F.col(order_column).alias(LINE_NO), *spec.columns)
        datasets[spec.name] = df.withColumnsRenamed(model.SOURCE_KEYS)
    return datasets


def stage_star(records: DataFrame, staging_dir: str) -> dict[str, DataFrame]:
    """Stage the star schema as CSV and read it back with string columns.

    The four datasets are replaced together, so stale facts are never mixed with new dimension keys.
    """
    spark = records.sparkSession
    datasets = build_staging_datasets(records)

    def write_datasets(temp_dir: str) -> None:
        run_concurrently(
            spark,
            lambda name: csv_files.write_csv(datasets[name], f"{temp_dir}/{name}"),
            datasets,
        )

    files.replace_folder(staging_dir, write_datasets)
    return {
        name: csv_files.read_csv(spark, f"{staging_dir}/{name}", df.columns)
        for name, df in datasets.items()
    }


def finish_staging(
    records: DataFrame, staging_dir: str, save: list[str], use: list[str]
) -> DataFrame:
    """Resume an interrupted staging run over the same records, skipping completed datasets.

    Datasets in ``save`` are written unless already complete. Those in ``use`` are then read from
    ``staging_dir``, or computed if missing, and reported with their ``origin`` (``kept``,
    ``written`` or ``fallback``) and row count.
    """
    get_datasets = functools.cache(lambda: build_staging_datasets(records))

    def compute_dataset(name: str) -> DataFrame:
        return get_datasets()[name]

    def summarise_dataset(name: str) -> DataFrame:
        fallback = functools.partial(compute_dataset, name)
        df, found = csv_files.read_csv_or_fallback(
            records.sparkSession, f"{staging_dir}/{name}", fallback
        )
        origin = "written" if name in written_names else "kept" if found else "fallback"
        return df.agg(
            F.lit(name).alias("dataset"),
            F.lit(origin).alias("origin"),
            F.count("*").alias("n_rows"),
        )

    written_names = [
        name
        for name in save
        if csv_files.write_csv_if_absent(
            functools.partial(compute_dataset, name), f"{staging_dir}/{name}"
        )
    ]
    return functools.reduce(DataFrame.unionByName, map(summarise_dataset, use))


@job
def transform_and_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the three dimensions and the fact table as CSV, then read back and summarise each."""

    def summarise_dataset(name: str, df: DataFrame) -> DataFrame:
        header = df.drop(LINE_NO).columns
        n_empty = F.sum(count_true(F.col(column).isNull() for column in header))
        return df.agg(
            F.lit(name).alias("dataset"),
            F.lit(",".join(header)).alias("header"),
            F.count("*").alias("n_rows"),
            F.coalesce(n_empty, F.lit(0)).alias("n_empty"),
        )

    records = read_table(spark, data_dir, "property_records")
    staged = stage_star(records, output or scratch_path(spark, "staging"))
    return functools.reduce(
        DataFrame.unionByName, map(summarise_dataset, staged, staged.values())
    )


@job
def resume_staging(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Stage any missing or incomplete datasets, leaving completed ones unchanged."""
    names = [spec.name for spec in model.TABLES]
    records = read_table(spark, data_dir, "property_records")
    return finish_staging(records, output, save=names, use=names)


@job
def rewrite_staged_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the fact table as CSV, then drop ``hoa`` in place, preserving all other data.

    The rewrite runs twice to simulate a retry; the second run is a no-op.
    """
    path = output or scratch_path(spark, "staged-fact")
    csv_files.replace_csv(read_table(spark, data_dir, "staged_fact"), path)
    for _ in range(2):
        csv_files.drop_columns(spark, path, model.FACT_PROPERTY.ignored)
    return csv_files.read_csv(spark, path).withColumn(
        LINE_NO, F.col(LINE_NO).cast("bigint")
    )


@job
def read_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fact files with varying column order, case and count into one table of strings."""
    columns = [*model.FACT_PROPERTY.columns, *model.FACT_PROPERTY.ignored]
    fact_files = repartition_for_parallelism(
        read_table(spark, data_dir, "fact_csv_files")
    )
    headers = {name: name for name in columns}
    return csv_tables.parse_rows_by_header(fact_files, headers, ignore_underscores=True)


@job
def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the fact files, and count its missing values."""
    fact_files = repartition_for_parallelism(
        read_table(spark, data_dir, "fact_csv_files")
    )
    return infer_cell_types(csv_tables.explode_cells_by_header(fact_files))


@job
def read_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact files, converting missing-value tokens to null and inferring column types.

    The result has a column for each distinct lower-cased header across all files.
    """
    fact_files = repartition_for_parallelism(
        read_table(spark, data_dir, "fact_csv_files")
    )
    rows = materialize(csv_tables.parse_cell_maps(fact_files))
    key_columns = ["file_id", "row_no"]
    headers_df = (
        rows.filter(F.col("row_no") == 0)
        .select(F.explode(F.map_keys("cells")))
        .distinct()
    )
    headers = sorted(header for (header,) in headers_df.collect())
    cells = (
        F.col("cells")[h].alias(name)
        for h, name in zip(headers, generate_unique_column_names(headers, key_columns))
    )
    table = rows.filter(F.col("row_no") > 0).select(*key_columns, *cells)
    return with_inferred_types(table) if headers else table


@job
def load_evolving_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new fact files to a typed table, adding columns and widening types as needed.

    Returns one row per file and column: the type in that file, the cumulative type up to that
    file, the number of non-null values stored, and the maximum for numeric columns.
    """
    table = EvolvingTable(spark, output or scratch_path(spark, "raw-facts"))
    table.add(
        repartition_for_parallelism(read_table(spark, data_dir, "fact_csv_files"))
    )
    return table.report()
