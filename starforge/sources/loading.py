"""Load staged text into a warehouse, quarantining invalid rows and reconciling row counts."""

import functools
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import files
from starforge.errors import RejectedLinesError
from starforge.operators.columns import count_true
from starforge.operators.conform import conform, has_validation_errors
from starforge.operators.dedupe import first_per_key
from starforge.operators.joins import lookup
from starforge.operators.skew import repartition_for_parallelism
from starforge.sources.warehouse import SOURCE, Warehouse
from starforge.specs import TableSpec, load_order
from starforge.workspace import run_concurrently, materialize

logger = logging.getLogger(__name__)


def quarantine(conformed_df: DataFrame, path: str) -> DataFrame:
    """Write invalid rows to ``path`` with their raw values and errors, and read them back."""
    rejected_df = conformed_df.filter(has_validation_errors()).drop("row")
    files.replace_folder(path, rejected_df.write.parquet)
    return conformed_df.sparkSession.read.schema(rejected_df.schema).parquet(path)


def load_staged(
    warehouse: Warehouse,
    staged_tables: Mapping[str, DataFrame],
    order_col: str,
    reset: bool = False,
    strict: bool = False,
    verify: bool = False,
    load_id: str | None = None,
) -> dict[str, DataFrame]:
    """Load string-typed staging tables, keyed by table name, and return their conformed rows.

    All rows are validated before any table is modified, so in ``strict`` mode a rejected row leaves
    the tables unchanged. Each table is then committed separately, after the tables it references.
    Without ``reset``, existing keys are skipped, so an interrupted load is safe to rerun.
    If the rerun uses the same ``load_id``, completed tables are skipped without being read.
    ``verify`` rechecks key constraints on the written rows before each commit.
    """
    spark = warehouse.spark
    specs_by_name = {spec.name: spec for spec in warehouse.specs}
    specs = [specs_by_name[name] for name in staged_tables]
    if load_id and not reset:
        specs = [spec for spec in specs if not warehouse.has_load(spec, load_id)]

    def validate_table(spec: TableSpec) -> tuple[str, DataFrame]:
        conformed_df = materialize(
            conform(
                repartition_for_parallelism(staged_tables[spec.name]), spec, [order_col]
            )
        )
        path = warehouse.quarantine_path(spec)
        if n_rejected := quarantine(conformed_df, path).count():
            message = f"{n_rejected} lines do not fit {spec.name}; they are in {path}"
            if strict:
                raise RejectedLinesError(message)
            logger.warning(message)
        return spec.name, conformed_df

    def insert_valid_rows(spec: TableSpec) -> None:
        valid_df = (
            conformed_tables[spec.name]
            .filter(~has_validation_errors())
            .select(order_col, "row.*")
        )
        warehouse.insert_new(spec, valid_df, order_col, verify, load_id)

    conformed_tables = dict(run_concurrently(spark, validate_table, specs))
    if reset:
        warehouse.reset()
    else:
        warehouse.create()
    for level in load_order(specs):
        run_concurrently(spark, insert_valid_rows, level)
    return conformed_tables


def load_whole_files(
    warehouse: Warehouse, spec: TableSpec, staged_df: DataFrame
) -> DataFrame:
    """Reset the warehouse and load only the files whose rows all conform to ``spec``.

    ``staged_df`` has ``file_id``, ``row_no`` and the raw string columns. Rows are deduplicated by
    key, keeping the first by ``file_id`` and ``row_no``. Returns ``n_lines``, ``n_bad`` and
    ``n_inserted`` for each file that has rows.
    """
    order_cols = ["file_id", "row_no"]
    conformed_df = materialize(conform(staged_df, spec, order_cols))
    rejected_df = quarantine(conformed_df, warehouse.quarantine_path(spec))
    failed_files = rejected_df.select("file_id", F.lit(True).alias("failed")).distinct()
    valid_df = lookup(conformed_df, failed_files, ["file_id"]).filter(
        F.col("failed").isNull()
    )
    deduped_df = first_per_key(
        valid_df.select(*order_cols, "row.*"), [spec.key], order_cols
    )

    warehouse.reset()
    warehouse.append(
        spec, deduped_df.withColumnRenamed("file_id", SOURCE), verify=False
    )

    inserted_df = warehouse.read_with_source(spec).select(
        F.col(SOURCE).alias("file_id")
    )
    return (
        conformed_df.select("file_id", has_validation_errors().alias("bad"))
        .unionByName(inserted_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.count("bad").alias("n_lines"),
            F.count_if("bad").alias("n_bad"),
            F.count_if(F.col("bad").isNull()).alias("n_inserted"),
        )
    )


def load_report(
    warehouse: Warehouse, conformed_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count loaded, skipped and rejected rows per table, assuming the tables started empty.

    ``n_loaded`` and ``n_null_keys`` (null foreign key values) are counted in the target table.
    """

    def reconcile_counts(spec: TableSpec) -> DataFrame:
        n_null_keys = count_true(F.col(name).isNull() for name in spec.foreign_keys)
        source_df = conformed_tables[spec.name].select(
            has_validation_errors().alias("rejected")
        )
        target_df = warehouse.read(spec).select(n_null_keys.alias("null_keys"))
        n_lines = F.count("rejected")
        n_loaded = F.count("null_keys")
        n_rejected = F.count_if("rejected")
        return source_df.unionByName(target_df, allowMissingColumns=True).agg(
            F.lit(spec.name).alias("table_name"),
            n_lines.alias("n_lines"),
            n_loaded.alias("n_loaded"),
            (n_lines - n_loaded - n_rejected).alias("n_skipped"),
            n_rejected.alias("n_rejected"),
            F.coalesce(F.sum("null_keys"), F.lit(0)).alias("n_null_keys"),
        )

    loaded_specs = [spec for spec in warehouse.specs if spec.name in conformed_tables]
    return functools.reduce(DataFrame.unionByName, map(reconcile_counts, loaded_specs))
