"""A typed table with schema evolution for CSV files whose headers and types drift.

Each run commits new rows twice: as immutable raw text and as typed values. Adding a column needs
no rewrite, as older files simply lack it. Existing rows are recast only when a type widens. They
are recast from the raw text, so ``007`` is preserved even if it was previously parsed as a number.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import files
from starforge.functions.cells import sentinels_to_null
from starforge.operators.joins import lookup, anti_join
from starforge.operators.ordering import ROW_INDEX, PARTITION_ID, range_partition
from starforge.operators.type_inference import (
    ANY_TYPE,
    MISSING_TOKENS,
    compatible_types,
    narrowest_type,
)
from starforge.sources import csv_tables
from starforge.sources.tables import AppendTable
from starforge.specs import to_ddl
from starforge.workspace import materialize

_TEXT_SCHEMA = "file_id bigint, row_no int, cells map<string,string>"
_PROFILE_SCHEMA = "file_id bigint, column_name string, fits int, max_value double"


class EvolvingTable:
    """A schema-evolving table stored in ``folder``. The next run completes any interrupted run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._text = AppendTable(spark, f"{folder}/text", _TEXT_SCHEMA)
        self._profiles = AppendTable(spark, f"{folder}/profiles", _PROFILE_SCHEMA)

    def add(self, csv_files: DataFrame) -> None:
        """Load the given files (``file_id``, ``csv_text``), skipping those already loaded."""
        new_files = anti_join(
            csv_files, self._text.read().filter(F.col("row_no") == 0), ["file_id"]
        )
        self._text.append(
            csv_tables.parse_cell_maps(new_files), files.generate_unique_name()
        )
        commits = files.list_visible_names(self._text.path)
        for commit in sorted(
            set(commits) - set(files.list_visible_names(self._profiles.path))
        ):
            self._profiles.append(
                _profile_column_types(self._text.read([commit])), commit
            )

        types = self.column_types()
        typed_table = self._typed(types)
        for commit in sorted(
            set(commits) - set(files.list_visible_names(typed_table.path))
        ):
            rows = self._text.read([commit]).filter(F.col("row_no") > 0)
            cells = [
                _value(F.col("cells")[n]).cast(dtype).alias(n)
                for n, dtype in types.items()
            ]
            struct_columns = [F.struct(*cells).alias("cells")] if cells else []
            typed_table.append(
                rows.select("file_id", "row_no", *struct_columns), commit
            )

    def column_types(self) -> dict[str, str]:
        """Return the inferred type of each column that has a non-null value in any file."""
        types_df = (
            self._profiles.read()
            .groupBy("column_name")
            .agg(narrowest_type(F.bit_and("fits")))
        )
        return {
            name: dtype for name, dtype in sorted(types_df.collect()) if dtype != "void"
        }

    def read(self) -> DataFrame:
        """Read all rows as ``file_id``, ``row_no`` and a ``cells`` struct with the latest types."""
        return self._typed(self.column_types()).read()

    def report(self) -> DataFrame:
        """Report the type, cumulative type, non-null count and maximum per file and column."""
        rows = self.read()
        names = list(self.column_types())
        non_null_columns = F.array(
            *(F.when(F.col("cells")[name].isNotNull(), name) for name in names)
        )
        name = F.explode(non_null_columns.cast("array<string>")).alias("column_name")
        counts = rows.select("file_id", name).groupBy("file_id", "column_name").count()
        file_type = narrowest_type(F.col("fits"))
        profiles = _with_cumulative_types(self._profiles.read())
        return profiles.join(counts, ["file_id", "column_name"], "left").select(
            "file_id",
            "column_name",
            file_type.alias("file_type"),
            narrowest_type(F.col("fits_so_far")).alias("table_type"),
            F.coalesce("count", F.lit(0)).alias("n_values"),
            F.when(file_type.isin("bigint", "double"), F.col("max_value")).alias(
                "max_value"
            ),
        )

    def _typed(self, types: dict[str, str]) -> AppendTable:
        """Return the latest typed table if its column types are unchanged, otherwise a new one."""
        schema = "file_id bigint, row_no int" + (
            f", cells struct<{to_ddl(types)}>" if types else ""
        )
        files.make_folder(f"{self.folder}/typed")
        for name in files.list_visible_names(f"{self.folder}/typed")[-1:]:
            latest_table = AppendTable(
                self.spark, f"{self.folder}/typed/{name}", schema
            )
            if _get_committed_types(latest_table).items() <= types.items():
                return latest_table
        return AppendTable(
            self.spark, f"{self.folder}/typed/{files.generate_unique_name()}", schema
        )


def _get_committed_types(table: AppendTable) -> dict[str, str]:
    """Return the column types of the latest commit, which includes all earlier columns."""
    for commit in files.list_visible_names(table.path)[-1:]:
        commit_df = table.spark.read.parquet(f"{table.path}/{commit}")
        if "cells" in commit_df.columns:
            return dict(commit_df.select("cells.*").dtypes)
    return {}


def _value(cell: Column) -> Column:
    return sentinels_to_null(cell, MISSING_TOKENS)


def _profile_column_types(rows: DataFrame) -> DataFrame:
    cells = rows.select("file_id", F.explode("cells").alias("column_name", "cell"))
    value = _value(F.col("cell"))
    return cells.groupBy("file_id", "column_name").agg(
        F.bit_and(compatible_types(value)).alias("fits"),
        F.max(value.try_cast("double")).alias("max_value"),
    )


def _with_cumulative_types(profiles: DataFrame) -> DataFrame:
    """Add each column's cumulative bitmask of compatible types, in file order.

    Range partitioning avoids putting all of a column's profiles in one window partition.
    """
    partitioned = range_partition(profiles, ["column_name", "file_id"])
    keys = ["column_name", PARTITION_ID]
    window = Window.partitionBy("column_name").orderBy(PARTITION_ID)
    preceding_mask = F.bit_and(F.bit_and("fits")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_masks = partitioned.groupBy(*keys).agg(
        F.coalesce(preceding_mask, F.lit(ANY_TYPE)).alias("earlier")
    )
    local_mask = F.bit_and("fits").over(Window.partitionBy(*keys).orderBy(ROW_INDEX))
    joined = lookup(partitioned, materialize(prefix_masks), keys)
    return joined.withColumn("fits_so_far", local_mask.bitwiseAND(F.col("earlier")))
