"""Readers and writers for staged CSV datasets that round-trip arbitrary text."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge import files
from starforge.operators.columns import serialize_nested_columns
from starforge.operators.type_inference import with_inferred_types
from starforge.specs import to_ddl

# Spark's defaults trim cells, treat a backslash as an escape and rewrite line endings inside cells.
_DIALECT = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable (one task reads each file), so cap their size.
    "maxRecordsPerFile": "1000000",
}
_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "enforceSchema": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a dataset with headers to a path that does not exist yet."""
    serialize_nested_columns(df).write.options(**_WRITE_OPTIONS).csv(path)


def replace_csv(df: DataFrame, path: str) -> None:
    """Write a dataset, replacing any existing one. ``df`` may be read from ``path`` itself."""
    files.replace_folder(path, lambda temp_dir: write_csv(df, temp_dir))


def is_staged(path: str) -> bool:
    """Return whether a complete dataset exists at ``path``. Partial writes do not count."""
    files.finish_replacement(path)
    return files.is_file(path) or files.exists(f"{path}/_SUCCESS")


def write_csv_if_absent(build_df: Callable[[], DataFrame], path: str) -> bool:
    """Compute and write a dataset unless a complete one exists. Return whether it was written."""
    if is_staged(path):
        return False
    replace_csv(build_df(), path)
    return True


def read_csv(spark: SparkSession, path: str, header: Sequence[str] = ()) -> DataFrame:
    """Read a file or dataset with all columns as strings and empty cells as null.

    The read fails if a file's header differs from ``header`` or, if omitted, from the other files.
    """
    schema = to_ddl(dict.fromkeys(header, "string")) or None
    return spark.read.options(**_READ_OPTIONS).csv(path, schema)


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read as in `read_csv`, converting missing-value tokens to null and inferring column types."""
    return with_inferred_types(read_csv(spark, path))


def read_csv_or_fallback(
    spark: SparkSession, path: str, fallback: Callable[[], DataFrame]
) -> tuple[DataFrame, bool]:
    """Return the staged dataset, or ``fallback()`` if there is none, and whether it was found.

    The fallback applies only to missing datasets. Errors reading a complete dataset propagate.
    """
    return (read_csv(spark, path), True) if is_staged(path) else (fallback(), False)


def rewrite_csv(
    spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to a dataset in place. If interrupted, the old or new data is intact."""
    files.finish_replacement(path)
    replace_csv(transform(read_csv(spark, path)), path)


def drop_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> None:
    """Rewrite a dataset without ``columns``. Skip the rewrite if none of them are present."""
    files.finish_replacement(path)
    df = read_csv(spark, path)
    if df.drop(*columns).columns != df.columns:
        replace_csv(df.drop(*columns), path)
