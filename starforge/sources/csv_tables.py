"""Parsers for collections of CSV files with differing headers.

The input has one row per file: ``file_id`` and the full file contents in ``csv_text``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.cells import empty_to_null
from starforge.functions.csv_text import split_cells, split_lines
from starforge.operators.columns import with_costly_columns


def parse_rows_by_header(
    csv_files: DataFrame, headers: Mapping[str, str], ignore_underscores: bool = False
) -> DataFrame:
    """Parse rows into ``file_id``, a 1-based ``row_no`` and a string column per ``headers`` entry.

    ``headers`` maps output columns to CSV headers. Matching is case-insensitive and uses the first
    of any duplicates. A cell is null if it is empty, its row is too short, or its file lacks the
    header.
    """
    ignored = "_" if ignore_underscores else ""
    expected_headers = F.lit(
        [header.lower().replace(ignored, "") for header in headers.values()]
    )
    actual_headers = F.transform("header", lambda name: F.translate(name, ignored, ""))
    indices = F.transform(
        expected_headers, lambda name: (F.array_position("found", name) - 1).cast("int")
    )
    rows = (
        _split_files(csv_files)
        .transform(with_costly_columns, found=actual_headers)
        .transform(with_costly_columns, places=indices)
        .select("file_id", "places", F.posexplode(_data_lines()).alias("index", "line"))
        .transform(with_costly_columns, cells=split_cells(F.col("line")))
    )
    cells = (
        empty_to_null(F.get("cells", F.col("places")[index])).alias(name)
        for index, name in enumerate(headers)
    )
    return rows.select("file_id", (F.col("index") + 1).alias("row_no"), *cells)


def explode_cells_by_header(csv_files: DataFrame) -> DataFrame:
    """Return a (``column_name``, ``cell``) row per cell under each distinct lower-cased header.

    A file with no data rows produces one placeholder row per header, with ``is_cell`` false.
    """
    return (
        _split_files(csv_files)
        .transform(with_costly_columns, heads=_distinct_headers())
        .select("heads", F.explode_outer(_data_lines()).alias("line"))
        .transform(with_costly_columns, cells=split_cells(F.col("line")))
        .select(F.inline(F.transform("heads", _cell_for_header)))
    )


def parse_cell_maps(csv_files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``row_no`` and a ``cells`` map keyed by lower-cased, non-empty header.

    Each file also produces a row 0 with all-null cells, so files without data rows still appear.
    """
    headers = F.filter(_distinct_headers(), lambda header: header["name"] != "")
    lines = F.posexplode(F.array_prepend(_data_lines(), F.lit(None).cast("string")))
    entries = F.transform(
        "heads", lambda header: F.struct(header["name"], F.get("cells", header["at"]))
    )
    return (
        _split_files(csv_files)
        .transform(with_costly_columns, heads=headers)
        .select("file_id", "heads", lines.alias("row_no", "line"))
        .transform(with_costly_columns, cells=split_cells(F.col("line")))
        .select("file_id", "row_no", F.map_from_entries(entries).alias("cells"))
    )


def _distinct_headers() -> Column:
    indexed_headers = F.transform(
        "header", lambda name, i: F.struct(name.alias("name"), i.alias("at"))
    )
    return F.filter(
        indexed_headers,
        lambda header, i: F.array_position("header", header["name"]) == i + 1,
    )


def _cell_for_header(head: Column) -> Column:
    return F.struct(
        head["name"].alias("column_name"),
        F.get("cells", head["at"]).alias("cell"),
        F.col("cells").isNotNull().alias("is_cell"),
    )


def _split_files(csv_files: DataFrame) -> DataFrame:
    lines = with_costly_columns(csv_files, lines=split_lines(F.col("csv_text")))
    return with_costly_columns(lines, header=split_cells(F.lower(F.get("lines", 0))))


def _data_lines() -> Column:
    return F.slice("lines", 2, F.size("lines"))
