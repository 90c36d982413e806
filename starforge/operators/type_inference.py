"""Column type inference for CSV text and JSON records, using every value rather than a sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import parts
from starforge.functions.cells import (
    DECIMAL_PATTERN,
    is_one_of,
    parse_cell,
    sentinels_to_null,
)
from starforge.operators.columns import with_costly_columns
from starforge.specs import quoted
from starforge.workspace import materialize

# Missing-value tokens that spreadsheets and pandas write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Type sets are bitmasks, narrowest type first. Only missing values are compatible with ``void``.
_TYPE_BITS = {"void": 1, "bigint": 2, "double": 4, "boolean": 8}
ANY_TYPE = sum(_TYPE_BITS.values())


def compatible_types(value: Column) -> Column:
    """Return a bitmask of the types a text value can be parsed as, excluding ``string``."""
    return (
        F.when(value.isNull(), ANY_TYPE)
        .when(
            parse_cell(value, "bigint").isNotNull(),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(value.rlike(DECIMAL_PATTERN), _TYPE_BITS["double"])
        .when(
            is_one_of(value, ["true", "false"], ignore_case=True), _TYPE_BITS["boolean"]
        )
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a bitmask, falling back to ``string``."""
    type_names = (
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*type_names, F.lit("string"))


def infer_cell_types(cells: DataFrame) -> DataFrame:
    """Infer the narrowest type per ``column_name``, with total, missing and numeric cell counts.

    ``cells`` must have ``column_name``, ``cell`` and ``is_cell``, which is false for placeholder
    rows that only declare a column. A column with only missing values is inferred as ``double``.
    """
    type_mask = F.col("fits")
    value = sentinels_to_null(F.col("cell"), MISSING_TOKENS)
    common_type = narrowest_type(F.bit_and(type_mask))
    grouped = with_costly_columns(cells, fits=compatible_types(value)).groupBy(
        "column_name"
    )
    return grouped.agg(
        F.when(common_type == "void", "double")
        .otherwise(common_type)
        .alias("inferred_type"),
        F.count_if("is_cell").alias("n_cells"),
        F.count_if(F.col("is_cell") & (type_mask == ANY_TYPE)).alias("n_missing"),
        F.count_if(narrowest_type(type_mask).isin("bigint", "double")).alias(
            "n_numeric"
        ),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type, replacing missing-value tokens with null."""
    string_cols = {
        name: F.col(quoted(name))
        for name, sql_type in df.dtypes
        if sql_type == "string"
    }
    cells = df.unpivot([], list(string_cols.values()), "column_name", "cell")
    inferred_df = infer_cell_types(cells.withColumn("is_cell", F.lit(True)))
    column_types = dict(inferred_df.select("column_name", "inferred_type").collect())
    return df.withColumns(
        {
            name: sentinels_to_null(cell, MISSING_TOKENS).cast(
                column_types.get(name, "double")
            )
            for name, cell in string_cols.items()
        }
    )


def infer_field_types(df: DataFrame, record: Column, origin_col: str) -> DataFrame:
    """Infer the type and count occurrences of each top-level key in the JSON part ``record``.

    ``first_origin`` is the lowest ``origin_col`` value with the key, which reveals fields added
    later. ``overflows`` is true if all values are integers but some exceed the ``bigint`` range.
    """
    # Append one null entry per record so that records can be counted in the same pass.
    entries = F.array_append(parts.extract_entries(record), None)
    json_type = F.when(F.col("value").isNotNull(), parts.kind(F.col("value")))
    integer_value = F.when(parts.is_integer(F.col("value")), F.col("value"))
    counts = materialize(
        df.select(origin_col, F.inline(entries))
        .groupBy(F.col("key").alias("field_name"))
        .agg(
            F.count("*").alias("n_present"),
            F.count("value").alias("n_values"),
            F.count(integer_value).alias("n_integers"),
            F.count(integer_value.try_cast("bigint")).alias("n_bigints"),
            F.collect_set(json_type).alias("kinds"),
            F.min(origin_col).alias("first_origin"),
        )
    )
    inferred_type = (
        F.when(F.col("n_values") == 0, "null")
        .when(F.size("kinds") > 1, "mixed")
        .when(F.col("n_integers") == F.col("n_values"), "integer")
        .when(F.get("kinds", 0) == "number", "double")
        .otherwise(F.get("kinds", 0))
    )
    n_records = counts.where(F.col("field_name").isNull()).select("n_present").scalar()
    return counts.where(F.col("field_name").isNotNull()).select(
        "field_name",
        inferred_type.alias("inferred_type"),
        "n_present",
        (F.col("n_present") - F.col("n_values")).alias("n_null"),
        (n_records - F.col("n_present")).alias("n_absent"),
        "first_origin",
        ((inferred_type == "integer") & (F.col("n_bigints") < F.col("n_values"))).alias(
            "overflows"
        ),
    )
