"""Data profiling for tables and their JSON columns. Each profile requires a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import cells, documents, outlines, parts
from starforge.operators.columns import is_missing
from starforge.operators.joins import lookup
from starforge.specs import CellRules, quoted
from starforge.workspace import materialize


def profile_columns(
    df: DataFrame, placeholders: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Return one row per column with its position, type and counts, even for an empty table.

    ``placeholders`` maps each SQL type to the sentinel values that represent missing data.
    """
    column_stats = []
    for position, (name, sql_type) in enumerate(df.dtypes, start=1):
        sentinels = (placeholders or {}).get(sql_type)
        is_placeholder = (
            F.col(quoted(name)).isin(*sentinels) if sentinels else F.lit(False)
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.lit(sql_type).alias("data_type"),
                F.count_if(is_missing(name, sql_type)).alias("n_missing"),
                F.count_if(is_placeholder).alias("n_placeholder"),
            )
        )
    return (
        df.agg(F.count("*").alias("n_rows"), F.array(*column_stats).alias("columns"))
        .select("n_rows", F.inline("columns"))
        .select(
            "column_name",
            "column_no",
            "data_type",
            "n_rows",
            "n_missing",
            (F.col("n_rows") - F.col("n_missing")).alias("n_present"),
            "n_placeholder",
        )
    )


def missing_value_drift(df: DataFrame, group_col: str) -> DataFrame:
    """Compare each column's missing rate in each group with its rate across all other groups.

    ``z_score`` is the two-proportion z-test statistic, or null if there is nothing to compare.
    """
    missing_flags = {
        name: is_missing(name, sql_type)
        for name, sql_type in df.dtypes
        if name != group_col
    }
    count_exprs = (F.count_if(flag).alias(name) for name, flag in missing_flags.items())
    counts = materialize(
        df.groupBy(group_col)
        .agg(F.count("*").alias("n_rows"), *count_exprs)
        .unpivot(
            [group_col, "n_rows"],
            list(map(quoted, missing_flags)),
            "column_name",
            "n_missing",
        )
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("all_rows"), F.sum("n_missing").alias("all_missing")
    )
    n_rows = F.col("n_rows")
    n_missing = F.col("n_missing")
    n_other_rows = F.nullifzero(F.col("all_rows") - n_rows)
    rate = n_missing / n_rows
    other_rate = (F.col("all_missing") - n_missing) / n_other_rows
    pooled_rate = F.col("all_missing") / F.col("all_rows")
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_rows + 1 / n_other_rows)
    )
    return lookup(counts, materialize(totals), ["column_name"]).select(
        group_col,
        "column_name",
        n_rows,
        n_missing,
        rate.alias("missing_share"),
        other_rate.alias("other_share"),
        F.try_divide(rate - other_rate, standard_error).alias("z_score"),
    )


def profile_json_types(
    df: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Count records per column and JSON type, and report the first occurrence by ``order_col``."""
    text = F.col("text")
    json_type = F.when(documents.is_missing_json(text), "absent").otherwise(
        F.coalesce(documents.kind(documents.decode(text)), F.lit("invalid"))
    )
    return (
        df.unpivot(order_col, list(columns), "column_name", "text")
        .groupBy("column_name", json_type.alias("kind"))
        .agg(
            F.count("*").alias("n_records"),
            F.min(order_col).alias(f"first_{order_col}"),
        )
    )


def profile_json_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count key paths (up to two levels deep) and value types in each column's JSON objects.

    Top-level keys that start with a digit, such as years and dates, are collapsed to ``*``.
    Documents are first grouped by outline, so only the few distinct outlines are parsed and
    exploded. Documents without an outline are parsed individually and grouped by shape.
    """

    def build_leaf(path: Column, part: Column) -> Column:
        return F.struct(path.alias("key_path"), parts.kind(part).alias("kind"))

    def extract_leaves(entry: Column) -> Column:
        key, part = entry["key"], entry["value"]
        parent_key = F.when(F.substring(key, 1, 1).between("0", "9"), "*").otherwise(
            key
        )
        nested_leaves = F.transform(
            parts.extract_entries(part),
            lambda child: build_leaf(
                F.concat_ws(".", parent_key, child["key"]), child["value"]
            ),
        )
        return F.when(parts.is_object(part), nested_leaves).otherwise(
            F.array(build_leaf(parent_key, part))
        )

    def flag_first_occurrence(leaf: Column, index: Column) -> Column:
        return leaf.withField("is_first", F.array_position("shape", leaf) == index + 1)

    def extract_shape(document: Column) -> Column:
        return F.flatten(
            F.transform(
                parts.extract_entries(parts.from_document(document)), extract_leaves
            )
        )

    text, outline = F.col("text"), F.col("outline")
    return (
        df.unpivot([], list(columns), "column_name", "text")
        # A JSON object must contain an opening brace, either literal or escaped.
        .filter(text.contains("{") | text.contains("\\"))
        .withColumn("outline", outlines.outline(text))
        .groupBy(
            "column_name",
            outline,
            F.when(outline.isNull(), extract_shape(text)).alias("shape"),
        )
        .count()
        .withColumn(
            "shape", F.coalesce("shape", extract_shape(outlines.example(outline)))
        )
        .select(
            "column_name",
            "count",
            F.inline(F.transform("shape", flag_first_occurrence)),
        )
        .groupBy("column_name", "key_path", "kind")
        .agg(
            F.sum("count").alias("n_values"),
            F.sum(F.when(F.col("is_first"), F.col("count"))).alias("n_records"),
        )
    )


def count_coercion_losses(
    df: DataFrame, columns: Sequence[str], rules: CellRules
) -> DataFrame:
    """Count data loss from a truncating loader per text column. Unaffected columns report zeros."""
    cell = F.col("cell")
    is_nulled = cells.is_one_of(cell, ["", *rules.null_words], rules.ignore_case)
    is_missed_null_token = ~is_nulled & cells.is_one_of(
        cell, rules.null_words, ignore_case=True
    )
    is_numeric = cell.rlike(cells.NUMERIC_PATTERN)
    cells_by_column = F.map_from_arrays(F.lit(list(columns)), F.array(*columns))
    column_names_df = df.sparkSession.tvf.explode(F.lit(list(columns))).toDF(
        "column_name"
    )
    return (
        df.select(F.explode(cells_by_column).alias("column_name", "cell"))
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count_if(is_nulled).alias("n_nulled"),
            F.count_if(is_missed_null_token).alias("n_unknown_kept"),
            F.count_if(is_numeric).alias("n_numerals"),
            F.count_if(is_numeric & cells.has_fraction(cell)).alias("n_fraction_lost"),
            F.count_if(is_numeric & cell.rlike(r"^[ +-]*0\d")).alias("n_zeros_lost"),
        )
    )
