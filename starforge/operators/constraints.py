"""Primary and foreign key checks as Spark jobs. Parquet tables enforce neither."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.errors import KeyViolationError
from starforge.operators.dedupe import top_n_per_key
from starforge.operators.joins import prefilter_by_keys, anti_join
from starforge.specs import TableSpec


def count_key_violations(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], order: str
) -> DataFrame:
    """Count violations of each table's key constraints, with one row per check even if it passes.

    ``check_name`` is ``not_null``, ``unique`` (a row duplicates the key of an earlier row) or
    ``references``. ``first_violation`` is the lowest ``order`` among the violating rows.
    """
    violation_counts = []
    for spec in specs:
        df = tables[spec.name]
        checks = {
            (spec.key, "not_null"): _find_null_keys(df, spec.key, order),
            (spec.key, "unique"): _find_duplicate_keys(df, spec.key, order),
        }
        for name, parent in spec.foreign_keys.items():
            parent_keys_df = tables[parent.name].select(parent.key).distinct()
            checks[name, "references"] = _find_orphan_keys(
                df, name, parent_keys_df, order
            )
        violation_counts += [
            violations_df.agg(
                F.lit(spec.name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(check).alias("check_name"),
                F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_violations"),
                F.min("first_line").alias("first_violation"),
            )
            for (column, check), violations_df in checks.items()
        ]
    return functools.reduce(DataFrame.unionByName, violation_counts)


def assert_key_constraints(
    new_df: DataFrame,
    spec: TableSpec,
    stored_keys_df: DataFrame,
    parent_keys: Mapping[str, DataFrame],
) -> None:
    """Raise `KeyViolationError` if appending ``new_df`` would violate a key constraint.

    ``stored_keys_df`` holds the table's existing primary keys. ``parent_keys`` maps each foreign
    key column to its valid values.
    """
    key = F.col(spec.key)
    existing_keys_df = prefilter_by_keys(stored_keys_df, new_df, [spec.key])
    key_counts_df = new_df.select(key).union(existing_keys_df).groupBy(key).count()
    checks = {
        f"null or repeated {spec.key}": key_counts_df.filter(
            key.isNull() | (F.col("count") > 1)
        )
    }
    for name, parent_keys_df in parent_keys.items():
        checks[f"unknown {name}"] = _find_orphan_keys(
            new_df, name, parent_keys_df, order=name
        )
    examples = (
        violations_df.select(F.lit(reason), violations_df[0].cast("string"))
        for reason, violations_df in checks.items()
    )
    if example := functools.reduce(DataFrame.union, examples).first():
        raise KeyViolationError(
            f"{spec.name} would get a row with {example[0]}: {example[1]}"
        )


def _count_lines_per_value(df: DataFrame, column: str, order: str) -> DataFrame:
    grouped = df.filter(F.col(column).isNotNull()).groupBy(column)
    return grouped.agg(F.count("*").alias("n_lines"), F.min(order).alias("first_line"))


def _find_null_keys(df: DataFrame, key: str, order: str) -> DataFrame:
    null_keys_df = df.filter(F.col(key).isNull())
    return null_keys_df.select(
        F.lit(1).alias("n_lines"), F.col(order).alias("first_line")
    )


def _find_duplicate_keys(df: DataFrame, key: str, order: str) -> DataFrame:
    first_two_df = top_n_per_key(
        df.select(key, order), [key], [F.col(order)], 2, "place"
    )
    duplicate_keys_df = _count_lines_per_value(df, key, order).filter(
        F.col("n_lines") > 1
    )
    return duplicate_keys_df.join(first_two_df.filter(F.col("place") == 2), key).select(
        (F.col("n_lines") - 1).alias("n_lines"), F.col(order).alias("first_line")
    )


def _find_orphan_keys(
    df: DataFrame, column: str, parent_keys_df: DataFrame, order: str
) -> DataFrame:
    return anti_join(
        _count_lines_per_value(df, column, order), parent_keys_df.toDF(column), [column]
    )
