"""Helpers for selecting, filling and serializing columns."""

import itertools
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.errors import SchemaError
from starforge.functions.values import nan_to_null
from starforge.specs import quoted

_FLOATING_TYPES = ("float", "double")
_NESTED_TYPES = ("struct", "map", "array", "variant")


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise a `SchemaError` listing the missing columns if ``rows`` lacks any of ``names``."""
    existing = {name.lower() for name in rows.columns}
    missing = [name for name in names if name.lower() not in existing]
    if missing:
        raise SchemaError(f"missing columns {missing}; the table has {rows.columns}")


def project(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly the declared columns, in order, cast to their SQL types."""
    require_columns(rows, columns)
    return rows.selectExpr(
        *(
            f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in columns.items()
        )
    )


def is_missing(name: str, sql_type: str) -> Column:
    """Return whether a value is null, or NaN in a floating-point column."""
    column = F.col(quoted(name))
    return (
        column.isNull() | F.isnan(column)
        if sql_type in _FLOATING_TYPES
        else column.isNull()
    )


def nans_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, sql_type in rows.dtypes if sql_type in _FLOATING_TYPES
    ]
    return rows.withColumns(
        {name: nan_to_null(F.col(quoted(name))) for name in float_columns}
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    terms = [F.when(condition, 1).otherwise(0) for condition in conditions] or [
        F.lit(0)
    ]
    # Sum pairwise to keep the expression tree shallow, even for wide tables.
    while len(terms) > 1:
        terms = [sum(rest, first) for first, *rest in itertools.batched(terms, 2)]
    return terms[0]


def fill_defaults(rows: DataFrame, defaults: Mapping[str, str | float]) -> DataFrame:
    """Replace null and NaN with each column's default, skipping columns that are not in ``rows``.

    A boolean column with a numeric default is cast to double, so true becomes 1.
    """
    dtypes = dict(rows.dtypes)
    fill_values = {
        name: default for name, default in defaults.items() if name in dtypes
    }
    boolean_casts = {
        name: F.col(name).cast("double")
        for name, default in fill_values.items()
        if dtypes[name] == "boolean" and not isinstance(default, bool)
    }
    return rows.withColumns(boolean_casts).fillna(fill_values) if fill_values else rows


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize struct, map, array and variant columns to JSON. Strings are not double-encoded."""
    nested_columns = [
        name for name, sql_type in rows.dtypes if sql_type.startswith(_NESTED_TYPES)
    ]
    json_columns = {
        name: F.to_json(name, {"ignoreNullFields": "false"}) for name in nested_columns
    }
    return rows.withColumns(json_columns) if nested_columns else rows


def with_costly_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, even if later steps filter on them.

    Catalyst pushes a filter below a projection by inlining the projected expression into it. It
    cannot do that through a generator, so the columns are passed through one.
    """
    computed = rows.withColumns(columns)
    return computed.select(
        *map(quoted, rows.columns), F.inline(F.array(F.struct(*columns)))
    )


def generate_unique_column_names(
    keys: Iterable[str], taken: Iterable[str]
) -> Iterator[str]:
    """Yield a column name per key, adding a numeric suffix on a case-insensitive collision."""
    used_names = {name.lower() for name in taken}
    for key in keys:
        candidates = itertools.chain(
            [key], (f"{key}_{suffix}" for suffix in itertools.count(2))
        )
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        yield name
