"""Cast and validate staged string columns against a table's schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.errors import SchemaError
from starforge.functions import cells
from starforge.operators.columns import with_costly_columns
from starforge.specs import CellRules, TableSpec, quoted

# This many digits overflow every numeric type, and casting far longer strings would take minutes.
_DIGIT_LIMIT = 400


def clean_cell(cell: Column, rules: CellRules) -> Column:
    """Apply the loader's cleaning rules to a cell, keeping it as a string."""
    return _typed(cell, "string", rules)


def is_empty(cell: Column, rules: CellRules) -> Column:
    """Return whether the loader treats a cell as null."""
    return cell.isNull() | cells.is_one_of(
        cell, ["", *rules.null_words], rules.ignore_case
    )


def conform(df: DataFrame, spec: TableSpec, order: Sequence[str]) -> DataFrame:
    """Cast staged rows to the table's schema and record validation errors. No rows are dropped.

    The result has the ``order`` columns, a ``row`` struct with the table's columns, a ``faults``
    array of ``column_name``, ``cell`` and ``reason``, and, for invalid rows, a ``line`` struct
    with all staged cells. A foreign key that cannot be cast becomes null and is not an error.
    """
    staged_columns = [name for name in df.columns if name not in order]
    source_columns = _match_columns(staged_columns, spec)
    typed_row = F.struct(
        *(
            _typed(source_columns[name], sql_type, spec.rules).alias(name)
            for name, sql_type in spec.columns.items()
        )
    )
    columns_to_validate = [
        name
        for name, sql_type in spec.columns.items()
        if name == spec.key or name not in spec.foreign_keys
        if name == spec.key or sql_type != "string" or spec.rules.truncate_numerals
    ]
    errors = F.array_compact(
        F.array(
            *(
                _validate_cell(name, source_columns[name], spec)
                for name in columns_to_validate
            )
        )
    )
    typed_df = with_costly_columns(
        with_costly_columns(df, _row=typed_row), _faults=errors
    )
    raw_row = F.struct(*map(quoted, staged_columns))
    return typed_df.select(
        *(F.col(name).cast("bigint") for name in order),
        F.col("_row").alias("row"),
        F.col("_faults").alias("faults"),
        F.when(F.size("_faults") > 0, raw_row).alias("line"),
    )


def has_validation_errors() -> Column:
    """Return whether a conformed row has any validation errors."""
    return F.size("faults") > 0


def _match_columns(staged_columns: Sequence[str], spec: TableSpec) -> dict[str, Column]:
    ignored = {_normalize_column_name(name) for name in spec.ignored}
    names = [
        name for name in staged_columns if _normalize_column_name(name) not in ignored
    ]
    source_columns = {
        _normalize_column_name(name): F.col(quoted(name)) for name in names
    }
    if not spec.by_name:
        if len(names) != len(spec.columns):
            raise SchemaError(
                f"{spec.name} takes the cells {list(spec.columns)}, not {names}"
            )
        return dict(zip(spec.columns, source_columns.values()))
    if _normalize_column_name(
        spec.key
    ) not in source_columns or not source_columns.keys() <= set(
        map(_normalize_column_name, spec.columns)
    ):
        expected = f"{spec.key} and any of {list(spec.columns)}"
        raise SchemaError(f"{spec.name} takes {expected}, not {names}")
    return {
        name: source_columns.get(
            _normalize_column_name(name), F.lit(None).cast("string")
        )
        for name in spec.columns
    }


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("_", "")


def _typed(cell: Column, sql_type: str, rules: CellRules) -> Column:
    if rules.truncate_numerals and cells.is_number_type(sql_type):
        value = F.substring(cells.whole_number(cell), 1, _DIGIT_LIMIT).try_cast(
            sql_type
        )
    elif rules.truncate_numerals and sql_type == "string":
        value = cells.truncate_numeral(cell)
    else:
        value = cells.parse_cell(cell, sql_type)
    return F.when(~is_empty(cell, rules), value)


def _validate_cell(name: str, cell: Column, spec: TableSpec) -> Column:
    sql_type = spec.columns[name]
    cast_error = F.lit(
        "too_many_digits" if sql_type == "string" else f"not_a_{sql_type}"
    )
    if cells.is_number_type(sql_type):
        pattern = (
            cells.INTEGER_PATTERN
            if cells.is_integer_type(sql_type)
            else cells.DECIMAL_PATTERN
        )
        is_number = cell.rlike(
            cells.NUMERIC_PATTERN if spec.rules.truncate_numerals else pattern
        )
        cast_error = F.when(is_number, "out_of_range").otherwise("not_a_number")

    is_missing = is_empty(cell, spec.rules)
    is_null_after_cast = F.col("_row")[name].isNull()
    if name == spec.key:
        is_invalid = is_null_after_cast
        reason = F.when(is_missing, f"missing_{name}").otherwise(cast_error)
    else:
        is_invalid = is_null_after_cast & ~is_missing
        reason = cast_error
    error = F.struct(
        F.lit(name).alias("column_name"), cell.alias("cell"), reason.alias("reason")
    )
    return F.when(is_invalid, error)
