"""DuckDB reference queries for the load jobs."""

from collections.abc import Callable

from starforge.plans import model
from starforge.plans.inputs import STAGED, STORED
from starforge.plans.sql_fragments import DECIMAL_NUMBER, INTEGER, NUMERAL, day, whole
from starforge.plans.staging_sql import csv_rows
from starforge.specs import TableSpec

_FACT = model.FACT_PROPERTY


def _is_populated(spec: TableSpec, name: str) -> str:
    cell = f"lower({name})" if spec is model.DIM_SALE else name
    sentinels = "'', 'unknown'" if spec in (model.DIM_SALE, _FACT) else "''"
    return f"coalesce({cell} NOT IN ({sentinels}), false)"


def typed_cell(spec: TableSpec, name: str, sql_type: str) -> str:
    if sql_type == "date":
        value = day(name)
    elif sql_type == "string":
        value = f"coalesce({whole(name)}, {name})"
    elif spec is model.DIM_SALE:
        pattern = INTEGER if sql_type == "bigint" else DECIMAL_NUMBER
        value = f"if(regexp_full_match({name}, {pattern}), try_cast({name} AS {sql_type}), NULL)"
    else:
        value = f"try_cast({whole(name)} AS {sql_type})"
    return f"CASE WHEN {_is_populated(spec, name)} THEN {value} END"


def _validated_lines_sql(spec: TableSpec, source: str) -> str:
    """Build a subquery that adds a ``typed`` struct and a ``fits`` validity flag to each line."""
    struct_fields = ", ".join(
        f"'{name}': {typed_cell(spec, name, sql_type)}"
        for name, sql_type in spec.columns.items()
    )
    is_valid = " AND ".join(
        f"(typed.{name} IS NOT NULL OR NOT {_is_populated(spec, name)})"
        for name in spec.columns
        if name not in spec.foreign_keys
    )
    return f"""(
    SELECT *, typed.{spec.key} IS NOT NULL AND {is_valid} AS fits
    FROM (SELECT *, {{{struct_fields}}} AS typed FROM {source}))"""


def loaded_table_ctes(get_source: Callable[[TableSpec], str]) -> str:
    """Build the CTEs for the four loaded tables and their validated lines (``checked_*``)."""

    def build_ctes(spec: TableSpec) -> str:
        columns = (
            (
                f"""(SELECT {name} FROM {spec.foreign_keys[name].name}
                WHERE {name} = typed.{name}) AS {name}"""
                if name in spec.foreign_keys
                else f"typed.{name} AS {name}"
            )
            for name in spec.columns
        )
        return f"""
checked_{spec.name} AS {_validated_lines_sql(spec, get_source(spec))},
{spec.name} AS (
    SELECT line_no, {", ".join(columns)}
    FROM (
        SELECT line_no, typed FROM checked_{spec.name} WHERE fits
        QUALIFY row_number() OVER (PARTITION BY typed.{spec.key} ORDER BY line_no) = 1))"""

    return ",".join(map(build_ctes, model.TABLES))


WITH_LOADED_TABLES = f"WITH {loaded_table_ctes(lambda spec: STAGED[spec.name])}"

LOADED_LOCATIONS = f"{WITH_LOADED_TABLES} SELECT * EXCLUDE (line_no) FROM dim_location"
LOADED_SALES = f"{WITH_LOADED_TABLES} SELECT * EXCLUDE (line_no) FROM dim_sale"
LOADED_FEATURES = f"{WITH_LOADED_TABLES} SELECT * EXCLUDE (line_no) FROM dim_features"
LOADED_FACT = f"{WITH_LOADED_TABLES} SELECT * EXCLUDE (line_no) FROM fact_property"


def _null_count_sql(columns) -> str:
    return " + ".join(["0::BIGINT", *(f"count(*) - count({name})" for name in columns)])


LOAD_ACCOUNT = WITH_LOADED_TABLES + " UNION ALL".join(f"""
SELECT '{spec.name}' AS table_name, n_lines, n_loaded, n_fitting - n_loaded AS n_skipped,
    n_lines - n_fitting AS n_rejected, n_null_keys
FROM (SELECT count(*) AS n_lines, count(*) FILTER (fits) AS n_fitting FROM checked_{spec.name})
POSITIONAL JOIN (
    SELECT count(*) AS n_loaded, {_null_count_sql(spec.foreign_keys)} AS n_null_keys
    FROM {spec.name})""" for spec in model.TABLES)

LOADED_ROW_ORIGINS = WITH_LOADED_TABLES + " UNION ALL".join(
    f" SELECT '{spec.name}' AS table_name, {spec.key}::VARCHAR AS row_key, line_no FROM {spec.name}"
    for spec in model.TABLES
)

_FILE_LINES = csv_rows(
    {name: model.SOURCE_KEYS.get(name, name) for name in _FACT.columns}
)
FILE_VERDICTS = f"""
WITH lines AS {_validated_lines_sql(_FACT, f"({_FILE_LINES})")},
verdicts AS (
    SELECT file_id, count(fits) AS n_lines, count(*) FILTER (NOT fits) AS n_bad
    FROM fact_csv_files LEFT JOIN lines USING (file_id) GROUP BY file_id),
inserted AS (
    SELECT min(file_id) AS first_file FROM lines JOIN verdicts USING (file_id)
    WHERE n_bad = 0 GROUP BY typed.id)
SELECT *, n_bad = 0 AS committed,
    (SELECT count(*) FROM inserted WHERE first_file = file_id) AS n_inserted
FROM verdicts"""

DATABASE_TOTALS = " UNION ALL".join(f"""
SELECT '{spec.name}' AS table_name, count(*) AS n_rows,
    {_null_count_sql(
        f"{STORED[spec.foreign_keys.get(name, spec).name]}.{name}" for name in spec.columns
    )} AS n_null_cells,
    {f"sum({STORED[spec.name]}.last_sale_price)" if "last_sale_price" in spec.columns else "NULL"}
        ::DECIMAL(38,6) AS total_price
FROM {STORED[spec.name]}
{" ".join(
        f"LEFT JOIN {STORED[parent.name]} USING ({name})"
        for name, parent in spec.foreign_keys.items()
    )}""" for spec in model.TABLES)


def _key_checks(spec: TableSpec) -> list[str]:
    def build_check(column: str, name: str, violation_sql: str) -> str:
        return f"""
SELECT '{STAGED[spec.name]}' AS table_name, '{column}' AS column_name, '{name}' AS check_name,
    count(*) FILTER (violates) AS n_violations, min(line_no) FILTER (violates) AS first_line_no
FROM (SELECT line_no, {violation_sql} AS violates FROM {select_keys(spec, column)})"""

    def select_keys(table: TableSpec, column: str) -> str:
        key = typed_cell(_FACT, column, "string")
        return f"(SELECT line_no, {key} AS key FROM {STAGED[table.name]})"

    is_duplicate = "key IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY key)"
    is_orphan = (
        "key IS NOT NULL AND key NOT IN (SELECT key FROM {} WHERE key IS NOT NULL)"
    )
    return [
        build_check(spec.key, "not_null", "key IS NULL"),
        build_check(spec.key, "unique", is_duplicate),
        *(
            build_check(name, "references", is_orphan.format(select_keys(parent, name)))
            for name, parent in spec.foreign_keys.items()
        ),
    ]


KEY_VIOLATIONS = " UNION ALL".join(
    check for spec in model.TABLES for check in _key_checks(spec)
)


def _invalid_cells_sql(name: str, sql_type: str) -> str:
    reason = f"if(regexp_full_match({name}, {NUMERAL}), 'out_of_range', 'not_a_number')"
    return f"""
SELECT line_no, '{name}', {name}, {"'not_a_date'" if sql_type == "date" else reason}
FROM staged_fact WHERE {_is_populated(_FACT, name)} AND {typed_cell(_FACT, name, sql_type)} IS NULL"""


REJECTED_CELLS = f"""
SELECT line_no, 'id' AS column_name, id AS cell, 'missing_id' AS reason
FROM staged_fact WHERE NOT {_is_populated(_FACT, "id")} UNION ALL""" + " UNION ALL".join(
    _invalid_cells_sql(name, sql_type)
    for name, sql_type in _FACT.columns.items()
    if sql_type not in ("string", "bigint")
)
