"""DuckDB reference queries for the staging jobs."""

from collections.abc import Mapping

from starforge.operators.type_inference import MISSING_TOKENS
from starforge.plans import model
from starforge.plans.sql_fragments import DECIMAL_NUMBER, INTEGER
from starforge.plans.transform_sql import KEYED_RECORDS
from starforge.specs import TableSpec


def _dataset_summary_sql(spec: TableSpec) -> str:
    header = ",".join(model.SOURCE_KEYS.get(name, name) for name in spec.columns)
    empty_count = " + ".join(
        f"(coalesce({name}::VARCHAR, '') = '')::INT" for name in spec.columns
    )
    distinct = "" if spec.foreign_keys else "DISTINCT"
    return f"""
SELECT '{spec.name}' AS dataset, '{header}' AS header, count(*) AS n_rows,
    coalesce(sum({empty_count}), 0)::BIGINT AS n_empty
FROM (SELECT {distinct} {", ".join(spec.columns)} FROM keyed)"""


STAGED_DATA_SETS = f"WITH keyed AS {KEYED_RECORDS}" + " UNION ALL".join(
    map(_dataset_summary_sql, model.TABLES)
)

REWRITTEN_FACT = (
    "SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no, hoa)), '') FROM staged_fact"
)

# Parse each file's rows into lists of cells. The header has row_no 0.
_CSV_LINES = r"""(
    WITH files AS (
        SELECT file_id,
            regexp_extract_all(csv_text || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS tokens
        FROM fact_csv_files),
    tokens AS (
        SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM files),
    cells AS (
        SELECT file_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
            count(*) FILTER (NOT ends_with(token, ',')) OVER (PARTITION BY file_id ORDER BY place
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
        FROM tokens)
    SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line) - 1)::INT AS row_no,
        list(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            ORDER BY place) AS cells
    FROM cells GROUP BY file_id, line HAVING count(*) > 1 OR min(cell) <> '')"""


def csv_rows(headers: Mapping[str, str], ignored: str = "") -> str:
    """Build a query selecting CSV columns by header, ignoring case and the ``ignored`` string."""
    cells = ", ".join(
        f"nullif(cells[list_position(header, '{header.lower().replace(ignored, '')}')], '')"
        f" AS {name}"
        for name, header in headers.items()
    )
    return f"""
WITH lines AS {_CSV_LINES}
SELECT file_id, row_no, {cells}
FROM lines JOIN (
    SELECT file_id,
        list_transform(cells, lambda name: replace(lower(name), '{ignored}', '')) AS header
    FROM lines WHERE row_no = 0) USING (file_id)
WHERE row_no > 0"""


CSV_TEXT_CELLS = csv_rows(
    {name: name for name in [*model.FACT_PROPERTY.columns, "hoa"]}, "_"
)

_WITH_CELLS = f"""
WITH lines AS {_CSV_LINES},
headers AS (
    SELECT file_id, lower(name) AS column_name, min(place) AS place
    FROM (
        SELECT file_id, unnest(cells) AS name, generate_subscripts(cells, 1) AS place
        FROM lines WHERE row_no = 0)
    GROUP BY ALL),
cells AS (
    SELECT file_id, column_name, row_no,
        CASE WHEN cells[place] NOT IN {MISSING_TOKENS} THEN cells[place] END AS cell
    FROM headers LEFT JOIN (SELECT * FROM lines WHERE row_no > 0) USING (file_id))"""

CSV_COLUMN_TYPES = f"""{_WITH_CELLS}
SELECT column_name,
    CASE WHEN count(cell) = 0 THEN 'double'
        WHEN bool_and(regexp_full_match(cell, {INTEGER}))
            AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, {DECIMAL_NUMBER})) THEN 'double'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(row_no) AS n_cells, count(row_no) - count(cell) AS n_missing,
    count(*) FILTER (regexp_full_match(cell, {DECIMAL_NUMBER})) AS n_numeric
FROM cells GROUP BY column_name"""


def _narrowest_type_sql(count_template: str) -> str:
    """Select the narrowest type from value counts, each aggregated with ``count_template``."""
    dtypes = ("bigint", "double", "boolean")
    when_clauses = " ".join(
        f"WHEN {count_template.format(f'n_{dtype}')} THEN '{dtype}'" for dtype in dtypes
    )
    return f"CASE {count_template.format('n')} WHEN 0 THEN 'void' {when_clauses} ELSE 'string' END"


EVOLVING_COLUMN_TYPES = f"""{_WITH_CELLS},
counts AS (
    SELECT file_id, column_name, count(cell) AS n, max(try_cast(cell AS DOUBLE)) AS greatest,
        count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, {INTEGER})) AS n_bigint,
        count(*) FILTER (regexp_full_match(cell, {DECIMAL_NUMBER})) AS n_double,
        count(*) FILTER (lower(cell) IN ('true', 'false')) AS n_boolean
    FROM cells WHERE column_name <> '' GROUP BY ALL)
SELECT file_id, column_name, {_narrowest_type_sql("{}")} AS file_type,
    {_narrowest_type_sql("sum({}) OVER so_far")} AS table_type, n AS n_values,
    CASE WHEN file_type IN ('bigint', 'double') THEN greatest END AS max_value
FROM counts WINDOW so_far AS (PARTITION BY column_name ORDER BY file_id)"""
