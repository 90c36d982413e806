"""DuckDB SQL equivalents of the data quality reports."""

from starforge.plans import model
from starforge.plans.inputs import SCHEMAS
from starforge.plans.nested_sql import unnest_entries
from starforge.plans.sql_fragments import (
    HAS_ID,
    NUMERAL,
    normalise_name,
    is_absent,
    kind,
    nan_to_null,
    strict_json,
)

FIRST_FIVE_RECORDS = """
SELECT row_number() OVER (ORDER BY record_seq)::INT AS row_no,
    record_seq, id, city, state, zip_code, property_type, last_sale_date, features
FROM property_records ORDER BY record_seq LIMIT 5"""


def _column_profile(position: int, name: str, sql_type: str) -> str:
    value_expr = nan_to_null(name) if sql_type == "double" else name
    placeholder_predicates = {
        "string": f"{name} IN ('', 'unknown')",
        "double": f"{name} = 0",
    }
    return f"""
SELECT '{name}' AS column_name, {position} AS column_no, '{sql_type}' AS data_type, count(*) AS n_rows,
    count(*) - count({value_expr}) AS n_missing, count({value_expr}) AS n_present,
    count(*) FILTER ({placeholder_predicates.get(sql_type, "false")}) AS n_placeholder
FROM property_records"""


RECORD_PROFILE = " UNION ALL".join(
    _column_profile(position, *column)
    for position, column in enumerate(SCHEMAS["property_records"].items(), 1)
)

_NESTED_CELLS = f"""(
    SELECT record_seq, column_name, cell FROM property_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(model.NESTED_FIELDS)})))"""

JSON_KIND_CENSUS = f"""
SELECT column_name,
    CASE WHEN {is_absent("cell")} THEN 'absent'
        ELSE coalesce({kind("value")}, 'invalid') END AS kind,
    count(*) AS n_records, min(record_seq) AS first_record_seq
FROM (SELECT *, {strict_json("cell")} AS value FROM {_NESTED_CELLS}) GROUP BY ALL"""

NESTED_KEY_CENSUS = rf"""
WITH outers AS (
    SELECT record_seq, column_name,
        if(regexp_matches(entry_key, '^\d'), '*', entry_key) AS stem, entry
    FROM {unnest_entries(_NESTED_CELLS, "cell")}),
leaves AS (
    SELECT record_seq, column_name, stem AS key_path, entry FROM outers
    WHERE json_type(entry) <> 'OBJECT'
    UNION ALL
    SELECT record_seq, column_name, stem || '.' || nested.key, nested.value
    FROM outers, json_each(entry) AS nested WHERE json_type(entry) = 'OBJECT')
SELECT column_name, key_path, {kind("entry")} AS kind, count(*) AS n_values,
    count(DISTINCT record_seq) AS n_records
FROM leaves GROUP BY ALL"""

COERCION_LOSSES = " UNION ALL".join(rf"""
SELECT '{name}' AS column_name, count(*) FILTER (cell IN ('', 'unknown')) AS n_nulled,
    count(*) FILTER (lower(cell) = 'unknown' AND cell <> 'unknown') AS n_unknown_kept,
    count(*) FILTER (numeral) AS n_numerals,
    count(*) FILTER (numeral AND number <> trunc(number)) AS n_fraction_lost,
    count(*) FILTER (numeral AND regexp_matches(cell, '^ *[+-]?0\d')) AS n_zeros_lost
FROM (
    SELECT {name} AS cell, regexp_full_match(cell, {NUMERAL}) AS numeral,
        try_cast(cell AS DOUBLE) AS number
    FROM staged_fact)""" for name in model.FACT_PROPERTY.columns)

BATCH_YIELD = f"""
SELECT batch_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    count(*) AS n_records, count(*) FILTER (NOT has_id) AS n_no_id,
    count(*) FILTER (has_id AND new_id) AS n_new,
    count(*) FILTER (has_id AND NOT new_id) AS n_repeated,
    count(*) FILTER (new_location) AS n_new_locations
FROM (
    SELECT *, {HAS_ID} AS has_id, record_seq = min(record_seq) OVER (PARTITION BY id) AS new_id,
        record_seq = min(record_seq)
            OVER (PARTITION BY city, state, zip_code, coalesce(county, 'unknown')) AS new_location
    FROM property_records)
GROUP BY batch_id"""

_COMPARED_EXPRESSIONS = {
    "zip_code": "zip_code",
    "bedrooms": nan_to_null("bedrooms"),
    "bathrooms": nan_to_null("bathrooms"),
    "square_footage": nan_to_null("square_footage"),
    "assessor_id": "assessor_id",
    "last_sale_date": "last_sale_date",
    "last_sale_price": nan_to_null("last_sale_price"),
}
_CONFLICT_FLAGS = ", ".join(
    f"{expr} IS DISTINCT FROM first_value({expr}) OVER arrival AS other_{name}"
    for name, expr in _COMPARED_EXPRESSIONS.items()
)
DUPLICATE_ID_CONFLICTS = f"""
SELECT id, count(*) AS n_records, min(record_seq) AS kept_record_seq,
    count(*) FILTER ({" OR ".join(f"other_{name}" for name in _COMPARED_EXPRESSIONS)}) AS n_conflicting,
    concat_ws(',', {", ".join(f"if(bool_or(other_{name}), '{name}', NULL)" for name in _COMPARED_EXPRESSIONS)})
        AS conflict_columns
FROM (
    SELECT id, record_seq, {_CONFLICT_FLAGS} FROM property_records WHERE {HAS_ID}
    WINDOW arrival AS (PARTITION BY id ORDER BY record_seq))
GROUP BY id HAVING count(*) > 1"""

SALE_DISAGREEMENTS = """
SELECT id, fact.sales_id,
    CASE WHEN sale.sales_id IS NULL THEN 'no_member'
        WHEN fact.last_sale_date IS NOT DISTINCT FROM sale.last_sale_date
            AND fact.last_sale_price = trunc(sale.last_sale_price) THEN 'fraction_lost'
        ELSE 'mismatch' END AS finding,
    sale.last_sale_price - fact.last_sale_price AS price_gap,
    (sale.last_sale_date - fact.last_sale_date)::INT AS day_gap
FROM stored_fact AS fact LEFT JOIN stored_sale AS sale USING (sales_id)
WHERE sale.sales_id IS NULL OR fact.last_sale_date IS DISTINCT FROM sale.last_sale_date
    OR fact.last_sale_price IS DISTINCT FROM sale.last_sale_price"""

SPELLING_VARIANTS = f"""
SELECT city, state, first_value(city) OVER commonest AS canonical_city,
    first_value(state) OVER commonest AS canonical_state, n_records,
    count(*) OVER place AS n_spellings
FROM (
    SELECT city, state, count(*) AS n_records, min(record_seq) AS first_seen FROM property_records
    WHERE {normalise_name("city")} <> '' AND {normalise_name("state")} <> '' GROUP BY city, state)
WINDOW place AS (PARTITION BY {normalise_name("city")}, {normalise_name("state")}),
    commonest AS (
        PARTITION BY {normalise_name("city")}, {normalise_name("state")} ORDER BY n_records DESC, first_seen)
QUALIFY n_spellings > 1"""

PROPOSED_COUNTIES = """
WITH best AS (
    SELECT state, zip_code, county AS proposed_county, count(*) AS n_support,
        sum(count(*)) OVER (PARTITION BY state, zip_code)::BIGINT AS n_evidence
    FROM property_records
    WHERE lower(county) NOT IN ('', 'unknown') AND state <> '' AND zip_code <> ''
    GROUP BY state, zip_code, county
    QUALIFY row_number() OVER (PARTITION BY state, zip_code ORDER BY count(*) DESC, county) = 1)
SELECT record_seq, state, zip_code, proposed_county, coalesce(n_support, 0) AS n_support,
    coalesce(n_evidence, 0) AS n_evidence
FROM property_records LEFT JOIN best USING (state, zip_code)
WHERE coalesce(lower(county), '') IN ('', 'unknown')"""
