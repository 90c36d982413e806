"""DuckDB reference queries for the dry-run audit jobs."""

from starforge.plans import model
from starforge.plans.inputs import NEXT, STORED
from starforge.plans.load_sql import WITH_LOADED_TABLES, loaded_table_ctes, typed_cell
from starforge.plans.sql_fragments import INTEGER, normalise_document
from starforge.specs import TableSpec

_FACT = model.FACT_PROPERTY


def _orphan_keys_sql(spec: TableSpec) -> str:
    return f"""
SELECT '{spec.key}' AS column_name, key_value,
    CASE WHEN key_value IN (SELECT typed.{spec.key}::VARCHAR FROM checked_{spec.name})
            THEN 'member_rejected'
        WHEN regexp_full_match(key_value, {INTEGER}) AND try_cast(key_value AS BIGINT) IS NOT NULL
            THEN 'no_member'
        ELSE 'not_a_key' END AS reason,
    count(*) AS n_lines, min(line_no) AS first_line_no
FROM (SELECT line_no, {typed_cell(_FACT, spec.key, "string")} AS key_value FROM staged_fact)
WHERE key_value IS NOT NULL AND key_value NOT IN (SELECT {spec.key}::VARCHAR FROM {spec.name})
    AND line_no IN (SELECT line_no FROM fact_property)
GROUP BY key_value"""


def _crosswalk_sql(spec: TableSpec) -> str:
    key, *value_cols = spec.columns
    values_match = " AND ".join(
        f"held.{name} IS NOT DISTINCT FROM staged.{name}" for name in value_cols
    )
    return f"""
SELECT '{spec.name}' AS table_name, {key} AS staged_key,
    (SELECT min(held.{key}) FROM {STORED[spec.name]} AS held WHERE {values_match}) AS stored_key,
    CASE WHEN held.{key} IS NULL THEN 'free' WHEN {values_match} THEN 'same' ELSE 'clash' END AS key_status
FROM {spec.name} AS staged LEFT JOIN {STORED[spec.name]} AS held USING ({key})"""


ORPHAN_KEYS = WITH_LOADED_TABLES + " UNION ALL".join(
    map(_orphan_keys_sql, _FACT.foreign_keys.values())
)
KEY_CROSSWALK = WITH_LOADED_TABLES + " UNION ALL".join(
    map(_crosswalk_sql, _FACT.foreign_keys.values())
)


def _denormalised_fact_sql(tables: dict[str, str]) -> str:
    location, sale, features, fact = (tables[spec.name] for spec in model.TABLES)
    return f"""(
    FROM {fact}
    LEFT JOIN (SELECT location_id, (city, state, zip_code, county) AS location FROM {location})
        USING (location_id)
    LEFT JOIN (SELECT sales_id, (last_sale_date, last_sale_price) AS sale FROM {sale})
        USING (sales_id)
    LEFT JOIN (SELECT features_id, {normalise_document("features")} AS features FROM {features})
        USING (features_id))"""


_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN held.{name} IS DISTINCT FROM staged.{name} THEN '{name}' END"
    for name in [*_FACT.columns, "location", "sale", "features"]
    if name != _FACT.key and name not in _FACT.foreign_keys
)
REFRESH_CHANGES = f"""
WITH {loaded_table_ctes(lambda spec: NEXT[spec.name])}
SELECT id,
    CASE WHEN held.id IS NULL THEN 'added' WHEN staged.id IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM {_denormalised_fact_sql(STORED)} AS held
FULL JOIN {_denormalised_fact_sql({name: name for name in NEXT})} AS staged USING (id)
WHERE changed_columns IS DISTINCT FROM ''"""
