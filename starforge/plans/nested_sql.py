"""DuckDB SQL equivalents of the nested JSON jobs."""

from starforge.plans.sql_fragments import (
    FIRST_RECORDS,
    HAS_ID,
    LATEST_FIRST,
    day,
    document,
    is_absent,
    kind,
    member,
    normalise_document,
    peeled,
    strict_json,
    unwrap_json,
)

UNWRAPPED_FEATURES = f"""
SELECT record_seq, {normalise_document("features")} AS features,
    CASE WHEN {is_absent("features")} THEN 'absent'
        WHEN {unwrap_json("features")} IS NULL THEN 'fallback' ELSE 'decoded' END AS outcome,
    ({peeled("features")}).layers AS n_layers
FROM property_records"""


def _repaired_document_sql(name: str) -> str:
    decoded_once = strict_json(name)
    decoded_twice = strict_json(f"json_extract_string({decoded_once}, '$')")
    return f"""CASE WHEN {is_absent(name)} THEN 'NaN' ELSE coalesce(
        if(json_type({decoded_once}) = 'VARCHAR', {decoded_twice}, {decoded_once}),
        to_json({name}))::VARCHAR END AS {name}"""


REPAIRED_DOCUMENTS = f"""
SELECT record_seq,
    {", ".join(map(_repaired_document_sql, ["tax_assessments", "property_taxes", "history", "owner", "hoa"]))}
FROM property_records"""

PARSED_STAGED_FEATURES = f"""
SELECT line_no, features_id,
    CASE WHEN {is_absent("features")} OR features = '' OR json_type(value) = 'NULL' THEN 'missing'
        ELSE coalesce({kind("value")}, 'malformed') END AS kind,
    nullif(value::VARCHAR, 'null') AS parsed,
    CASE WHEN json_type(value) = 'OBJECT'
        THEN len(list_distinct(json_keys(value)))::INT END AS n_keys
FROM (SELECT *, {strict_json("features")} AS value FROM staged_features)"""

FLAT_FEATURES = f"""
SELECT id, {member("traits", "architectureType", "string")} AS architecture_type,
    {member("traits", "roofType", "string")} AS roof_type,
    {member("traits", "heatingType", "string")} AS heating_type,
    {member("traits", "cooling", "boolean")} AS cooling,
    {member("traits", "garage", "boolean")} AS garage,
    {member("traits", "pool", "boolean")} AS pool,
    {member("traits", "floorCount", "double")} AS floor_count,
    {member("traits", "garageSpaces", "double")} AS garage_spaces,
    {member("dues", "fee", "double")} AS hoa_fee
FROM (SELECT id, {document("features")} AS traits, {document("hoa")} AS dues
    FROM {FIRST_RECORDS})"""


def unnest_entries(relation: str, name: str) -> str:
    """Return SQL that unnests a JSON column into one row per ``entry_key`` and ``entry``."""
    return f"""(
    SELECT records.*, found.key AS entry_key, found.value AS entry
    FROM (SELECT *, {document(name)} AS opened FROM {relation}) AS records,
        json_each(opened) AS found)"""


def unnest_tax_years(name: str) -> str:
    """Return SQL that unnests a JSON column of each property's first record by ``tax_year``."""
    return rf"""(
    SELECT *, try_cast(entry_key AS INT) AS tax_year FROM {unnest_entries(FIRST_RECORDS, name)}
    WHERE regexp_full_match(entry_key, '\d{{4}}'))"""


def history_events(relation: str) -> str:
    """Return SQL that unnests ``history`` into one row per dated event."""
    return f"""(
    SELECT *, {day("entry_key")} AS event_date, {member("entry", "event", "string")} AS event_name,
        {member("entry", "price", "double")} AS price
    FROM {unnest_entries(relation, "history")}
    WHERE length(entry_key) = 10 AND event_date IS NOT NULL AND json_type(entry) = 'OBJECT')"""


TAX_YEARS = f"""
WITH assessed AS (
    SELECT id, tax_year, {member("entry", "value", "double")} AS assessed_value,
        {member("entry", "land", "double")} AS land_value,
        {member("entry", "improvements", "double")} AS improvement_value
    FROM {unnest_tax_years("tax_assessments")}),
taxed AS (
    SELECT id, tax_year, {member("entry", "total", "double")} AS tax_total
    FROM {unnest_tax_years("property_taxes")})
SELECT * EXCLUDE (earlier),
    CASE WHEN assessed_value > 0 THEN tax_total / assessed_value END AS tax_rate,
    CASE WHEN earlier > 0 THEN assessed_value / earlier END AS value_ratio
FROM (SELECT * FROM assessed FULL JOIN taxed USING (id, tax_year))
LEFT JOIN (
    SELECT id, tax_year + 1 AS tax_year, assessed_value AS earlier
    FROM assessed) USING (id, tax_year)"""

SALE_HISTORY = f"""
SELECT id, event_date, event_name, price, count(*) OVER (PARTITION BY id, event_date) AS n_records
FROM {history_events("property_records")} WHERE {HAS_ID}
QUALIFY row_number() OVER (PARTITION BY id, event_date {LATEST_FIRST}) = 1"""
