"""DuckDB reference queries for the extract jobs."""

from starforge.plans import model
from starforge.plans.sql_fragments import HAS_ID, kind, member, strict_json

RESPONSES = f"""(
    SELECT request_id, status_code,
        CASE WHEN status_code = 200 AND json_type(parsed) = 'ARRAY' THEN parsed END AS elements
    FROM (
        SELECT DISTINCT request_id, status_code, {strict_json("body")} AS parsed
        FROM api_responses))"""

RAW_RECORDS = f"""(
    SELECT request_id, element.key::INT + 1 AS element_no, element.value AS record,
        row_number() OVER (ORDER BY request_id, element.key::INT) AS record_no
    FROM {RESPONSES}, json_each(elements) AS element
    WHERE element.type = 'OBJECT')"""

SCALAR_COLUMNS = ", ".join(
    f"{member('record', key, expected_type)} AS {name}"
    for name, (key, expected_type) in model.SCALAR_FIELDS.items()
)

LANDED_RECORDS = rf"""
SELECT request_id, element_no, record_no, {member("record", "id", "string")} AS id,
    len(list_distinct(json_keys(record)))::INT AS n_fields,
    regexp_replace(record::VARCHAR, '(":-?[\d.]+e)(\d)', '\1+\2', 'g') AS record_json
FROM {RAW_RECORDS}"""

_MISTYPED_COUNT = " + ".join(
    f"({name} IS NULL AND json_extract_string(record, '$.{key}') IS NOT NULL)::INT"
    for name, (key, _) in model.SCALAR_FIELDS.items()
)
TYPED_RECORDS = f"""
SELECT * EXCLUDE (record), {_MISTYPED_COUNT} AS n_mistyped
FROM (SELECT request_id, element_no, record, {SCALAR_COLUMNS} FROM {RAW_RECORDS})"""

RECORD_SCHEMA = f"""
WITH records AS {RAW_RECORDS},
fields AS (
    SELECT request_id, field.key AS field_name, nullif({kind("field.value")}, 'null') AS kind,
        regexp_matches(field.value::VARCHAR, '[.eE]') AS has_point
    FROM records, json_each(record) AS field)
SELECT field_name,
    CASE WHEN count(kind) = 0 THEN 'null'
        WHEN count(DISTINCT kind) > 1 THEN 'mixed'
        WHEN min(kind) <> 'number' THEN min(kind)
        WHEN bool_or(has_point) THEN 'double' ELSE 'integer' END AS inferred_type,
    count(*) AS n_present, count(*) - count(kind) AS n_null,
    (SELECT count(*) FROM records) - count(*) AS n_absent, min(request_id) AS first_request_id
FROM fields GROUP BY field_name"""

_NESTED_COLUMNS = ", ".join(
    f"coalesce(json_extract(record, '$.{key}')::VARCHAR, 'NaN') AS {name}"
    for name, (key, _) in model.NESTED_FIELDS.items()
)
ENCODED_NESTED_FIELDS = f"""
SELECT request_id, element_no, {_NESTED_COLUMNS},
    json_extract_string(record, '$.features') AS features_plain
FROM {RAW_RECORDS}"""

NEAREST_SOLD = f"""
WITH placed AS (
    FROM (
        SELECT {member("record", "id", "string")} AS id,
            {member("record", "lastSalePrice", "double")} AS price,
            {member("record", "latitude", "double")} AS latitude,
            {member("record", "longitude", "double")} AS longitude
        FROM {RAW_RECORDS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no) = 1)
    WHERE {HAS_ID} AND abs(latitude) <= 90 AND abs(longitude) <= 180),
distances AS (
    SELECT one.id, other.id AS neighbour_id,
        round(2 * 6371000 * asin(least(1, sqrt(sin(radians(one.latitude - other.latitude) / 2) ** 2
            + cos(radians(one.latitude)) * cos(radians(other.latitude))
                * sin(radians(one.longitude - other.longitude) / 2) ** 2))))::BIGINT AS distance_m,
        other.price AS neighbour_price
    FROM placed AS one JOIN placed AS other ON one.id <> other.id AND other.price > 0)
SELECT id,
    (row_number() OVER (PARTITION BY id ORDER BY distance_m, neighbour_id))::INT AS neighbour_rank,
    * EXCLUDE (id)
FROM distances QUALIFY neighbour_rank <= 5"""
