"""DuckDB reference queries for the monitoring jobs."""

from starforge.plans import model
from starforge.plans.extract_sql import RAW_RECORDS, RESPONSES
from starforge.plans.sql_fragments import HAS_ID, nan_to_null

RESPONSE_HEALTH = f"""
SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, status_code,
    CASE WHEN elements IS NOT NULL THEN 'landed' WHEN status_code = 200 THEN 'unreadable'
        ELSE 'failed' END AS outcome,
    count(*) AS n_requests, coalesce(sum(n_landed), 0)::BIGINT AS n_records,
    count(*) / sum(count(*)) OVER (PARTITION BY fetch_day) AS day_share
FROM {RESPONSES}
JOIN (SELECT DISTINCT request_id, fetched_at FROM api_responses) USING (request_id)
LEFT JOIN (
    SELECT request_id, count(*) AS n_landed FROM {RAW_RECORDS} GROUP BY ALL) USING (request_id)
GROUP BY fetch_day, status_code, outcome"""

SOURCE_COVERAGE = f"""
SELECT state, sum(sightings)::BIGINT AS n_records, count(*) AS n_properties,
    count(*) FILTER (sightings = 1) AS n_seen_once, count(*) FILTER (sightings = 2) AS n_seen_twice,
    n_properties + n_seen_once * (n_seen_once - 1) / (2 * n_seen_twice + 2) AS estimated_properties,
    n_seen_once / n_records AS new_record_chance
FROM (
    SELECT first(state ORDER BY record_seq) AS state, count(*) AS sightings
    FROM property_records WHERE {HAS_ID} GROUP BY id)
GROUP BY state"""

_MISSING_COUNTS = " UNION ALL".join(
    f"""
    SELECT batch_id, '{name}' AS column_name, count(*) AS n_rows,
        count(*) - count({nan_to_null(name) if field_type == "double" else name}) AS n_missing
    FROM property_records GROUP BY batch_id"""
    for name, (_, field_type) in model.RECORD_FIELDS.items()
)
BATCH_DRIFT = f"""
SELECT batch_id, column_name, n_rows, n_missing, n_missing / n_rows AS missing_share,
    (all_missing - n_missing) / n_others AS other_share,
    (missing_share - other_share)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / n_rows + 1 / n_others)), 0) AS z_score
FROM (
    SELECT *, sum(n_missing) OVER every AS all_missing,
        nullif(sum(n_rows) OVER every - n_rows, 0) AS n_others,
        sum(n_missing) OVER every / sum(n_rows) OVER every AS pooled
    FROM ({_MISSING_COUNTS})
    WINDOW every AS (PARTITION BY column_name))"""
