"""DuckDB reference queries for each streaming job's result after all input is processed."""

from starforge.plans.extract_sql import RAW_RECORDS, RESPONSES
from starforge.plans.sql_fragments import (
    AMOUNT,
    FIRST_RECORDS,
    HAS_ID,
    LATEST_FIRST,
    cast_or_zero,
    member,
    nan_to_null,
)
from starforge.plans.transform_sql import KEYED_RECORDS

REQUEST_OUTCOMES = f"""
SELECT request_id,
    CASE WHEN elements IS NOT NULL THEN 'landed'
        WHEN status_code = 200 THEN 'unreadable' ELSE 'failed' END AS outcome,
    count(record) AS n_records, count(nullif({member("record", "id", "string")}, '')) AS n_with_id
FROM {RESPONSES} LEFT JOIN {RAW_RECORDS} USING (request_id) GROUP BY ALL"""

FIRST_SEEN_PROPERTIES = f"""
SELECT id, record_seq, fetched_at, {cast_or_zero("trunc(bedrooms)", "INT")} AS bedrooms,
    {cast_or_zero("trunc(bathrooms)", "INT")} AS bathrooms,
    {cast_or_zero("trunc(last_sale_price)", AMOUNT)} AS last_sale_price
FROM {FIRST_RECORDS} ANTI JOIN stored_fact USING (id)"""

LATEST_PROPERTIES = f"""
SELECT id, record_seq, fetched_at, zip_code, {nan_to_null("square_footage")} AS square_footage,
    last_sale_date, {nan_to_null("last_sale_price")} AS last_sale_price,
    count(*) OVER (PARTITION BY id) AS n_records,
    min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at
FROM property_records WHERE {HAS_ID}
QUALIFY row_number() OVER (PARTITION BY id {LATEST_FIRST}) = 1"""

KEYED_ARRIVALS = f"SELECT record_seq, id, location_id, sales_id FROM {KEYED_RECORDS}"

DAILY_QUALITY = f"""
SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, state, count(*) AS n_records,
    count(*) FILTER (NOT {HAS_ID}) AS n_no_id,
    count(*) - count(*) FILTER (city <> '' AND state <> '' AND zip_code <> '' AND county <> '')
        AS n_incomplete_location,
    count(*) - count(nullif({nan_to_null("last_sale_price")}, 0)) AS n_no_price,
    count(*) - count(features) AS n_no_features
FROM property_records GROUP BY ALL"""
