"""DuckDB reference queries for the exact values that the sizing jobs estimate."""

from starforge.plans.sql_fragments import nan_to_null

EXACT_DIMENSION_SIZES = f"""
WITH keys AS (
    SELECT date_trunc('month', fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_month,
        unnest(['property', 'location', 'sale', 'features']) AS key_name,
        unnest([id, to_json([city, state, zip_code, coalesce(county, 'unknown')])::VARCHAR,
            coalesce(last_sale_date, 'unknown') || ' '
                || coalesce({nan_to_null("last_sale_price")} + 0, 0),
            to_json([features])::VARCHAR]) AS key
    FROM property_records)
SELECT key_name, fetch_month, count(*) AS n_records, count(DISTINCT key) AS distinct_in_month,
    (SELECT count(DISTINCT key) FROM keys AS earlier
        WHERE earlier.key_name = keys.key_name AND earlier.fetch_month <= keys.fetch_month)
        AS distinct_so_far
FROM keys GROUP BY key_name, fetch_month"""

SORTED_PRICES = """
SELECT state, list(last_sale_price::DOUBLE ORDER BY last_sale_price) AS prices
FROM stored_fact LEFT JOIN stored_location USING (location_id)
WHERE last_sale_price > 0 GROUP BY state"""

HOT_JOIN_KEYS = """
SELECT column_name, key_value, count(*) AS estimated_rows,
    (SELECT count(*) FROM stored_fact) AS n_facts
FROM stored_fact UNPIVOT (key_value FOR column_name IN (location_id, sales_id, features_id))
GROUP BY column_name, key_value HAVING 100 * count(*) >= (SELECT count(*) FROM stored_fact)"""
