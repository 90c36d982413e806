"""DuckDB reference queries for the resale jobs."""

from starforge.plans.nested_sql import history_events, unnest_tax_years
from starforge.plans.sql_fragments import FIRST_RECORDS, day, member

REPEAT_SALE_GAINS = f"""
SELECT *, (sold_on - bought_on)::INT AS days_held, sold_price / bought_price AS price_ratio
FROM (
    SELECT id, event_date AS sold_on, lag(event_date) OVER sales AS bought_on,
        price AS sold_price, lag(price) OVER sales AS bought_price
    FROM {history_events(FIRST_RECORDS)} WHERE event_name = 'Sale' AND price > 0
    WINDOW sales AS (PARTITION BY id ORDER BY event_date))
WHERE bought_on IS NOT NULL"""

SALE_TO_ASSESSMENT_RATIO = f"""
SELECT state, coalesce(county, 'unknown') AS county, count(*) AS n_sales,
    median(last_sale_price / assessed) AS median_ratio
FROM (
    SELECT *, {member("entry", "value", "double")} AS assessed FROM {unnest_tax_years("tax_assessments")}
    WHERE assessed > 0 AND tax_year <= year({day("last_sale_date")})
        AND last_sale_price > 0 AND isfinite(last_sale_price)
    QUALIFY tax_year = max(tax_year) OVER (PARTITION BY id))
GROUP BY state, coalesce(county, 'unknown')"""
