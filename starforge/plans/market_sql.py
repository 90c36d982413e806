"""DuckDB reference queries for the market reports."""

from starforge.plans.sql_fragments import object_or_empty, strict_json

PRICE_ROLLUP = """
SELECT CASE grouping(state, county, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'all' END AS level_name,
    state, county, city, count(*) AS n_properties, count(price) AS n_priced,
    sum(price) AS total_price, median(price::DOUBLE) AS median_price
FROM (SELECT location_id, if(last_sale_price > 0, last_sale_price, NULL) AS price FROM stored_fact)
LEFT JOIN stored_location USING (location_id)
GROUP BY ROLLUP (state, county, city) HAVING count(*) > 0"""

MONTHLY_PRICE_TREND = """
WITH months AS (
    SELECT state, date_trunc('month', sale.last_sale_date)::DATE AS sale_month, count(*) AS n_sales,
        median(sale.last_sale_price::DOUBLE) AS median_price
    FROM stored_fact JOIN stored_sale AS sale USING (sales_id)
    LEFT JOIN stored_location USING (location_id)
    WHERE sale.last_sale_date IS NOT NULL AND sale.last_sale_price > 0 GROUP BY ALL)
SELECT this.*,
    this.median_price / min(other.median_price)
        FILTER (datediff('month', other.sale_month, this.sale_month) = 12) AS year_ratio,
    (sum(other.n_sales)
        FILTER (datediff('month', other.sale_month, this.sale_month) < 12))::BIGINT AS n_sales_12m
FROM months AS this JOIN months AS other
    ON other.state IS NOT DISTINCT FROM this.state AND other.sale_month <= this.sale_month
GROUP BY this.state, this.sale_month, this.n_sales, this.median_price"""

TOP_SALES = """
SELECT state, county, row_number() OVER (PARTITION BY state, county
        ORDER BY last_sale_price DESC, last_sale_date DESC NULLS LAST, id)::INT AS price_rank,
    id, city, last_sale_date, last_sale_price
FROM stored_fact JOIN stored_location USING (location_id)
WHERE last_sale_price > 0 QUALIFY price_rank <= 10"""

PRICE_BY_FEATURE = f"""
WITH traits AS (
    SELECT features_id, found.key AS feature_name,
        json_extract_string(found.value, '$') AS feature_value
    FROM (SELECT features_id, {object_or_empty(strict_json("features"))} AS opened
        FROM stored_features),
        json_each(opened) AS found
    WHERE found.type IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT'))
SELECT feature_name, feature_value, count(*) AS n_properties, count(*) FILTER (priced) AS n_priced,
    sum(last_sale_price) FILTER (priced) / sum(square_footage) FILTER (priced) AS price_per_sqft
FROM (SELECT *, last_sale_price > 0 AND square_footage > 0 AS priced FROM stored_fact)
JOIN traits USING (features_id) GROUP BY feature_name, feature_value"""

HOUSING_STOCK = """
SELECT state, if(year_built > 0, year_built // 10 * 10, NULL) AS decade, count(*) AS n_properties,
    count(*) FILTER (bedrooms IN (1, 2)) AS n_small,
    count(*) FILTER (bedrooms IN (3, 4)) AS n_medium,
    count(*) FILTER (bedrooms >= 5) AS n_large,
    count(*) FILTER (bedrooms IS NULL OR bedrooms < 1) AS n_unknown,
    avg(square_footage) FILTER (square_footage > 0) AS mean_square_footage,
    avg(lot_size) FILTER (lot_size > 0) AS mean_lot_size,
    count(*) FILTER (owner_occupied = 1) / count(*) AS owner_occupied_share,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share
FROM stored_fact LEFT JOIN stored_location USING (location_id) GROUP BY state, decade"""

COMPARABLE_SALES_VALUE = """
WITH sales AS (
    SELECT * FROM stored_fact
    WHERE location_id IS NOT NULL AND last_sale_date IS NOT NULL
        AND last_sale_price > 0 AND square_footage > 0 AND bedrooms > 0)
SELECT this.id, count(other.id) AS n_comparables,
    sum(other.last_sale_price) / sum(other.square_footage) AS price_per_sqft,
    price_per_sqft * this.square_footage AS estimated_price
FROM sales AS this LEFT JOIN sales AS other ON other.location_id = this.location_id
    AND abs(other.bedrooms - this.bedrooms) <= 1
    AND this.last_sale_date - other.last_sale_date BETWEEN 1 AND 365
GROUP BY this.id, this.square_footage"""

PRICE_OUTLIERS = """
SELECT id, state, zip_code, if(rate > typical, 'high', 'low') AS direction, rate AS price_per_sqft,
    typical AS median_price_per_sqft, n_peers
FROM (
    SELECT id, state, zip_code, last_sale_price / square_footage AS rate,
        median(last_sale_price / square_footage) OVER peers AS typical,
        count(*) OVER peers AS n_peers
    FROM stored_fact JOIN stored_location USING (location_id)
    WHERE last_sale_price > 0 AND square_footage > 0 AND zip_code IS NOT NULL
    WINDOW peers AS (PARTITION BY state, zip_code))
WHERE n_peers >= 5 AND (rate > 4 * typical OR rate < typical / 4)"""
