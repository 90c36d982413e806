"""DuckDB reference queries for the maintenance jobs."""

from starforge.plans import model
from starforge.plans.sql_fragments import (
    AMOUNT,
    HAS_ID,
    LATEST_FIRST,
    day,
    cast_or_zero,
    nan_to_null,
)

LOADED_LOCATION = r"""nullif(city, '') AS city, nullif(state, '') AS state,
    CASE WHEN regexp_full_match(zip_code, '\d+') THEN try_cast(zip_code AS BIGNUM)::VARCHAR
        ELSE nullif(zip_code, '') END AS zip_code,
    nullif(coalesce(county, 'unknown'), '') AS county"""
LOADED_SALE = f"""{day("last_sale_date")} AS last_sale_date,
    {cast_or_zero("last_sale_price", AMOUNT)} AS last_sale_price"""
SAME_LOCATION, SAME_SALE = (
    " AND ".join(
        f"member.{name} IS NOT DISTINCT FROM record.{name}"
        for name in dimension.columns
    )
    for dimension in (model.LOCATION, model.SALE)
)

STORED_LOCATION_KEYS = f"""
SELECT record_seq, id, min(location_id) AS location_id, count(location_id) AS n_matches
FROM (SELECT record_seq, id, {LOADED_LOCATION} FROM property_records) AS record
LEFT JOIN stored_location AS member ON {SAME_LOCATION}
GROUP BY record_seq, id"""

EXTENDED_SALES = f"""
SELECT *, false AS is_new FROM stored_sale
UNION ALL
SELECT (SELECT coalesce(max(sales_id), 0) FROM stored_sale)
    + row_number() OVER (ORDER BY min(record_seq)), last_sale_date, last_sale_price, true
FROM (SELECT record_seq, {LOADED_SALE} FROM property_records) AS record
ANTI JOIN stored_sale AS member ON {SAME_SALE}
GROUP BY last_sale_date, last_sale_price"""

UPSERTED_MEASURES = f"""
WITH stored AS (
    SELECT id, bedrooms, square_footage, last_sale_date, last_sale_price FROM stored_fact),
latest AS (
    SELECT id, {cast_or_zero("trunc(bedrooms)", "INT")} AS bedrooms,
        {cast_or_zero("trunc(square_footage)", AMOUNT)} AS square_footage,
        {day("last_sale_date")} AS last_sale_date,
        {cast_or_zero("trunc(last_sale_price)", AMOUNT)} AS last_sale_price
    FROM property_records WHERE {HAS_ID}
    QUALIFY row_number() OVER (PARTITION BY id {LATEST_FIRST}) = 1)
SELECT *, 'untouched' AS outcome FROM stored ANTI JOIN latest USING (id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN stored USING (id)
UNION ALL SELECT *, 'unchanged' FROM (FROM latest INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM latest EXCEPT FROM stored) SEMI JOIN stored USING (id)"""

PROPERTY_VERSIONS = f"""
WITH states AS (
    SELECT id, fetched_at, record_seq, struct_pack(
        bedrooms := {nan_to_null("bedrooms")}, square_footage := {nan_to_null("square_footage")},
        last_sale_date,
        last_sale_price := {nan_to_null("last_sale_price")}, owner_occupied) AS state
    FROM property_records WHERE {HAS_ID}),
changes AS (
    SELECT *, state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY id ORDER BY fetched_at, record_seq) AS changed
    FROM states),
numbered AS (
    SELECT *,
        count_if(changed) OVER (PARTITION BY id ORDER BY fetched_at, record_seq)::INT AS version_no
    FROM changes)
SELECT id, version_no, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS n_records, unnest(state)
FROM numbered GROUP BY id, version_no, state"""

UNUSED_MEMBERS = """
SELECT 'location' AS dimension_name, location_id AS member_id
FROM stored_location ANTI JOIN stored_fact USING (location_id)
UNION ALL SELECT 'sale', sales_id FROM stored_sale ANTI JOIN stored_fact USING (sales_id)
UNION ALL
SELECT 'features', features_id FROM stored_features ANTI JOIN stored_fact USING (features_id)"""

REPOINTED_SALES = """
SELECT id, fact.sales_id AS old_sales_id, survivor AS sales_id, coalesce(n_members, 0) AS n_members
FROM stored_fact AS fact LEFT JOIN (
    SELECT sales_id, min(sales_id) OVER twins AS survivor, count(*) OVER twins AS n_members
    FROM stored_sale WINDOW twins AS (PARTITION BY last_sale_date, last_sale_price)
) USING (sales_id)"""

WIDE_PROPERTIES = """
SELECT id, city, nullif(state, '') AS state, zip_code, county, bedrooms, bathrooms, square_footage,
    year_built, legal_description, sale.last_sale_date AS sale_date,
    sale.last_sale_price AS sale_price, features
FROM stored_fact
LEFT JOIN stored_location USING (location_id)
LEFT JOIN stored_sale AS sale USING (sales_id)
LEFT JOIN stored_features USING (features_id)"""

_IS_KNOWN = {
    "string": "{} NOT IN ('', 'unknown')",
    "double": "NOT isnan({})",
    "boolean": "{} IS NOT NULL",
    "json": r"trim({}, e' \t\r\n') NOT IN ('', 'NaN', 'null', 'unknown')",
}
_LATEST_KNOWN = ", ".join(
    f"first({name} {LATEST_FIRST}) FILTER ({_IS_KNOWN[field_type].format(name)}) AS {name}"
    for name, (_, field_type) in model.RECORD_FIELDS.items()
    if name != "id"
)
MERGED_RECORDS = f"""
SELECT id, {_LATEST_KNOWN}, count(*) AS n_records
FROM property_records WHERE {HAS_ID} GROUP BY id"""
