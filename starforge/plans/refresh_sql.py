"""DuckDB SQL equivalents of the end-to-end refresh jobs."""

from starforge.plans.extract_sql import RAW_RECORDS, SCALAR_COLUMNS
from starforge.plans.load_sql import loaded_table_ctes
from starforge.plans.maintenance_sql import (
    LOADED_LOCATION,
    LOADED_SALE,
    SAME_LOCATION,
    SAME_SALE,
)
from starforge.plans.sql_fragments import FIRST_RECORDS
from starforge.plans.transform_sql import with_dimension_keys
from starforge.specs import TableSpec


def _staged_table_sql(spec: TableSpec) -> str:
    string_cols = ", ".join(f"{name}::VARCHAR AS {name}" for name in spec.columns)
    # A double such as 1e+20 is staged with a decimal point, so it is recognized as numeric.
    formatted_cols = (
        r"regexp_replace(COLUMNS(* EXCLUDE (line_no)), '^(-?\d)(e[+-]\d+)$', '\1.0\2')"
    )
    return f"(SELECT line_no, {formatted_cols} FROM (SELECT record_seq AS line_no, {string_cols} FROM keyed))"


REFRESHED_TABLES = f"""
records AS (
    SELECT record_no AS record_seq, {SCALAR_COLUMNS},
        json_extract(record, '$.features')::VARCHAR AS features
    FROM {RAW_RECORDS}),
keyed AS {with_dimension_keys("records")},
{loaded_table_ctes(_staged_table_sql)}"""

REFRESHED_FACTS = f"""
WITH {REFRESHED_TABLES}
SELECT id, location_id, sales_id, features_id, zip_code, bathrooms, last_sale_date, last_sale_price
FROM fact_property LEFT JOIN dim_location USING (location_id)"""

EXTENDED_FACTS = f"""
SELECT id, false AS inserted, location.location_id AS old_location_id,
    sale.sales_id AS old_sales_id, zip_code, county,
    sale.last_sale_date AS sale_date, sale.last_sale_price AS sale_price
FROM stored_fact
LEFT JOIN stored_location AS location USING (location_id)
LEFT JOIN stored_sale AS sale USING (sales_id)
UNION ALL
SELECT id, true,
    (SELECT min(location_id) FROM stored_location AS member WHERE {SAME_LOCATION}),
    (SELECT min(sales_id) FROM stored_sale AS member WHERE {SAME_SALE}),
    zip_code, county, last_sale_date, last_sale_price
FROM (SELECT id, {LOADED_LOCATION}, {LOADED_SALE} FROM {FIRST_RECORDS}) AS record
WHERE id NOT IN (SELECT id FROM stored_fact)"""
