"""DuckDB reference queries for the transform jobs."""

from starforge.plans import model
from starforge.plans.sql_fragments import nan_to_null, normalise_document

LOCATION = "city, state, zip_code, county"
SALE = "last_sale_date, last_sale_price"

_NULLABLE_EXPRESSIONS = {
    name: name if isinstance(default, str) else nan_to_null(f"{name}::DOUBLE")
    for name, default in model.DEFAULTS.items()
}
_FILLED_COLUMNS = ", ".join(
    f"coalesce({_NULLABLE_EXPRESSIONS[name]}, {default!r}) AS {name}"
    for name, default in model.DEFAULTS.items()
)


def with_dimension_keys(records: str) -> str:
    """Build a subquery that fills defaults and adds the three dimension keys to each record."""
    return f"""(
    SELECT *, dense_rank() OVER (ORDER BY first_location) AS location_id,
        dense_rank() OVER (ORDER BY first_sale) AS sales_id,
        dense_rank() OVER (ORDER BY first_features) AS features_id
    FROM (
        SELECT *, min(record_seq) OVER (PARTITION BY {LOCATION}) AS first_location,
            min(record_seq) OVER (PARTITION BY {SALE}) AS first_sale,
            min(record_seq) OVER (PARTITION BY features) AS first_features
        FROM (SELECT * REPLACE ({_FILLED_COLUMNS}, {normalise_document("features")} AS features)
            FROM {records})))"""


KEYED_RECORDS = with_dimension_keys("property_records")

FILLED_RECORDS = f"""
SELECT * REPLACE ({_FILLED_COLUMNS})
FROM (
    SELECT record_seq, {", ".join(model.SCALAR_FIELDS)},
        {" + ".join(f"({value} IS NULL)::INT" for value in _NULLABLE_EXPRESSIONS.values())} AS n_filled
    FROM property_records)"""

LOCATION_DIMENSION = f"SELECT DISTINCT location_id, {LOCATION} FROM {KEYED_RECORDS}"
SALE_DIMENSION = f"SELECT DISTINCT sales_id, {SALE} FROM {KEYED_RECORDS}"
FEATURES_DIMENSION = f"SELECT DISTINCT features_id, features FROM {KEYED_RECORDS}"
PROPERTY_FACT = (
    f"SELECT record_seq, {', '.join(model.FACT_PROPERTY.columns)} FROM {KEYED_RECORDS}"
)

EVENT_FACT = f"""
WITH filled AS (
    SELECT event_id, user_id, coalesce(event_type, 'unknown') AS event_type, props,
        coalesce({nan_to_null("value")}, 0) AS value
    FROM events),
seen AS (
    SELECT *, min(event_id) OVER (PARTITION BY user_id, event_type) AS first_actor,
        min(event_id) OVER (PARTITION BY props) AS first_props
    FROM filled)
SELECT event_id,
    dense_rank() OVER (ORDER BY first_actor, user_id NULLS FIRST, event_type) AS actor_id,
    dense_rank() OVER (ORDER BY first_props, props NULLS FIRST) AS props_id, value
FROM seen"""
