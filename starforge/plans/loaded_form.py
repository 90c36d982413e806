"""Conversions from record values to the warehouse format, for jobs that skip CSV staging."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions import cells
from starforge.functions.values import cast_or_zero, truncate_or_zero
from starforge.plans import model


def location_columns() -> list[Column]:
    """Default null counties to ``unknown``, null out empty strings and strip leading ZIP zeros."""
    return [
        cells.empty_to_null(F.col("city")).alias("city"),
        cells.empty_to_null(F.col("state")).alias("state"),
        cells.strip_leading_zeros(cells.empty_to_null(F.col("zip_code"))).alias(
            "zip_code"
        ),
        cells.empty_to_null(F.coalesce("county", F.lit(model.UNKNOWN))).alias("county"),
    ]


def sale_columns() -> list[Column]:
    """Return the sale date and untruncated price, or null and 0 if missing or invalid."""
    return [
        cells.parse_day(F.col("last_sale_date")).alias("last_sale_date"),
        cast_or_zero(F.col("last_sale_price"), model.AMOUNT).alias("last_sale_price"),
    ]


def fact_column(name: str) -> Column:
    """Convert a fact column, truncating numbers and numeric strings and nulling out sentinels."""
    sql_type = model.FACT_PROPERTY.columns[name]
    if cells.is_number_type(sql_type):
        return truncate_or_zero(F.col(name).cast("double"), sql_type).alias(name)
    if sql_type == "date":
        return cells.parse_day(F.col(name)).alias(name)
    is_populated = ~cells.is_one_of(F.col(name), ["", model.UNKNOWN])
    return F.when(is_populated, cells.truncate_numeral(F.col(name))).alias(name)
