"""Price analysis jobs based on sale and tax assessment histories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cells import parse_day
from starforge.functions.parts import as_number
from starforge.functions.values import is_positive
from starforge.operators.columns import fill_defaults, with_costly_columns
from starforge.operators.medians import exact_median
from starforge.operators.price_index import compute_chained_index
from starforge.plans import model
from starforge.plans.inputs import read_first_records
from starforge.plans.nested import history_events, yearly_fields
from starforge.registry import job

# Transfers at or below this price are gifts or nominal transactions, not market sales.
_NOMINAL_PRICE = 1000


def pair_consecutive_sales(properties: DataFrame, above: float) -> DataFrame:
    """Pair consecutive sales in ``history``, considering only prices greater than ``above``.

    Pairs are built within each row to avoid a shuffle.
    """

    def is_qualifying_sale(event: Column) -> Column:
        return (event["event_name"] == "Sale") & (event["price"] > above)

    def build_pair(sale: Column, index: Column) -> Column:
        prior_sale = F.col("sales")[index]
        return F.struct(
            sale["event_date"].alias("sold_on"),
            prior_sale["event_date"].alias("bought_on"),
            sale["price"].alias("sold_price"),
            prior_sale["price"].alias("bought_price"),
        )

    with_sales = with_costly_columns(
        properties, sales=F.sort_array(F.filter(history_events(), is_qualifying_sale))
    )
    return with_sales.select(
        "id", F.inline(F.transform(F.slice("sales", 2, F.size("sales")), build_pair))
    )


@job
def repeat_sale_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holding period and price ratio between each property's consecutive sales."""
    pairs = pair_consecutive_sales(
        read_first_records(spark, data_dir, "history"), above=0
    )
    return pairs.withColumns(
        {
            "days_held": F.datediff("sold_on", "bought_on"),
            "price_ratio": F.col("sold_price") / F.col("bought_price"),
        }
    )


@job
def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yearly repeat-sales house price index, normalized to 100 in the latest year."""
    pairs = pair_consecutive_sales(
        read_first_records(spark, data_dir, "history"), above=_NOMINAL_PRICE
    ).select(
        F.year("bought_on").alias("earlier"),
        F.year("sold_on").alias("later"),
        (F.col("sold_price") / F.col("bought_price")).alias("ratio"),
    )
    return compute_chained_index(pairs).toDF("sale_year", "n_pairs", "price_index")


@job
def sale_to_assessment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's median ratio of sale price to assessed value as of the sale year."""

    def parse_eligible_assessment(entry: Column) -> Column:
        year = entry["key"]
        value = as_number(entry["value"]["value"])
        is_eligible = (year <= F.col("sale_year")) & (value > 0)
        return F.when(is_eligible, F.struct(year.alias("year"), value.alias("value")))

    columns = [
        "state",
        "county",
        "last_sale_date",
        "last_sale_price",
        "tax_assessments",
    ]
    assessments = F.map_entries(yearly_fields("tax_assessments", "value"))
    assessment_at_sale = F.array_max(
        F.transform(assessments, parse_eligible_assessment)
    )
    ratios = (
        fill_defaults(
            read_first_records(spark, data_dir, *columns), {"county": model.UNKNOWN}
        )
        .withColumn("sale_year", F.year(parse_day(F.col("last_sale_date"))))
        .filter(is_positive(F.col("last_sale_price")) & F.col("sale_year").isNotNull())
        .transform(
            with_costly_columns,
            ratio=F.col("last_sale_price") / assessment_at_sale["value"],
        )
    )
    medians = exact_median(ratios, ["state", "county"], "ratio")
    return medians.toDF("state", "county", "n_sales", "median_ratio")
