"""Jobs that extract records from source API responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import parts
from starforge.operators.dedupe import first_per_key
from starforge.operators.joins import lookup
from starforge.operators.neighbours import (
    COORDINATE_COLUMNS,
    SITE,
    find_nearest_neighbours,
)
from starforge.operators.skew import repartition_for_parallelism
from starforge.plans import model
from starforge.plans.inputs import has_id, read_table
from starforge.registry import job
from starforge.sources import http, landing
from starforge.sources.record_fields import (
    field_types,
    parse_with_inferred_schema,
    record_string,
    typed_records,
)
from starforge.workspace import materialize, scratch_path

RECORDS_PER_REQUEST = 100_000
NEIGHBOURS = 5


def build_page_requests(
    spark: SparkSession,
    endpoint: str,
    n_pages: int,
    page_size: int = RECORDS_PER_REQUEST,
) -> DataFrame:
    """Build ``n_pages`` paginated requests, appending a ``limit`` query parameter to the URL.

    ``{offset}`` in the URL is replaced with the page's record offset. It can be omitted for
    endpoints that return a random sample.
    """
    url_template = f"{endpoint}{'&' if '?' in endpoint else '?'}limit={page_size}"
    offset = (F.col("id") * page_size).cast("string")
    return spark.range(n_pages).select(
        (F.col("id") + 1).alias("request_id"),
        F.replace(F.lit(url_template), F.lit("{offset}"), offset).alias("url"),
    )


def fetch_records(
    requests: DataFrame,
    headers: Mapping[str, str],
    folder: str,
    policy: http.FetchPolicy = http.FetchPolicy(),
    transport: http.Transport = http.http_get,
) -> DataFrame:
    """Send the requests with the caller's credentials and land the responses in ``folder``."""
    return land_records(
        http.fetch_responses(requests, headers, policy, transport), folder
    )


def land_records(responses: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Write response records to the landing folder and return each with its id and field count."""
    landed_df = landing.land_responses(responses, folder, strict)
    return repartition_for_parallelism(landed_df).select(
        "request_id",
        "element_no",
        "record_no",
        record_string("id").alias("id"),
        F.size(parts.keys(F.col("record_json"))).alias("n_fields"),
        "record_json",
    )


@job
def fetch_live_records(
    spark: SparkSession,
    endpoint: str,
    output: str,
    headers: Mapping[str, str],
    pages: int = 1,
) -> DataFrame:
    """Fetch pages of 100,000 records from the HTTP service and land them as JSON files."""
    return fetch_records(build_page_requests(spark, endpoint, pages), headers, output)


@job
def extract_and_land(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Land the raw records from the logged responses as JSON files, in a stable order.

    Records are only extracted from HTTP 200 responses whose entire body is a JSON array. Other
    responses are quarantined under ``failed``, or fail the job in strict mode.
    """
    responses = read_table(spark, data_dir, "api_responses")
    return land_records(responses, output or scratch_path(spark, "landing"), strict)


@job
def parse_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse response records into typed columns and count JSON type mismatches."""
    return typed_records(_read_raw_records(spark, data_dir), model.SCALAR_FIELDS)


@job
def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the source's fields and types to detect schema drift (new fields or type changes)."""
    return field_types(_read_raw_records(spark, data_dir))


@job
def parse_inferred_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse response records into one column per source field, including undeclared fields."""
    return parse_with_inferred_schema(materialize(_read_raw_records(spark, data_dir)))


@job
def encode_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the six nested fields as JSON, distinguishing absent, null and pre-encoded values.

    An absent field becomes ``NaN``. ``features_plain`` does not double-encode strings.
    """
    fields = model.NESTED_FIELDS | {"features_plain": ("features", "text")}
    return typed_records(_read_raw_records(spark, data_dir), fields).drop("n_mistyped")


@job
def nearest_sold_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each property's five nearest sold properties.

    Coordinates come from the raw records because the star schema drops them. Records are
    deduplicated by id, keeping the first. Great-circle distances are rounded to whole metres, and
    ties are broken by the lower id.
    """
    fields = {name: model.SCALAR_FIELDS[name] for name in ("id", "last_sale_price")}
    fields |= {name: (name, "double") for name in COORDINATE_COLUMNS}
    records = typed_records(_read_raw_records(spark, data_dir), fields).filter(has_id())
    deduplicated_df = first_per_key(
        records, ["id"], ["request_id", "element_no"]
    ).select(*fields)
    geocoded_df = materialize(
        deduplicated_df.filter((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))
    )

    # Request one extra neighbour, since a sold property also matches itself.
    matches = find_nearest_neighbours(
        geocoded_df,
        geocoded_df.filter(F.col("last_sale_price") > 0),
        "id",
        NEIGHBOURS + 1,
    )
    neighbour = F.struct("distance_m", "target.id", "target.last_sale_price")
    matches_by_site = matches.groupBy(SITE, *COORDINATE_COLUMNS).agg(
        F.sort_array(F.collect_list(neighbour)).alias("near")
    )
    neighbours = F.slice(
        F.filter("near", lambda candidate: candidate["id"] != F.col("id")),
        1,
        NEIGHBOURS,
    )
    return (
        lookup(geocoded_df, materialize(matches_by_site.drop(SITE)), COORDINATE_COLUMNS)
        .select("id", F.posexplode(neighbours).alias("index", "other"))
        .select(
            "id",
            (F.col("index") + 1).alias("neighbour_rank"),
            F.col("other.id").alias("neighbour_id"),
            "other.distance_m",
            F.col("other.last_sale_price").alias("neighbour_price"),
        )
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.extract_records(
        landing.parse_responses(read_table(spark, data_dir, "api_responses"))
    )
