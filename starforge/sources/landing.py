"""Parse responses containing JSON arrays and write their records to the landing zone.

A response is ``landed`` if its status is 200 and its entire body is a single UTF-8 JSON array,
``unreadable`` if only the body is invalid, and ``failed`` otherwise. Each object in a landed array
becomes a record.
"""

import logging
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.errors import ExtractError
from starforge.functions import documents, parts
from starforge.operators.columns import with_costly_columns
from starforge.operators.dedupe import drop_exact_duplicates
from starforge.operators.ordering import (
    ROW_INDEX,
    PARTITION_ID,
    partition_offset,
    add_row_numbers,
    row_index_in_partition,
)
from starforge.operators.skew import estimate_task_count
from starforge.sources.http import RESPONSE_COLUMNS
from starforge.sources.tables import replace_tables
from starforge.specs import to_ddl
from starforge.workspace import materialize

logger = logging.getLogger(__name__)

RECORD_SCHEMA = "request_id bigint, element_no int, record_json string"
LANDED_SCHEMA = f"{RECORD_SCHEMA}, record_no bigint"
FAILED_SCHEMA = to_ddl({**RESPONSE_COLUMNS, "outcome": "string"})


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array files as successful responses, assigning request IDs in path order.

    The files are scanned once. The result is range-partitioned by ``request_id``.
    """
    files_df = (
        spark.read.format("binaryFile").load(path).withColumnRenamed("path", "url")
    )
    paths = [unquote(url).replace(":///", ":/", 1) for url in files_df.inputFiles()]
    paths_df = spark.createDataFrame(pa.table({"url": pa.array(paths, pa.string())}))
    request_ids = add_row_numbers(paths_df, ["url"], "request_id")
    # The scan returns no row for an empty file, which must still be reported as unreadable.
    combined_df = files_df.join(request_ids, "url").unionByName(
        request_ids, allowMissingColumns=True
    )
    # The IDs are consecutive, so they can be split into even ranges without a sampling pass.
    n_files = max(len(paths), 1)
    n_partitions = min(estimate_task_count(files_df), n_files)
    partition_id = ((F.col("request_id") - 1) * n_partitions / n_files).cast("int")
    all_files_df = (
        combined_df.withColumn(PARTITION_ID, partition_id)
        .repartitionById(n_partitions, PARTITION_ID)
        .groupBy("request_id", "url", PARTITION_ID)
        .agg(
            *(
                F.any_value(name, True).alias(name)
                for name in ("modificationTime", "content")
            )
        )
    )
    return all_files_df.select(
        "request_id",
        "url",
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("status_code"),
        F.col("content").cast("string").alias("body"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and return one row per request with its ``outcome`` and ``records``.

    ``body`` is retained only for failed and unreadable responses.
    """
    return _parse_distinct_responses(drop_exact_duplicates(responses, "request_id"))


def extract_records(opened: DataFrame) -> DataFrame:
    """Explode parsed responses into rows of ``request_id``, ``element_no`` and ``record_json``."""
    return opened.select("request_id", F.inline("records"))


def get_failed_responses(opened: DataFrame) -> DataFrame:
    """Return the parsed responses that failed or were unreadable, including their bodies."""
    return opened.filter(F.col("outcome") != "landed").drop("records")


def land_responses(
    responses: DataFrame, folder: str, strict: bool = False, sliced: bool = False
) -> DataFrame:
    """Overwrite the landing zone in ``folder`` and return the records read back from it.

    ``records`` stores the raw records as JSON Lines with a consecutive ``record_no``, and
    ``failed`` stores the failed and unreadable responses. In strict mode, any such response raises
    `ExtractError` and leaves the existing data in place.

    The bodies are shuffled once. That range shuffle co-locates duplicates and lets records be
    numbered per partition and then offset. Set ``sliced`` if the responses are already deduplicated
    and range-partitioned by ascending ``request_id``, as returned by `read_json_arrays`.
    """
    if not sliced:
        responses = responses.repartitionByRange("request_id").dropDuplicates(
            ["request_id"]
        )
    parsed_df = _parse_distinct_responses(responses.sortWithinPartitions("request_id"))
    is_record = F.col("element_no").isNotNull()
    has_failed = F.col("outcome") != "landed"
    exploded_df = materialize(
        parsed_df.select(
            *RESPONSE_COLUMNS, "outcome", F.inline_outer("records")
        ).withColumns(
            {
                PARTITION_ID: F.spark_partition_id(),
                ROW_INDEX: F.when(is_record, row_index_in_partition()),
            }
        )
    )
    partition_stats = exploded_df.groupBy(PARTITION_ID).agg(
        F.count_if(is_record).alias("n_records"),
        F.count_if(has_failed).alias("n_failures"),
        F.min(F.when(has_failed, F.col("request_id"))).alias("first_failure"),
    )
    partition_stats = partition_stats.collect()
    if n_failures := sum(row.n_failures for row in partition_stats):
        first_failure = min(
            row.first_failure for row in partition_stats if row.n_failures
        )
        message = f"{n_failures} failed or unreadable responses, first request {first_failure}"
        if strict:
            raise ExtractError(message)
        logger.warning(message)

    record_no = (
        partition_offset({row[PARTITION_ID]: row.n_records for row in partition_stats})
        + F.col(ROW_INDEX)
        + 1
    )
    tables = {
        "records": exploded_df.filter(is_record).select(
            "request_id", "element_no", record_no.alias("record_no"), "record_json"
        ),
        "failed": exploded_df.filter(has_failed).select(*RESPONSE_COLUMNS, "outcome"),
    }
    replace_tables(tables, folder, "json", compression="gzip")
    return read_landed(responses.sparkSession, folder)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records from a landing zone."""
    return spark.read.json(f"{folder}/records", LANDED_SCHEMA, mode="FAILFAST")


def read_failed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the failed and unreadable responses from a landing zone."""
    reader = spark.read.options(**documents.UNLIMITED_PARSER_OPTIONS)
    return reader.json(f"{folder}/failed", FAILED_SCHEMA, mode="FAILFAST")


def _parse_distinct_responses(responses: DataFrame) -> DataFrame:
    def add_element_no(record: Column, index: Column) -> Column:
        fields = ((index + 1).alias("element_no"), record.alias("record_json"))
        return F.when(record.isNotNull(), F.struct(*fields))

    is_success = F.col("status_code") == 200
    objects = F.when(
        is_success & F.is_valid_utf8("body"), parts.extract_array_objects(F.col("body"))
    )
    parsed_df = with_costly_columns(
        responses, records=F.array_compact(F.transform(objects, add_element_no))
    )
    is_landed = F.col("records").isNotNull()
    outcome = (
        F.when(is_landed, "landed").when(is_success, "unreadable").otherwise("failed")
    )
    return parsed_df.select(
        "request_id",
        "url",
        "fetched_at",
        "status_code",
        outcome.alias("outcome"),
        F.when(~is_landed, F.col("body")).alias("body"),
        "records",
    )
