"""Append-only streaming sinks.

The target tables serve as the deduplication state, so that state never expires. Within a
micro-batch, writes are ordered so that a replay computes the same rows for any unwritten table.

Each micro-batch is read once. Only the key columns of existing data are scanned, and existing data
is not shuffled unless the batch is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starforge.operators.columns import fill_defaults, require_columns
from starforge.operators.dedupe import first_per_key
from starforge.operators.dimensions import attach_surrogate_keys, find_new_members
from starforge.operators.joins import prefilter_by_keys
from starforge.sources import landing
from starforge.sources.tables import BatchTable
from starforge.specs import DimensionSpec, StarSpec
from starforge.streaming.runner import run_batches
from starforge.workspace import run_concurrently, materialize

_LEDGER_SCHEMA = "request_id bigint, outcome string"


def land(
    responses_df: DataFrame, folder: str, interval: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append each request's raw records to ``records``, or its response to ``failed``, as JSON.

    Returns the ledger of requests with their outcomes, and the landed records.
    """
    spark = responses_df.sparkSession
    request_key = ["request_id"]
    ledger = BatchTable(spark, f"{folder}/requests", _LEDGER_SCHEMA, request_key)
    records = BatchTable(
        spark, f"{folder}/records", landing.RECORD_SCHEMA, request_key, "json"
    )
    failed = BatchTable(
        spark, f"{folder}/failed", landing.FAILED_SCHEMA, request_key, "json"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        # Request IDs increase monotonically, so a range filter skips nearly all ledger files.
        min_id, max_id = batch_df.agg(F.min("request_id"), F.max("request_id")).first()
        in_range_df = ledger.read().filter(F.col("request_id").between(min_id, max_id))
        seen_df = prefilter_by_keys(in_range_df, batch_df, request_key)
        new_df = materialize(
            landing.parse_responses(batch_df.join(seen_df, request_key, "left_anti"))
        )
        records.add_batch(landing.extract_records(new_df), batch_id)
        failed.add_batch(landing.get_failed_responses(new_df), batch_id)
        ledger.add_batch(new_df.select("request_id", "outcome"), batch_id)

    run_batches(
        responses_df, process_batch, folder, interval, [ledger, records, failed]
    )
    return ledger.read(), records.read()


def insert_first_seen(
    stream_df: DataFrame,
    stored_keys: DataFrame,
    order: str,
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Insert the first row for each key not in ``stored_keys`` and return all inserted rows."""
    keys = stored_keys.columns
    table = BatchTable(
        stream_df.sparkSession, f"{folder}/table", stream_df.schema, keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(first_per_key(batch_df, keys, [order]))
        seen_df = prefilter_by_keys(
            stored_keys.union(table.read().select(*keys)), deduped_df, keys
        )
        table.add_batch(deduped_df.join(seen_df, keys, "left_anti"), batch_id)

    run_batches(stream_df, process_batch, folder, interval, [table])
    return table.read()


def append_to_star(
    records_df: DataFrame, spec: StarSpec, folder: str, interval: str | None = None
) -> dict[str, DataFrame]:
    """Append each batch's new dimension members, then its fact rows. Return the tables by name."""
    require_columns(records_df, spec.input_columns)
    spark = records_df.sparkSession
    filled_df = fill_defaults(records_df.select(*spec.input_columns), spec.defaults)
    fact_columns = list(dict.fromkeys([spec.order, *spec.fact_columns]))

    def create_table(name: str, columns: list[str], order: Sequence[str]) -> BatchTable:
        types = {field.name: field.dataType for field in filled_df.schema}
        fields = [
            StructField(column, types.get(column, LongType())) for column in columns
        ]
        return BatchTable(spark, f"{folder}/{name}", StructType(fields), order)

    tables = {
        d.name: create_table(d.name, [d.key, *d.columns], d.columns)
        for d in spec.dimensions
    }
    tables[spec.fact_name] = create_table(spec.fact_name, fact_columns, [spec.order])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)

        def append_new_members(dimension: DimensionSpec) -> tuple[str, DataFrame]:
            dim_table = tables[dimension.name]
            dim_table.add_batch(
                find_new_members(batch_df, dim_table.read(), dimension, spec.order),
                batch_id,
            )
            return dimension.name, dim_table.read()

        dim_dfs = dict(
            run_concurrently(batch_df.sparkSession, append_new_members, spec.dimensions)
        )
        fact_df = attach_surrogate_keys(batch_df, spec.dimensions, dim_dfs)
        tables[spec.fact_name].add_batch(fact_df.select(*fact_columns), batch_id)

    run_batches(filled_df, process_batch, folder, interval, list(tables.values()))
    return {name: table.read() for name, table in tables.items()}
