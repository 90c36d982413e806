"""Read file streams and run checkpointed streaming queries.

A stream's checkpoint is stored next to its tables, so they are moved or deleted together. Spark
replays a micro-batch that was interrupted before its commit, so every sink here is idempotent.
"""

import posixpath
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge import files
from starforge.sources.tables import BatchTable, KeyedTable
from starforge.specs import to_ddl
from starforge.workspace import short_lived_steps

# Session config that limits files per micro-batch. If unset, a batch reads all available files.
FILES_PER_BATCH = "spark.starforge.filesPerBatch"


def read_parquet_stream(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Stream the Parquet files at ``path`` with an explicit schema, oldest file first."""
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_batch := spark.conf.get(FILES_PER_BATCH, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(path):
        # The file stream source accepts a directory or a glob, but not a single file path.
        folder, filename = posixpath.split(path)
        path = posixpath.join(folder, f"{{{filename}}}")
    return reader.parquet(path)


def run_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    tables: Sequence[BatchTable] = (),
) -> None:
    """Pass each micro-batch and its ID to ``batch_handler``, checkpointing under ``folder``.

    Resumes from any existing checkpoint and returns once all available files are processed. With
    an ``interval`` such as ``1 minute``, it keeps running and polls for new files at that interval.
    ``tables`` are compacted between batches.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in tables:
            table.compact_before(batch_id)
        with short_lived_steps(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{folder}/progress").awaitTermination()


def upsert_streaming_aggregate(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table, and return its contents.

    No watermark is set because late data must never be dropped. The state store holds one entry
    per table row.
    """
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/table", aggregated_df.schema, keys
    )
    run_batches(aggregated_df, table.merge, folder, interval)
    return table.read()
