"""Shared scratch storage, lineage truncation and concurrent Spark actions."""

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starforge import files
from starforge.errors import StarforgeError

# By default Parquet buffers 100 rows before checking their size, and a single row may hold an
# entire response page of 100,000 records.
_PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "1"}

_steps_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "steps", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access until the application ends.

    The path is under the shared directory set by ``spark.checkpoint.dir``. That setting is
    optional only in local mode.
    """
    return f"{_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is inside this application's scratch directory."""
    return files.qualify_path(path).startswith(
        f"{files.qualify_path(_scratch_folder(spark))}/"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write it to shared storage and return a DataFrame that reads it back.

    The result survives executor loss. Storing it as Parquet also gives downstream steps column
    pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = (
        f"{_steps_folder.get() or _scratch_folder(spark)}/step-{uuid.uuid4().hex[:12]}"
    )
    rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete this block's `materialize` output on exit instead of at application shutdown."""
    with files.temporary_folder(_scratch_folder(spark)) as folder:
        token = _steps_folder.set(folder)
        try:
            yield
        finally:
            _steps_folder.reset(token)


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently on a few items so that small jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]


def _scratch_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not shared and not context.master.startswith("local"):
        raise StarforgeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _application_folder(context, shared or f"file://{tempfile.gettempdir()}")


@functools.cache
def _application_folder(context: SparkContext, shared: str) -> str:
    return files.create_temp_folder(
        shared.rstrip("/"), f"starforge-{context.applicationId}"
    )
