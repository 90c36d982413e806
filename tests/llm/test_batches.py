"""Memory usage tests for the Python workers that run vectorized text processing."""

import mmap
import operator
import os
import pickle
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from starforge.llm import packing
from starforge.llm.batches import map_text_batches
from starforge.llm.queries import resolve_tokenizer_path
from starforge.llm.token_counts import load_tokenizer
from tests.support import create_session_with_conf


def test_worker_releases_freed_memory_between_batches(spark):
    retained_blocks = []

    def measure_rss_then_allocate(texts: pa.Array) -> tuple:
        # Arrow imports pandas on its first conversion, which must not count as memory growth.
        scalar = pa.scalar(1)
        rss_bytes = int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        blocks = [(b"x" * 50_000, pa.repeat(scalar, 6_000)) for _ in range(2_000)]
        retained_blocks.extend(blocks[::-200])
        return ([rss_bytes],)

    session = create_session_with_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    result = map_text_batches(
        measure_rss_then_allocate, "resident bigint", F.col("id").cast("string")
    )
    (first_rss,), (second_rss,) = (
        session.range(2, numPartitions=1).select(result["resident"]).collect()
    )
    assert second_rss - first_rss < 60 << 20


def test_tokenizer_is_loaded_once_per_worker(spark, monkeypatch, tmp_path):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    log_path = tmp_path / "loads"

    def log_pid_and_load():
        with log_path.open("a") as log_file:
            print(os.getpid(), file=log_file)
        return load_tokenizer(path)

    class TokenizerProxy:
        def __reduce__(self):
            return operator.call, (Loader(),)

    class Loader:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(log_pid_and_load),)

    monkeypatch.setattr(packing, "load_tokenizer", lambda _: TokenizerProxy())
    n_tasks = 5 * spark.sparkContext.defaultParallelism
    docs_df = spark.range(n_tasks, numPartitions=n_tasks).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    assert len(packing.tokenize_and_chunk(docs_df, path, end_id=1).collect()) == n_tasks
    worker_pids = log_path.read_text().split()
    assert len(worker_pids) == len(set(worker_pids))
