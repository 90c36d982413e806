"""Deduplicate passages using the compacted paths of a word-level de Bruijn graph.

Each k-mer of words is an edge from its first k - 1 words to its last k - 1. A text is a walk
through the graph, and a repeated passage is a path whose edges are traversed more than once. Only
candidate duplicate k-mers are added to the graph (see `starforge.llm.repeats`).
"""

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import (
    sizes_to_offsets,
    map_text_batches,
    get_parent_indices,
    concat_ranges,
    records,
)
from starforge.llm.corpus import deduplicate_by_key, step
from starforge.llm.repeats import (
    SlidingWindows,
    get_first_occurrences,
    to_weighted_ranges,
)
from starforge.llm.words import split_words, hash_windows


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start position. Words are split on ASCII
    whitespace and compared without normalization, always against the original input. Adds
    ``kept_text`` (with its formatting preserved), ``n_words``, ``n_removed`` and the removed
    ``spans``.

    Nothing is removed from texts that are null, empty or shorter than ``min_words``. Later exact
    duplicates of any other text have all their words removed. Rows with a null id are dropped, and
    the rest are deduplicated by id.
    """
    docs = deduplicate_by_key(docs)
    windows = SlidingWindows(split_words, min_words)
    runs, duplicate_marks = windows.shared_runs(docs)
    passages = windows.passages(docs, runs, group=F.lit(0), alone=F.lit(False))
    passages = passages.withColumnRenamed("start", "passage")

    walks = _build_kmer_walks(passages, min_words)
    spans = _build_verified_spans(
        passages, walks, _find_path_endpoints(_find_repeated_edges(walks)), min_words
    )
    marks = (
        to_weighted_ranges(spans, 1)
        .union(to_weighted_ranges(get_first_occurrences(spans, "digest"), -1))
        .union(duplicate_marks)
    )
    result = windows.remove(docs, marks, "kept_text", "n_words")
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


def _build_kmer_walks(passages: DataFrame, k: int) -> DataFrame:
    """Return one row per passage k-mer, with its ``position``, hash (``edge``) and ``next`` edge.

    At the end of a walk, ``next`` is the edge's bitwise complement, since null would be a hot key.
    """

    def extract_edges(texts: pa.Array) -> tuple:
        words = split_words(texts)
        counts = words.window_counts(k)
        edges = hash_windows(words.hashes(), k)[
            concat_ranges(words.offsets[:-1], counts)
        ].view(np.int64)
        next_edges = np.roll(edges, -1)
        last_idx = sizes_to_offsets(counts)[1:] - 1
        next_edges[last_idx] = ~edges[last_idx]
        fields = {
            "position": concat_ranges(0, counts),
            "edge": edges,
            "next": next_edges,
        }
        return (
            records(np.repeat(np.arange(len(texts)), counts), len(texts), **fields),
        )

    schema = "steps array<struct<position: int, edge: bigint, next: bigint>>"
    steps = map_text_batches(extract_edges, schema, F.col("text"))["steps"]
    return passages.select("doc_id", "passage", F.inline(steps))


def _find_repeated_edges(walks: DataFrame) -> DataFrame:
    """Return edges with ``coverage`` > 1, along with ``next`` if it is the same in every walk."""
    unique_next = F.when(F.min("next") == F.max("next"), F.min("next"))
    edges = walks.groupBy("edge").agg(
        F.count("*").alias("coverage"),
        unique_next.otherwise(F.bitwise_not("edge")).alias("next"),
    )
    return step(edges.filter(F.col("coverage") > 1))


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Compact each non-branching path to its first ``edge`` (``opens`` is true) and its last.

    Two edges are consecutive on such a path if every walk goes from the first to the second and
    their coverage is equal, meaning no other walk merges in. A full outer join matches these
    pairs, and the unmatched rows are the path endpoints.
    """
    predecessors = edges.select(
        F.col("edge").alias("last"), F.col("next").alias("glue"), "coverage"
    )
    successors = edges.select(
        F.col("edge").alias("first"), F.col("edge").alias("glue"), "coverage"
    )
    joined = predecessors.join(successors, ["glue", "coverage"], "full")
    unmatched = joined.filter(F.col("first").isNull() | F.col("last").isNull())
    is_start = F.col("first").isNotNull()
    return step(
        unmatched.select(
            F.coalesce("first", "last").alias("edge"), is_start.alias("opens")
        )
    )


def _build_verified_spans(
    passages: DataFrame, walks: DataFrame, endpoints: DataFrame, k: int
) -> DataFrame:
    """Return each full path traversal as a k-mer range with a ``digest`` of its source words.

    A walk that enters a path must follow it to the end, so endpoints pair up by position. Spans are
    compared by their source words, so k-mer hash collisions never cause a word to be removed.
    """
    firsts, lasts = (
        F.sort_array(F.collect_list(F.when(condition, F.col("position"))))
        for condition in (F.col("opens"), ~F.col("opens"))
    )
    endpoints_by_passage = walks.join(endpoints, "edge").groupBy("doc_id", "passage")
    joined = passages.join(
        endpoints_by_passage.agg(firsts.alias("firsts"), lasts.alias("lasts")),
        ["doc_id", "passage"],
    )
    schema = "spans array<struct<start: int, length: int, digest: binary>>"
    columns = map(F.col, ("text", "firsts", "lasts"))
    extracted = map_text_batches(functools.partial(_extract_spans, k), schema, *columns)
    spans = joined.select("doc_id", "passage", F.inline(extracted["spans"]))
    return step(
        spans.withColumn("start", F.col("passage") + F.col("start")).drop("passage")
    )


def _extract_spans(
    k: int, texts: pa.Array, firsts: pa.ListArray, lasts: pa.ListArray
) -> tuple:
    digests = []
    for text, first_positions, last_positions in zip(
        texts.to_pylist(), firsts.to_pylist(), lasts.to_pylist()
    ):
        words = text.split()
        digests += (
            hashlib.sha256(b" ".join(words[first : last + k])).digest()[:16]
            for first, last in zip(first_positions, last_positions, strict=True)
        )
    starts = firsts.flatten().to_numpy()
    lengths = lasts.flatten().to_numpy() - starts + 1
    fields = {
        "start": starts,
        "length": lengths,
        "digest": pa.array(digests, pa.binary()),
    }
    return (records(get_parent_indices(firsts), len(texts), **fields),)
