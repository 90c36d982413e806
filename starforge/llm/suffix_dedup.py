"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWT).

Suffixes that share a long prefix share an anchor, so Spark can partition the corpus into buckets
such that no repeat spans two of them (see `starforge.llm.repeats`). A bucket's shards are
transformed separately and then merged. Its duplicates are the intervals of the merged suffix array
whose longest common prefix (LCP) reaches the minimum length.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import (
    build_binary_array,
    is_run_start,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from starforge.llm.bwt import merge, transform
from starforge.llm.corpus import digest, deduplicate_by_key, step
from starforge.llm.repeats import (
    SlidingWindows,
    get_first_occurrences,
    to_weighted_ranges,
)
from starforge.llm.words import split_bytes

_SHARDS_PER_BUCKET = 8
# A hot group is salted if it exceeds this multiple of the mean bucket size.
_BUCKETS_PER_GROUP = 8
_MATCH_SCHEMA = "doc_id bigint, start int, length int, text binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_bytes: int = 1 << 16,
    hot_anchor: int = 256,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Earlier means in a smaller ``doc_id``, or at a lower offset in the same text. Substrings may
    overlap, never cross documents, and are matched against the original input. Adds ``kept_bytes``
    (binary, as a removal may split a character), ``n_bytes``, ``n_removed`` and the removed
    ``spans``.

    Nothing is removed from a null, empty or short text. A later duplicate of a longer text is
    removed in full. Rows with a null id are dropped, and the rest are deduplicated by id.

    ``bucket_bytes`` (the mean bucket size) and ``hot_anchor`` only affect performance. For anchors
    with more than ``hot_anchor`` occurrences, passages are deduplicated before the merge and may be
    salted across several buckets.
    """
    docs = deduplicate_by_key(docs)
    windows = SlidingWindows(split_bytes, min_bytes)
    runs, duplicate_ranges = windows.shared_runs(docs)
    is_hot = F.col("occurrences") > hot_anchor
    group_key = F.when(is_hot, F.col("anchor")).otherwise(F.col("group"))
    passages = windows.passages(docs, runs, group_key, alone=is_hot)

    hot_df = passages.filter(F.col("alone"))
    regular_df = passages.filter(~F.col("alone"))
    distinct_hot_df = step(get_first_occurrences(hot_df, "group", "text"))
    candidates = _salt_large_groups(
        distinct_hot_df, _BUCKETS_PER_GROUP * bucket_bytes
    ).unionByName(regular_df.withColumnRenamed("alone", "is_split"))
    total_bytes = candidates.agg(F.sum(F.col("length") + min_bytes)).first()[0] or 0
    matches = step(
        candidates.withColumn(
            "bucket", F.pmod("group", F.lit(total_bytes // bucket_bytes + 1))
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_bucket_duplicates(bucket, min_bytes), _MATCH_SCHEMA
        )
    )

    first_occurrences = _find_global_first_occurrences(
        matches.filter(F.col("text").isNotNull()), min_bytes
    )
    weighted_ranges = [
        duplicate_ranges,
        to_weighted_ranges(hot_df, 1),
        to_weighted_ranges(distinct_hot_df, -1),
        to_weighted_ranges(matches, 1),
        to_weighted_ranges(first_occurrences, -1),
    ]
    return windows.remove(
        docs,
        functools.reduce(DataFrame.union, weighted_ranges),
        "kept_bytes",
        "n_bytes",
    )


def _salt_large_groups(passages: DataFrame, max_group_bytes: int) -> DataFrame:
    """Salt each ``group`` larger than ``max_group_bytes`` and flag its rows with ``is_split``."""
    n_parts = F.ceil(F.sum(F.length("text")) / max_group_bytes).alias("n_parts")
    joined = passages.join(step(passages.groupBy("group").agg(n_parts)), "group")
    salted_key = F.xxhash64("group", F.pmod(F.xxhash64("text"), "n_parts"))
    return joined.withColumns(
        {"group": salted_key, "is_split": F.col("n_parts") > 1}
    ).drop("n_parts")


def _find_bucket_duplicates(passages: pa.Table, min_bytes: int) -> pa.Table:
    """Return runs of substrings that are not first in their LCP interval, with null ``text``.

    For a salted group, another bucket may hold an earlier occurrence, so its runs of first
    occurrences are also returned, with their ``text``.
    """
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, bounds = flatten_bytes(passages["text"].combine_chunks())
    suffix_array, lcp = _build_merged_suffix_array(
        data, bounds, passages["group"].to_numpy(), min_bytes
    )

    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[concat_ranges(bounds[:-1], passages["length"].to_numpy())] = True
    is_full_window = is_duplicate[suffix_array]
    interval_starts = np.flatnonzero(
        is_run_start(np.cumsum(lcp < min_bytes)[is_full_window])
    )
    first_positions = np.minimum.reduceat(suffix_array[is_full_window], interval_starts)
    is_duplicate[first_positions] = False
    is_split = np.repeat(passages["is_split"].to_numpy(), np.diff(bounds))

    def build_runs(positions: np.ndarray, with_text: bool) -> pa.Table:
        passage_indices = np.searchsorted(bounds, positions, "right") - 1
        run_starts = np.flatnonzero(
            is_run_start(passage_indices, positions - np.arange(len(positions)))
        )
        passage_indices = passage_indices[run_starts]
        lengths = np.diff(run_starts, append=len(positions))
        starts = (
            passages["start"].to_numpy()[passage_indices]
            + positions[run_starts]
            - bounds[passage_indices]
        )
        texts = pa.nulls(len(run_starts), pa.binary())
        sizes = lengths + min_bytes - 1
        if with_text:
            texts = build_binary_array(
                data[concat_ranges(positions[run_starts], sizes)],
                sizes_to_offsets(sizes),
            )
        doc_ids = passages["doc_id"].take(passage_indices).cast(pa.int64())
        columns = [doc_ids, starts.astype(np.int32), lengths.astype(np.int32), texts]
        return pa.table(columns, ["doc_id", "start", "length", "text"])

    unresolved_positions = np.sort(first_positions[is_split[first_positions]])
    return pa.concat_tables(
        [
            build_runs(np.flatnonzero(is_duplicate), False),
            build_runs(unresolved_positions, True),
        ]
    )


def _build_merged_suffix_array(
    data: np.ndarray, bounds: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data`` and its LCP array.

    A group's passages are spread across shards, so each shard has few repeats and sorts quickly.
    """
    group_order = np.argsort(groups)
    sizes = np.diff(bounds)
    shards, suffix_arrays = [], []
    for shard_index in range(min(_SHARDS_PER_BUCKET, len(groups))):
        passage_indices = group_order[shard_index::_SHARDS_PER_BUCKET]
        offsets = concat_ranges(bounds[passage_indices], sizes[passage_indices])
        shard, suffixes = transform(data[offsets], depth)
        shards.append(shard)
        suffix_arrays.append(offsets[suffixes])
    merged_order, lcp = merge(shards, depth)
    return np.concatenate(suffix_arrays)[merged_order], lcp


def _find_global_first_occurrences(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Reduce per-bucket first occurrences to each substring's first occurrence in any bucket."""
    exploded = runs.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    substrings = exploded.select(
        "doc_id",
        (F.col("start") + F.col("shift")).alias("start"),
        F.lit(1).alias("length"),
        digest(F.substring("text", F.col("shift") + 1, min_bytes)).alias("digest"),
    )
    return get_first_occurrences(substrings, "digest")
