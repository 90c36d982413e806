"""Find candidate duplicate text windows and remove the confirmed repeats.

A window is a fixed number of consecutive bytes or words. Its *anchor* is its minimizer: the minimum
hash of its shorter n-grams. Identical windows have the same anchor and adjacent windows usually
share one, so only one row per run of windows is shuffled. A window whose anchor is unique in the
corpus cannot be a duplicate; the rest are extracted as passages for exact matching.

The exact matcher returns ``marks``: weighted ranges of window start positions, with columns
``doc_id``, ``start``, ``length`` and ``weight``. A window is a duplicate if the weights covering it
sum to more than zero. A matcher can therefore emit +1 for every occurrence and -1 for each first
occurrence, avoiding a skewed join on frequent windows.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import (
    build_binary_array,
    is_run_start,
    sizes_to_offsets,
    map_text_batches,
    get_parent_indices,
    concat_ranges,
    records,
    sum_segments,
)
from starforge.llm.corpus import (
    digest,
    find_exact_duplicates,
    get_unused_column_name,
    step,
    text_bytes,
    with_struct_fields,
)
from starforge.llm.words import TextUnits, hash_windows, rolling_min

Splitter = Callable[[pa.Array], TextUnits]

# Number of windows per text segment. Limits how much data one text can pull into a single group.
_STRETCH = 2048


def to_weighted_ranges(ranges: DataFrame, weight: int) -> DataFrame:
    """Select the range columns and add a constant ``weight``."""
    return ranges.select("doc_id", "start", "length", F.lit(weight).alias("weight"))


def get_first_occurrences(ranges: DataFrame, *key_cols: str) -> DataFrame:
    """Return the first range for each key, ordered by ``doc_id`` and then ``start``."""
    first = F.min(F.struct("doc_id", "start", "length")).alias("first")
    return ranges.groupBy(*key_cols).agg(first).select(*key_cols, "first.*")


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of ``length`` units over texts tokenized by ``split``."""

    split: Splitter
    length: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window needs a length of 1 or more")

    def shared_runs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return runs of candidate duplicate windows, and weighted ranges for exact duplicate texts.

        Later copies of a text are excluded from the runs, so they add no further matching cost.
        Each run has ``doc_id``, ``start``, ``length`` and ``anchor``, plus the anchor's
        ``occurrences`` and ``group``. The group key is the hash of one text segment containing the
        anchor, so a long repeat spans few groups.
        """
        schema = (
            "length int, runs array<struct<anchor: bigint, start: int, length: int>>"
        )
        anchor_runs = map_text_batches(
            self._task(_find_anchor_runs), schema, text_bytes(), slice_bytes=1 << 17
        )
        sketches = docs.select(
            "doc_id", digest(text_bytes()).alias("digest"), anchor_runs.alias("found")
        )
        sketches = step(
            sketches.select("doc_id", "digest", "found.*").filter(F.col("length") > 0)
        )
        duplicates = find_exact_duplicates(sketches.drop("runs"))
        runs = sketches.join(duplicates, "doc_id", "left_anti").select(
            "doc_id", F.inline("runs")
        )
        segment_key = F.xxhash64("doc_id", F.floor(F.col("start") / _STRETCH))
        anchors = runs.groupBy("anchor").agg(
            F.count("*").alias("occurrences"), F.min(segment_key).alias("group")
        )
        candidate_runs = runs.join(
            step(anchors.filter(F.col("occurrences") > 1)), "anchor"
        )
        return step(candidate_runs), to_weighted_ranges(
            duplicates.withColumn("start", F.lit(0)), 1
        )

    def passages(
        self, docs: DataFrame, runs: DataFrame, group: Column, alone: Column
    ) -> DataFrame:
        """Extract the passages covered by ``runs``.

        Returns ``doc_id``, ``start``, ``length``, ``group``, ``alone`` and the binary ``text``.
        Adjacent runs in the same ``group`` are merged into one passage unless ``alone`` is true.
        """
        run = F.struct("start", "length", group.cast("bigint"), alone)
        runs_by_doc = runs.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(run)).alias("runs")
        )
        fields = "start: int, length: int, group: bigint, alone: boolean, text: binary"
        schema = f"found array<struct<{fields}>>"
        extracted = map_text_batches(
            self._task(_extract_passages), schema, text_bytes(), F.col("runs")
        )
        texts = docs.select("doc_id", "text").join(runs_by_doc, "doc_id")
        return step(texts.select("doc_id", F.inline(extracted["found"])))

    def remove(
        self, docs: DataFrame, marks: DataFrame, output_col: str, count_col: str
    ) -> DataFrame:
        """Remove every unit covered by a duplicate window.

        Adds ``output_col`` (the remaining bytes), ``count_col`` (the original unit count),
        ``n_removed`` and ``spans`` (the maximal removed unit ranges, as ``[start, stop)``).
        """
        marks_col = get_unused_column_name(docs)
        marks_agg = F.collect_list(F.struct("start", "length", "weight")).alias(
            marks_col
        )
        schema = (
            f"{output_col} binary, {count_col} bigint, n_removed bigint,"
            " spans array<struct<start: int, stop: int>>"
        )
        joined = docs.join(
            step(marks.groupBy("doc_id").agg(marks_agg)), "doc_id", "left"
        )
        result = map_text_batches(
            self._task(_remove_repeated_spans), schema, text_bytes(), F.col(marks_col)
        )
        return with_struct_fields(joined, result).drop(marks_col)

    def _task(self, func: Callable) -> Callable:
        return functools.partial(func, self.split, self.length)


def _find_anchor_runs(split: Splitter, length: int, texts: pa.Array) -> tuple:
    units = split(texts)
    ngram_size = max(length // 3, 1)
    ngram_hashes = hash_windows(units.hashes(), ngram_size)
    anchors = rolling_min(ngram_hashes, length - ngram_size + 1)
    counts = units.window_counts(length)
    is_start = is_run_start(anchors)
    is_start[units.offsets[:-1][counts > 0]] = True
    # In periodic text, an identical n-gram replaces the minimizer leaving the window, so a run can
    # contain its own duplicates. Split it there, once per segment, so its anchor counts as shared.
    split_points = (
        np.flatnonzero((ngram_hashes[: len(anchors)] == anchors)[:-1] & ~is_start[1:])
        + 1
    )
    run_ids = np.searchsorted(np.flatnonzero(is_start), split_points)
    is_start[split_points[is_run_start(run_ids, split_points // _STRETCH)]] = True

    run_offsets = np.flatnonzero(is_start)
    text_idx = units.texts_of(run_offsets)
    starts = run_offsets - units.offsets[text_idx]
    lengths = np.minimum(
        np.diff(run_offsets, append=len(anchors)), counts[text_idx] - starts
    )
    is_valid = lengths > 0
    return counts, records(
        text_idx[is_valid],
        len(texts),
        anchor=anchors[run_offsets[is_valid]].view(np.int64),
        start=starts[is_valid],
        length=lengths[is_valid],
    )


def _extract_passages(
    split: Splitter, length: int, texts: pa.Array, runs: pa.ListArray
) -> tuple:
    units = split(texts)
    text_idx = get_parent_indices(runs)
    starts, lengths, groups, alone = map(np.asarray, runs.flatten().flatten())
    cumulative_gaps = starts - sizes_to_offsets(lengths)[:-1]
    first_runs = np.flatnonzero(
        is_run_start(text_idx, cumulative_gaps, alone, groups) | alone
    )
    text_idx = text_idx[first_runs]
    starts = starts[first_runs]
    lengths = np.add.reduceat(lengths, first_runs)
    unit_starts = units.offsets[text_idx] + starts
    byte_starts = units.starts[unit_starts]
    sizes = units.ends[unit_starts + lengths + length - 2] - byte_starts
    passages = build_binary_array(
        units.data[concat_ranges(byte_starts, sizes)], sizes_to_offsets(sizes)
    )
    fields = {
        "start": starts,
        "length": lengths,
        "group": groups[first_runs],
        "alone": alone[first_runs],
    }
    return (records(text_idx, len(texts), **fields, text=passages),)


def _remove_repeated_spans(
    split: Splitter, length: int, texts: pa.Array, marks: pa.ListArray
) -> tuple:
    units = split(texts)
    starts, stops = _find_covered_ranges(units, length, marks)
    text_idx = units.texts_of(starts)
    text_offsets = units.offsets[text_idx]
    spans = records(
        text_idx, len(texts), start=starts - text_offsets, stop=stops - text_offsets
    )
    span_offsets = spans.offsets.to_numpy()

    # Remove each span together with its trailing whitespace.
    byte_starts = units.starts[starts]
    byte_stops = units.bounds[text_idx + 1]
    has_next_unit = stops < units.offsets[text_idx + 1]
    byte_stops[has_next_unit] = units.starts[stops[has_next_unit]]
    split_points = np.concatenate(
        ([0], np.ravel([byte_starts, byte_stops], "F"), [len(units.data)])
    )
    keep_mask = np.repeat(
        np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
    )
    bounds = units.bounds - sizes_to_offsets(byte_stops - byte_starts)[span_offsets]
    cleaned_texts = build_binary_array(units.data[keep_mask], bounds)
    return (
        cleaned_texts,
        units.counts,
        sum_segments(stops - starts, span_offsets),
        spans,
    )


def _find_covered_ranges(
    units: TextUnits, length: int, marks: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the maximal unit ranges covered by duplicate windows."""
    starts, lengths, weights = (field.to_numpy() for field in marks.flatten().flatten())
    starts = starts + units.offsets[get_parent_indices(marks)]
    endpoints, inverse = np.unique(
        np.concatenate((starts, starts + lengths)), return_inverse=True
    )
    net_weights = np.cumsum(np.bincount(inverse, np.concatenate((weights, -weights))))
    repeated_idx = np.flatnonzero(net_weights > 0)
    range_starts = endpoints[repeated_idx]
    range_stops = endpoints[repeated_idx + 1] + length - 1
    is_start = is_run_start(units.texts_of(range_starts))
    is_start[1:] |= range_starts[1:] > range_stops[:-1]
    return range_starts[is_start], range_stops[np.roll(is_start, -1)]
