"""Quality rules: per-document text metrics and frequency-based boilerplate removal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import (
    is_run_start,
    map_text_batches,
    concat_ranges,
    sum_segments,
)
from starforge.llm.corpus import (
    deduplicate_by_key,
    get_unused_column_name,
    step,
    valid_text,
    with_struct_fields,
)
from starforge.llm.words import (
    WORD_PATTERN,
    byte_to_char_offsets,
    split_words,
    hash_windows,
)
from starforge.operators.joins import lookup

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Document frequency limits for boilerplate lines, and the minimum content left after removal."""

    host_documents: int = 10
    corpus_documents: int = 100
    min_words_left: int = 20
    min_share_left: float = 0.25


def add_quality_metrics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add per-document quality metrics, all of which are 0 for null or blank text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated trigram). ``base_failed`` flags text that is too short or too repetitive.
    """
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    schema = ", ".join(f"{name} bigint" for name in metric_names)
    metrics = with_struct_fields(
        docs, map_text_batches(_compute_metrics, schema, valid_text().cast("binary"))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove lines whose per-host or corpus-wide document frequency exceeds ``limits``.

    Adds ``kept_text``, ``n_lines_removed``, ``n_words_removed`` and ``depleted``, which flags
    documents with too little content left. Lines are compared after lowercasing, replacing numbers
    with 0 and collapsing whitespace. Exact duplicate texts count once, as they are not boilerplate.

    Blank lines are kept. A document with no lines removed, such as a null or empty one, is never
    ``depleted``. Null in ``host_col`` is treated as a separate host. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_key(docs)
    lines = _hash_lines(docs, host_col)
    flagged_lines = lookup(lines, _find_frequent_lines(lines, limits), ["host", "line"])
    removal_stats = flagged_lines.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("frequent"), F.col("number"))).alias("numbers"),
        F.sum(F.when(F.col("frequent"), F.col("n_words"))).alias("removed"),
        F.sum("n_words").alias("total"),
    )
    stats_col = get_unused_column_name(docs)
    removal_stats = removal_stats.filter(F.col("removed") > 0).select(
        "doc_id", F.struct("*").alias(stats_col)
    )

    line_numbers, removed_words, total_words = (
        F.col(stats_col)[field] for field in ("numbers", "removed", "total")
    )
    min_remaining = F.greatest(
        total_words * limits.min_share_left, F.lit(limits.min_words_left)
    )
    output_columns = {
        "kept_text": _remove_lines(line_numbers),
        "n_lines_removed": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
            "bigint"
        ),
        "n_words_removed": F.coalesce(removed_words, F.lit(0)),
        "depleted": F.coalesce(
            total_words - removed_words < min_remaining, F.lit(False)
        ),
    }
    return (
        docs.join(removal_stats, "doc_id", "left")
        .withColumns(output_columns)
        .drop(stats_col)
    )


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    exploded = docs.select(
        "doc_id",
        F.col(host_col).alias("host"),
        F.xxhash64("text").alias("content"),
        "text",
    ).select("doc_id", "host", "content", F.posexplode(F.split(valid_text(), "\n")))
    single_spaced = F.regexp_replace("col", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    normalized = F.regexp_replace(F.lower(F.trim(single_spaced)), "[0-9]+", "0")
    lines = exploded.select(
        "doc_id",
        "host",
        "content",
        F.col("pos").alias("number"),
        F.xxhash64(normalized).alias("line"),
        F.regexp_count("col", F.lit(WORD_PATTERN)).alias("n_words"),
    )
    return step(lines).filter(F.col("n_words") > 0)


def _find_frequent_lines(lines: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """Return the (``host``, ``line``) pairs that exceed either document frequency limit.

    Distinct counts shuffle on both the line and content hashes, which spreads a hot line or host
    across all tasks and avoids skew.
    """
    min_threshold = min(limits.host_documents, limits.corpus_documents)
    corpus_counts = lines.groupBy("line").agg(
        F.count_distinct("content").alias("in_corpus")
    )
    lines_with_counts = lookup(
        lines, step(corpus_counts.filter(F.col("in_corpus") > min_threshold)), ["line"]
    )
    host_counts = (
        lines_with_counts.filter(F.col("in_corpus").isNotNull())
        .groupBy("host", "line", "in_corpus")
        .agg(F.count_distinct("content").alias("in_host"))
    )
    frequent_lines = host_counts.filter(
        (F.col("in_host") > limits.host_documents)
        | (F.col("in_corpus") > limits.corpus_documents)
    )
    return step(frequent_lines.select("host", "line", F.lit(True).alias("frequent")))


def _remove_lines(line_numbers: Column) -> Column:
    def filter_lines(texts: pa.Array, lines_to_drop: pa.Array) -> tuple:
        cleaned_texts = []
        for text, indices in zip(texts.to_pylist(), lines_to_drop.to_pylist()):
            drop_indices = set(indices or ())
            lines = (
                line for i, line in enumerate(text.split("\n")) if i not in drop_indices
            )
            cleaned_texts.append("\n".join(lines) if drop_indices else text)
        return (cleaned_texts,)

    return map_text_batches(filter_lines, "kept string", valid_text(), line_numbers)[
        "kept"
    ]


def _compute_metrics(texts: pa.Array) -> tuple:
    words = split_words(texts)
    whitespace_chars = np.diff(words.bounds) - sum_segments(
        words.ends - words.starts, words.offsets
    )
    word_chars = (
        np.diff(byte_to_char_offsets(words.data, words.bounds)) - whitespace_chars
    )

    n_symbols, n_dup_lines = [], []
    for text in texts.to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_symbols.append(len(text) - len(text.translate(None, _SYMBOLS)))
        n_dup_lines.append(len(lines) - len(set(lines)))

    counts = words.window_counts(_REPEAT_NGRAM_SIZE)
    starts = concat_ranges(words.offsets[:-1], counts)
    keys = hash_windows(words.hashes(), _REPEAT_NGRAM_SIZE)[starts]
    keys += np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    order = np.argsort(keys)
    is_new_key = is_run_start(keys[order])
    repeated_starts = starts[order[~(is_new_key & np.roll(is_new_key, -1))]]
    is_repeated = np.zeros(len(words.starts), bool)
    for shift in range(_REPEAT_NGRAM_SIZE):
        is_repeated[repeated_starts + shift] = True
    return (
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        sum_segments(is_repeated, words.offsets),
    )
