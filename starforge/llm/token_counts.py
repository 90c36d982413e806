"""Count byte-level BPE tokens without encoding whole documents.

Merges never cross a pre-token boundary, so a document's token count is the sum, over its distinct
pre-tokens, of frequency times number of BPE pieces. Each distinct pre-token is encoded only once.
"""

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Regex, Tokenizer, pre_tokenizers

from starforge.llm.batches import (
    build_binary_array,
    is_run_start,
    sizes_to_offsets,
    map_text_batches,
    concat_ranges,
    records,
)
from starforge.llm.corpus import deduplicate_by_key, step, text_bytes, valid_text
from starforge.llm.words import to_code_points

# Character classes and contractions from the byte-level pre-tokenizer's regex.
_CHAR_CLASS_PATTERNS = {1: r"\s+", 2: r"\p{L}+", 3: r"\p{N}+"}
_WHITESPACE_CLASS = 1
_CONTRACTION_PATTERN = re.compile("'s|'t|'re|'ve|'m|'ll|'d")

_MAX_BROADCAST_TOKEN_BYTES = 24
_WORDS_PER_CALL = 256
_FREQUENCIES_SCHEMA = "found array<struct<pre_token: string, frequency: int>>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, most_broadcast: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` using a byte-level BPE ``tokenizers`` file.

    No special tokens are added, and one that appears in a text counts as a single token. A null or
    empty text has zero tokens. Rows with a null id are dropped, and the rest are deduplicated by id.

    Up to ``most_broadcast`` short, frequent pre-tokens are broadcast-joined, which keeps the hot
    keys and most rows out of the shuffle join for the rest. This only affects performance.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    _check_byte_level(tokenizer)
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    frequencies = count_pre_tokens(docs, tokenizer)
    vocabulary = _count_pieces(_build_vocabulary(docs, tokenizer), tokenizer)

    frequent_tokens = F.broadcast(_select_most_frequent(vocabulary, most_broadcast))
    unmatched_token = F.when(F.col("pieces").isNull(), F.col("pre_token")).alias(
        "pre_token"
    )
    weighted_count = F.sum(F.col("frequency") * F.coalesce("pieces", F.lit(1))).alias(
        "amount"
    )
    joined = frequencies.join(frequent_tokens, "pre_token", "left")
    partial_counts = step(joined.groupBy("doc_id", unmatched_token).agg(weighted_count))

    rare_tokens = partial_counts.join(vocabulary, "pre_token")
    subtotals = rare_tokens.select(
        "doc_id", (F.col("amount") * F.col("pieces")).alias("amount")
    ).union(
        partial_counts.filter(F.col("pre_token").isNull()).select("doc_id", "amount")
    )
    token_counts = subtotals.groupBy("doc_id").agg(F.sum("amount").alias("n_tokens"))
    byte_counts = docs.select(
        "doc_id", F.length(text_bytes()).cast("bigint").alias("n_bytes")
    )
    return byte_counts.join(token_counts, "doc_id", "left").fillna({"n_tokens": 0})


def count_pre_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``pre_token`` and ``frequency`` for each row's distinct pre-tokens."""
    count_batch = functools.partial(
        _compute_frequencies, _compile_special_token_pattern(tokenizer)
    )
    return docs.select(
        "doc_id",
        F.inline(
            map_text_batches(count_batch, _FREQUENCIES_SCHEMA, valid_text())["found"]
        ),
    )


def load_tokenizer(path: str) -> Tokenizer:
    """Load a local ``tokenizers`` file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> Iterator[tuple[Encoding, np.ndarray]]:
    """Encode words independently, yielding each batch's encoding and per-word token counts."""
    for offset in range(0, len(words), _WORDS_PER_CALL):
        batch = words[offset : offset + _WORDS_PER_CALL].to_pylist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        yield encoding, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        )


def _check_byte_level(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(
            "the tokenizer must split unchanged text by the byte-level pattern alone"
        )


def _compile_special_token_pattern(tokenizer: Tokenizer) -> re.Pattern:
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    longest_first = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    return re.compile(f"({longest_first or '(?!)'})")


def _build_vocabulary(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus-wide ``count``.

    The partial counts for each batch slice are emitted on its first row.
    """
    special_pattern = _compile_special_token_pattern(tokenizer)

    def count_batch(texts: pa.Array) -> tuple:
        pre_tokens, counts = (
            _pre_tokenize(special_pattern, texts.to_pylist())[0]
            .value_counts()
            .flatten()
        )
        return (
            records(
                np.zeros(len(counts)),
                len(texts),
                pre_token=pre_tokens,
                frequency=counts,
            ),
        )

    partial_counts = map_text_batches(
        count_batch, _FREQUENCIES_SCHEMA, valid_text(), slice_bytes=1 << 21
    )["found"]
    return (
        docs.select(F.inline(partial_counts))
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("count"))
    )


def _count_pieces(vocabulary: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch(pre_tokens: pa.Array) -> tuple:
        return (
            np.concatenate(
                [counts for _, counts in encode_words(tokenizer, pre_tokens)]
            ),
        )

    piece_count = map_text_batches(count_batch, "pieces bigint", F.col("pre_token"))[
        "pieces"
    ]
    return step(vocabulary.withColumn("pieces", piece_count))


def _select_most_frequent(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short pre-tokens, using a log-scale histogram."""
    short_tokens = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_BYTES
    )
    frequency_bin = F.floor(4 * F.log2("count"))
    cutoff_bin, total = -1, 0
    for bin_index, bin_size in sorted(
        short_tokens.groupBy(frequency_bin).agg(F.count("*")).collect(), reverse=True
    ):
        total += bin_size
        if total > limit:
            cutoff_bin = bin_index
            break
    return short_tokens.filter(frequency_bin > cutoff_bin).select("pre_token", "pieces")


def _compute_frequencies(special: re.Pattern, texts: pa.Array) -> tuple:
    pre_tokens, text_indices = _pre_tokenize(special, texts.to_pylist())
    encoded = pre_tokens.dictionary_encode()
    packed_keys = np.sort(text_indices << 32 | encoded.indices.to_numpy())
    run_starts = np.flatnonzero(is_run_start(packed_keys))
    fields = {
        "pre_token": encoded.dictionary.view(pa.string()).take(
            packed_keys[run_starts] & 0xFFFFFFFF
        ),
        "frequency": np.diff(run_starts, append=len(packed_keys)),
    }
    return (records(packed_keys[run_starts] >> 32, len(texts), **fields),)


def _pre_tokenize(special: re.Pattern, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts in order, and the index of each one's source text."""
    split_texts = [special.split(text) for text in texts]
    n_parts = np.array([len(parts) for parts in split_texts])
    sizes = np.array([len(part) for parts in split_texts for part in parts])
    joined = "".join(texts)
    bounds = sizes_to_offsets(sizes)
    split_mask = _find_split_offsets(joined, bounds)
    is_special = concat_ranges(0, n_parts) % 2 == 1
    split_mask[concat_ranges(bounds[:-1][is_special] + 1, sizes[is_special] - 1)] = (
        False
    )

    split_offsets = np.flatnonzero(split_mask)
    data = np.frombuffer(joined.encode(), np.uint8)
    char_to_byte = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    counts = np.diff(np.searchsorted(split_offsets, bounds[sizes_to_offsets(n_parts)]))
    return build_binary_array(data, char_to_byte[split_offsets]), np.repeat(
        np.arange(len(texts)), counts
    )


def _find_split_offsets(text: str, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token boundaries for the segments of ``text`` delimited by ``bounds``.

    A run of one character class is a pre-token. The last whitespace character before another class
    is split off its run and, if it is a space, attached to the next pre-token. A contraction only
    matches at an existing boundary.
    """
    code_points = to_code_points(text)
    classes = _classify_chars(code_points)
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[bounds] = True
    is_last_whitespace = (
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~is_boundary[1:-1]
    )
    split_mask = is_boundary.copy()
    split_mask[1:-1] |= (classes[:-1] != classes[1:]) & ~(
        is_last_whitespace & (code_points[:-1] == ord(" "))
    )
    split_mask[:-2] |= is_last_whitespace
    for match in _CONTRACTION_PATTERN.finditer(text):
        start, stop = match.span()
        if split_mask[start] and not is_boundary[start + 1 : stop].any():
            split_mask[start + 1], split_mask[stop] = False, True
    return split_mask


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Classify characters with the tokenizer's own Unicode tables to avoid version mismatches."""
    alphabet = np.union1d(np.arange(128), code_points[code_points >= 128])
    class_table = np.zeros(alphabet[-1] + 1, np.uint8)
    alphabet_text = "".join(map(chr, alphabet))
    for class_id, pattern in _CHAR_CLASS_PATTERNS.items():
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, stop) in matcher.pre_tokenize_str(alphabet_text):
            class_table[alphabet[start:stop]] = class_id
    return class_table.take(code_points)
