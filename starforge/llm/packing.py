"""Pack tokenized documents into training sequences without splitting documents that fit.

Only the histogram of chunk lengths, with at most one row per length, is collected to the driver.
The packing plan built from it (see `starforge.llm.configuration_lp`) has one slot per chunk, and
chunks are assigned to slots by their rank in length order.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.batches import (
    build_binary_array,
    concat_lists,
    build_list_array,
    sizes_to_offsets,
    map_text_batches,
    concat_ranges,
    records,
)
from starforge.llm.configuration_lp import Plan, plan_packing
from starforge.llm.corpus import (
    deduplicate_by_key,
    get_unused_column_name,
    step,
    valid_text,
    with_struct_fields,
)
from starforge.llm.token_counts import encode_words, load_tokenizer
from starforge.llm.word_cache import WordCache
from starforge.operators.ordering import add_row_numbers


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into ``capacity``-token chunks plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces one chunk containing only
    ``end_id``. Rows with a null id are dropped, and ids are deduplicated.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold one token or more")
    # Broadcast the tokenizer: its merge cache outlives it, so per-task copies would leak memory.
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    cache = WordCache(docs.sparkSession)

    def chunk_batch(texts: pa.Array) -> tuple:
        return (
            _chunk_token_ids(_encode(tokenizer.value, cache, texts), end_id, capacity),
        )

    schema = (
        "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    chunks = map_text_batches(chunk_batch, schema, valid_text(), slice_bytes=4 << 20)[
        "pieces"
    ]
    return deduplicate_by_key(docs.select("doc_id", "text")).select(
        "doc_id", F.inline(chunks)
    )


def pack_pieces(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Bin-pack chunks into sequences of ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Both start at 0 and leave no gaps. Chunks of equal ``length`` are ordered by ``doc_id`` and
    ``piece``, so the range-partitioned sort spreads a frequent length across many tasks. Raises
    ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    chunks = step(chunks)
    histogram = dict(chunks.groupBy("length").agg(F.count("*")).take(capacity + 1))
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    first_ranks, first_sequence_ids, offsets = _build_slots(
        plan_packing(histogram, capacity)
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        slots = np.searchsorted(first_ranks, ranks, "right") - 1
        sequence_ids = first_sequence_ids[slots] + ranks - first_ranks[slots]
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[slots]], ["sequence_id", "offset"]
        )

    rank_col = "rank"
    temp_col = get_unused_column_name(chunks)
    keyed = chunks.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    ranked = add_row_numbers(keyed, ["length", "doc_id", "piece"], rank_col, start=0)
    return with_struct_fields(
        ranked.select("row.*", F.col(rank_col).alias(temp_col)), assign_slots(temp_col)
    ).drop(temp_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and ``lengths`` in order."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _build_slots(plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each configuration slot's first rank, first sequence id and offset, sorted by length."""
    slots, sequence_id = [], 0
    for lengths, repeats in plan.items():
        slots += (
            (size, sequence_id, offset, repeats)
            for size, offset in zip(lengths, sizes_to_offsets(lengths))
        )
        sequence_id += repeats
    _, sequence_ids, offsets, repeats = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return sizes_to_offsets(repeats)[:-1], sequence_ids, offsets


def _chunk_token_ids(encoded: pa.ListArray, end_id: int, capacity: int) -> pa.ListArray:
    sizes = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), end_id)
    n_chunks = sizes // capacity + 1
    doc_indices = np.repeat(np.arange(len(encoded)), n_chunks)
    chunk_indices = concat_ranges(0, n_chunks)
    lengths = np.minimum(sizes[doc_indices] + 1 - chunk_indices * capacity, capacity)
    id_bytes = build_binary_array(
        ids.astype("<u4", copy=False), 4 * sizes_to_offsets(lengths)
    )
    fields = {
        "piece": chunk_indices,
        "start": chunk_indices * capacity,
        "length": lengths,
        "ids": id_bytes,
    }
    return records(doc_indices, len(encoded), **fields)


def _encode(tokenizer: Tokenizer, cache: WordCache, texts: pa.Array) -> pa.ListArray:
    """Tokenize each text, encoding each distinct word once if whitespace is only a delimiter."""

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if encode_text(" a  b\t,\n.\v1\f2\rc ") != [
        token_id for word in "ab,.12c" for token_id in encode_text(word)
    ]:
        return pa.array(map(encode_text, texts.to_pylist()), pa.list_(pa.uint32()))
    words = pc.ascii_split_whitespace(texts)
    ids = cache.encode(words.flatten(), functools.partial(_words_to_ids, tokenizer))
    return concat_lists(ids, sizes_to_offsets(words.value_lengths()))


def _words_to_ids(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    id_batches = [
        build_list_array(sizes_to_offsets(sizes), np.array(encoding.ids, np.uint32))
        for encoding, sizes in encode_words(tokenizer, words)
    ]
    return pa.chunked_array(id_batches, pa.list_(pa.uint32())).combine_chunks()
