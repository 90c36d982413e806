"""Cache token ids by word, so that a worker encodes each frequent word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_CACHE_BYTES = 64 << 20


class WordCache:
    """A per-worker cache of token ids by word. When full, it keeps only the latest batch.

    It is stored in an initially empty broadcast variable, of which each Python worker keeps its own
    copy across tasks. Losing the cache only affects performance.
    """

    def __init__(self, spark: SparkSession):
        self._slot = spark.sparkContext.broadcast({})

    def encode(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return each word's token ids, calling ``encode_fn`` on the distinct cache misses."""
        state = self._slot.value
        words = words.dictionary_encode()
        distinct_words = words.dictionary

        def build_entries(new_words: pa.Array) -> pa.Table:
            return pa.table({"word": new_words, "ids": encode_fn(new_words)})

        # Probe the batch's few distinct words with the cache, so the cache needs no hash table.
        cached = state.get("known") or build_entries(distinct_words[:0])
        match_indices = pc.index_in(cached["word"], distinct_words)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        new_entries = build_entries(distinct_words.take(misses))
        batch_entries = pa.concat_tables(
            [cached.filter(match_indices.is_valid()), new_entries]
        )
        has_capacity = cached.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES
        state["known"] = (
            pa.concat_tables([cached, new_entries]) if has_capacity else batch_entries
        )
        entry_indices = np.argsort(np.concatenate((hits, misses))).astype(np.int32)
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(entry_indices[words.indices.to_numpy()])
        )
