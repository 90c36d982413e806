"""Build per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (Bioinformatics 2014). Longest common prefix (LCP) lengths are
derived from the pass in which two rows first differ, as in Egidi and Manzini (SPIRE 2017).
"""

from collections.abc import Sequence

import numpy as np

from starforge.llm.batches import is_run_start, sizes_to_offsets
from starforge.llm.words import read_uint64_windows


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of cyclic ``text``, sorted on at least ``depth`` bytes."""
    size = len(text)
    suffixes = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = read_uint64_windows(np.resize(text, size + 8))[:size].byteswap()
    prefix_len = 8
    while True:
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied][order]
        run_starts = is_run_start(keys[order])
        ranks[reordered] = np.maximum.accumulate(tied * run_starts)
        tied = tied[~(run_starts & np.roll(run_starts, -1))]
        if prefix_len >= depth or not len(tied):
            return text[suffixes - 1], suffixes
        keys = (
            ranks[suffixes[tied]] * size + ranks[(suffixes[tied] + prefix_len) % size]
        )
        prefix_len *= 2


def merge(
    shards: Sequence[np.ndarray], depth: int, stride: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of per-shard BWTs, ordered by their first ``depth`` bytes.

    Returns the global row indices in merged order and each row's LCP length with the previous
    row, capped at ``depth``. Only the BWTs are read, not the original texts.

    Each pass stably sorts the interleave by the byte preceding each row, which extends the sorted
    prefix by one byte. After ``stride`` passes, the block ids identify all substrings of that
    length, and later passes sort by those ids. LCP lengths above ``stride`` are therefore rounded
    down to a depth reached by some pass. The last pass always reaches exactly ``depth``.
    """
    bwt = np.concatenate(shards)
    offsets = sizes_to_offsets([len(shard) for shard in shards])
    lf_mapping = np.empty(len(bwt), np.int64)
    for shard, offset in zip(shards, offsets):
        lf_mapping[offset + np.argsort(shard, kind="stable")] = offset + np.arange(
            len(shard)
        )

    interleave = _Interleave(len(bwt))
    stride = min(stride, depth)
    strided_lf_mapping = np.arange(len(bwt))
    for _ in range(stride):
        interleave.refine(bwt, lf_mapping, 1)
        strided_lf_mapping = lf_mapping[strided_lf_mapping]
    block_ids = interleave.block_of_each_row()[strided_lf_mapping]
    for _ in range(depth % stride):
        interleave.refine(bwt, lf_mapping, 1)
    for _ in range(depth // stride - 1):
        interleave.refine(block_ids, strided_lf_mapping, stride)
    return interleave.rows, interleave.common


class _Interleave:
    """Merged row order across shards, grouped into blocks that share the prefix sorted so far."""

    def __init__(self, size: int):
        self.rows = np.arange(size)
        self.blocks = np.zeros(size, np.int32)
        self.common = np.zeros(size, np.int32)

    def refine(self, symbols: np.ndarray, lf_mapping: np.ndarray, width: int) -> None:
        """Sort on ``width`` more bytes, given each row's preceding symbol and the LF mapping."""
        preceding = symbols.take(self.rows)
        order = np.argsort(preceding, kind="stable")
        block_starts = is_run_start(preceding.take(order), self.blocks.take(order))
        self.rows = lf_mapping.take(self.rows.take(order))
        self.blocks = np.cumsum(block_starts, dtype=np.int32)
        self.common += ~block_starts * np.int32(width)

    def block_of_each_row(self) -> np.ndarray:
        """Return each row's block id, using the smallest dtype because it sorts fastest."""
        block_ids = np.empty(len(self.rows), np.min_scalar_type(self.blocks[-1]))
        block_ids[self.rows] = self.blocks
        return block_ids
