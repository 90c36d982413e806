"""Split batches of texts into words or bytes, and hash sliding windows over them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starforge.llm.batches import (
    build_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd-valued constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class TextUnits:
    """The words or bytes of a batch of texts: unit ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``bounds[t]`` and at unit ``offsets[t]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.offsets)

    def texts_of(self, unit_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of ``unit_indices``."""
        return np.searchsorted(self.offsets, unit_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each unit."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def window_counts(self, window_size: int) -> np.ndarray:
        """Return the number of sliding windows of ``window_size`` units in each text."""
        return np.maximum(self.counts - window_size + 1, 0)


class _ByteUnits(TextUnits):
    def hashes(self) -> np.ndarray:
        return self.data.astype(np.uint64)


def split_words(texts: pa.Array) -> TextUnits:
    """Split texts on ASCII whitespace into the words that `WORD_PATTERN` matches."""
    data, bounds = flatten_bytes(texts)
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return TextUnits(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def split_bytes(texts: pa.Array) -> TextUnits:
    """Split texts into single-byte units."""
    data, bounds = flatten_bytes(texts)
    byte_offsets = np.arange(len(data) + 1, dtype=np.int32)
    return _ByteUnits(data, bounds, byte_offsets[:-1], byte_offsets[1:], bounds)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace each character other than a letter, mark or digit with a space."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, bounds = flatten_bytes(normalized)
    return build_binary_array(data.tobytes().translate(_ALPHANUMERIC_TABLE), bounds)


def byte_to_char_offsets(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 ``data`` to code point offsets."""
    return places - np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), places)


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    return values ^ (values >> 31)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty range of ``data``, computed in 8-byte chunks."""
    chunks = read_uint64_windows(data)
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[starts[range_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - chunk_offsets, 8)]
    )
    tail_chunks = mix64(tail_chunks + chunk_offsets.astype(np.uint64) * _GOLDEN)
    hashes[long_ranges] += np.add.reduceat(
        tail_chunks, sizes_to_offsets(n_tail_chunks)[:-1]
    )
    return mix64(hashes)


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of every sliding window of ``window_size`` values."""
    hashes, width = values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = hashes[:-width] * pow(_GOLDEN, width, 1 << 64) + hashes[width:]
        width = 2 * width
        if bit == "1":
            hashes = hashes[:-1] * _GOLDEN + values[width:]
            width = width + 1
    return mix64(hashes)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of every sliding window of ``window_size`` values."""
    width = 1
    while width < window_size:
        shift = min(width, window_size - width)
        values = np.minimum(values[:-shift], values[shift:])
        width = width + shift
    return values
