"""Encode and decode text with a SentencePiece BPE vocabulary.

Each word is first split into characters. Its merge candidates are the adjacent pairs that form a
vocabulary piece. The highest-scoring candidate (leftmost on ties) is merged until none remain.
Pieces never cross word boundaries, so each distinct word in a batch is encoded only once.
"""

import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starforge.llm.batches import (
    build_binary_array,
    concat_lists,
    flatten_bytes,
    build_list_array,
    sizes_to_offsets,
    map_text_batches,
)
from starforge.llm.corpus import valid_text, with_struct_fields
from starforge.llm.word_cache import WordCache
from starforge.llm.words import to_code_points

_SPACE_MARKER = "▁"
# Words up to this length use the vectorized merge; longer words are merged individually with a heap.
_MAX_VECTORIZED_LENGTH = 24
_WORD_BATCH_SIZE = 20_000
# Decoding sentinels that never occur in valid UTF-8. _CONTROL represents a control piece, which
# has no text but still separates the surrounding bytes. _INVALID represents the 0xFF byte piece.
_CONTROL, _INVALID = b"\xff", b"\xfe"
_INVALID_BYTE_REPLACEMENTS = {0xDC00 + byte: "�" for byte in range(0x80, 0xFF)} | {
    0xDCFF: ""
}


def encode_pieces(
    docs: DataFrame, model_path: str, check_every_text: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding the token ``ids`` and the text ``decoded`` from them.

    No BOS or EOS ids are added. Null or empty text yields no ids and decodes to an empty string.

    Every distinct word in a batch is validated against the ``sentencepiece`` library, as are the
    ids and decoded output of the batch's first text (or every text if ``check_every_text`` is
    set). Any mismatch fails the job.
    """
    codec = PieceCodec(Path(model_path).read_bytes())
    cache = WordCache(docs.sparkSession)

    def round_trip(texts: pa.Array) -> tuple:
        ids = codec.encode(texts, cache)
        decoded = codec.decode(ids)
        n_checked = len(texts) if check_every_text else 1
        codec.check(texts[:n_checked], ids[:n_checked], decoded[:n_checked])
        return ids, decoded

    schema = "ids array<int>, decoded string"
    return with_struct_fields(
        docs, map_text_batches(round_trip, schema, valid_text(), slice_bytes=4 << 20)
    )


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode an array of piece ids to text. A null array decodes to an empty string."""
    codec = PieceCodec(Path(model_path).read_bytes())

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return codec.decode(batch)

    return decode(F.coalesce(ids, F.array()).cast("array<int>"))


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with a dummy prefix and byte fallback."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.byte_ids = [
            piece_id for piece_id in range(self.size) if processor.is_byte(piece_id)
        ]
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(self.size)
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        if len(self.byte_ids) != 256 or processor.normalize("a") != f"{_SPACE_MARKER}a":
            raise ValueError("the model must add a dummy prefix and fall back to bytes")
        if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self.ids):
            raise ValueError("the model has pieces that reach across words")

        self.merges = {
            self.ids[piece[:split_at]] << 32 | self.ids[piece[split_at:]]: piece_id
            for piece, piece_id in self.ids.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in self.ids and piece[split_at:] in self.ids
        }
        self.pairs, self.merged = np.array(sorted(self.merges.items())).T.copy()
        # The trailing -inf is the score for id -1, which marks a pair that cannot be merged.
        self.scores = np.array(
            [*map(processor.get_score, range(self.size)), -np.inf], np.float32
        )
        self.is_control = np.array(
            [processor.is_control(piece_id) for piece_id in range(self.size)]
        )
        self.surfaces = pa.array(
            self._surface(piece_id, is_first)
            for is_first in (False, True)
            for piece_id in range(self.size)
        )

    def encode(self, texts: pa.Array, cache: WordCache) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalized = pa.array(
            map(self.library.normalize, texts.to_pylist()), pa.string()
        )
        words, offsets = _split_before_spaces(normalized)
        return concat_lists(
            cache.encode(words.view(pa.string()), self._checked_ids), offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        flat_ids = ids.flatten().to_numpy().copy()
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < self.size:
            raise ValueError("an id lies outside the vocabulary")
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        non_control_idx = np.append(
            np.flatnonzero(~self.is_control[flat_ids]), len(flat_ids)
        )
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        flat_ids[first_idx[first_idx < offsets[1:]]] += self.size
        data, bounds = flatten_bytes(self.surfaces.take(flat_ids))
        return pa.array(
            map(_decode_utf8, build_binary_array(data, bounds[offsets]).to_pylist()),
            pa.string(),
        )

    def check(
        self, texts: pa.Array, ids: pa.ListArray, decoded: pa.Array | None = None
    ) -> None:
        """Raise ``ValueError`` if ``ids`` or ``decoded`` differ from the ``sentencepiece`` output."""
        expected = self.library.encode(texts.to_pylist(), num_threads=1)
        if not pa.array(expected, ids.type).equals(ids):
            raise ValueError(
                "the ids differ from the library's; is the model a plain BPE model?"
            )
        if (
            decoded is not None
            and list(map(self.library.decode, expected)) != decoded.to_pylist()
        ):
            raise ValueError("a decoded text differs from the library's")

    def _checked_ids(self, words: pa.Array) -> pa.ListArray:
        chunks = []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            chunks.append(self._encode_words(batch))
            # Strip the leading space marker; sentencepiece adds it back unless the input is empty.
            stripped = pc.utf8_slice_codeunits(batch, 1)
            should_check = pc.not_equal(batch, _SPACE_MARKER)
            self.check(stripped.filter(should_check), chunks[-1].filter(should_check))
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = to_code_points(flatten_bytes(words)[0].tobytes().decode())
        alphabet = np.flatnonzero(np.bincount(code_points))
        symbol_lookup = np.zeros(alphabet[-1] + 1, np.int64)
        symbol_lookup[alphabet] = [
            self.ids.get(chr(cp), self.size + i) for i, cp in enumerate(alphabet)
        ]
        symbols = symbol_lookup[code_points]
        sizes = pc.utf8_length(words).to_numpy()
        offsets = sizes_to_offsets(sizes)

        result = self._merge_in_step(symbols, offsets[:-1], sizes)
        for word_idx in np.flatnonzero(sizes > _MAX_VECTORIZED_LENGTH):
            merged = self._merge_with_heap(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            result[offsets[word_idx] : offsets[word_idx] + len(merged)] = merged

        # Byte fallback: symbols >= self.size are out-of-vocabulary characters and expand to bytes.
        identity = build_list_array(
            np.arange(self.size + 1), np.arange(self.size, dtype=np.int32)
        )
        fallback_ids = [
            [self.byte_ids[byte] for byte in chr(cp).encode()] for cp in alphabet
        ]
        expansions = pa.concat_arrays([identity, pa.array(fallback_ids, identity.type)])
        return concat_lists(
            expansions.take(result[result >= 0]), sizes_to_offsets(result >= 0)[offsets]
        )

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ):
        """Apply vectorized BPE merges to all short words.

        Words of equal length form the rows of a matrix, and each merge moves a row to the next
        narrower matrix. Each word's result is written at its start offset and padded with -1.
        """
        result = np.full(len(symbols), -1)
        offsets = np.empty(0, np.int64)
        rows = np.empty((0, _MAX_VECTORIZED_LENGTH), np.int64)
        candidates = rows[:, 1:]
        for width in range(_MAX_VECTORIZED_LENGTH, 1, -1):
            new_rows = symbols[starts[sizes == width, None] + np.arange(width)]
            offsets = np.append(offsets, starts[sizes == width])
            rows = np.vstack((rows, new_rows))
            candidates = np.vstack(
                (candidates, self._piece_of(new_rows[:, :-1], new_rows[:, 1:]))
            )
            best = self.scores[candidates].argmax(axis=1)
            pieces = candidates[np.arange(len(best)), best]
            can_merge = pieces >= 0
            result[offsets[~can_merge, None] + np.arange(width)] = rows[~can_merge]

            offsets = offsets[can_merge]
            best = best[can_merge]
            rows = _drop_column_per_row(rows[can_merge], best)
            candidates = _drop_column_per_row(candidates[can_merge], best)
            rows[np.arange(len(best)), best] = pieces[can_merge]
            for pair_idx in (best - 1, best):
                row_idx = np.flatnonzero((pair_idx >= 0) & (pair_idx < width - 2))
                left = pair_idx[row_idx]
                candidates[row_idx, left] = self._piece_of(
                    rows[row_idx, left], rows[row_idx, left + 1]
                )
        result[offsets] = rows[:, 0]
        result[starts[sizes == 1]] = symbols[starts[sizes == 1]]
        return result

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap = []

        def get_merged_piece(left: int) -> int | None:
            if left >= 0 and symbols[left] >= 0 and next_idx[left] < end:
                return self.merges.get(symbols[left] << 32 | symbols[next_idx[left]])
            return None

        def push_candidate(left: int) -> None:
            if (piece := get_merged_piece(left)) is not None:
                heapq.heappush(heap, (-self.scores.item(piece), left, piece))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if get_merged_piece(left) == piece:
                right = next_idx[left]
                symbols[left], symbols[right] = piece, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.minimum(
            np.searchsorted(self.pairs, pair_keys), len(self.pairs) - 1
        )
        return np.where(self.pairs[indices] == pair_keys, self.merged[indices], -1)

    def _surface(self, piece_id: int, is_first: bool) -> bytes:
        """Return a piece's decoded bytes, stripping the dummy prefix if it starts the text."""
        if self.library.is_control(piece_id):
            return _CONTROL
        if self.library.is_unknown(piece_id):
            return self.library.decode([piece_id]).encode()
        if self.library.is_byte(piece_id):
            return bytes([self.byte_ids.index(piece_id)]).replace(_CONTROL, _INVALID)
        piece = self.library.id_to_piece(piece_id)
        return (
            (piece.removeprefix(_SPACE_MARKER) if is_first else piece)
            .replace(_SPACE_MARKER, " ")
            .encode()
        )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of space markers, returning the words and per-text offsets."""
    data, bounds = flatten_bytes(texts)
    first, second, third = _SPACE_MARKER.encode()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-3] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary[3:] &= ~is_boundary[:-3]
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return build_binary_array(data, word_bounds), np.searchsorted(word_bounds, bounds)


def _drop_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Drop one column from each row."""
    is_before = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
