"""Test token counts, piece ids and sequence packing against the reference tokenizer libraries."""

import functools
import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starforge.llm.configuration_lp import (
    build_knapsack_table,
    plan_packing,
    solve_relaxation,
)
from starforge.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from starforge.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from starforge.llm.queries import piece_round_trips, resolve_tokenizer_path
from starforge.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_invalid_id_rows,
)
from tests.support import create_df, to_sorted_tuples


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Return edge-case texts, one very long text, and random mixes of word-boundary cases."""
    rng = random.Random(0)
    fragments = [*" \n\t '.!7é語🏠▁", " ", " ", "s", "re", "ll", "The", "<|endoftext|>"]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_500)
    )
    return dict(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000), *random_texts]))


def test_token_counts_match_reference_with_and_without_broadcast(huge, texts):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    counts_df = count_tokens(
        documents(huge, texts, *make_invalid_id_rows(texts)), path, most_broadcast=50
    )
    assert sorted(to_sorted_tuples(counts_df)) == [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in texts.items()
    ]


def test_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, {}), resolve_tokenizer_path("word_bpe_49k.json"))


def test_encoding_and_decoding_match_sentencepiece(spark, texts):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=path)
    actual = encode_pieces(
        documents(spark, texts, (None, "no id"), (0, "again")), path
    ).collect()
    assert len(actual) == len(texts) + 2
    assert [row.ids for row in actual] == tokenizer.encode(
        [row.text or "" for row in actual]
    )
    assert [row.decoded for row in actual] == [
        tokenizer.decode(row.ids) for row in actual
    ]


def test_round_trip_check_detects_corruption_after_first_row(
    spark, tmp_path, monkeypatch
):
    class FaultyCodec(PieceCodec):
        def decode(self, ids):
            # Simulate corruption in every text except the first of each batch.
            first, *rest = super().decode(ids).to_pylist()
            return pa.array([first, *(f"{text}!" for text in rest)])

    docs_df = documents(
        spark, {doc_id: generate_text(doc_id, 5) for doc_id in range(200)}
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr("starforge.llm.piece_codec.PieceCodec", FaultyCodec)
    with pytest.raises(PythonException, match="a decoded text differs"):
        piece_round_trips(spark, str(tmp_path)).collect()


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(0)
    tokenizer = SentencePieceProcessor(model_file=path)
    reserved_byte_and_space_ids = [
        0,
        1,
        2,
        35,
        132,
        153,
        172,
        198,
        229,
        258,
        259,
        264,
        28705,
        28708,
    ]
    sequences = [
        rng.choices(reserved_byte_and_space_ids, k=rng.randrange(6))
        for _ in range(1_000)
    ]
    df = create_df(spark, "ids array<int>", [(ids,) for ids in [*sequences, None]])
    actual = [
        text for (text,) in df.select(decode_pieces(F.col("ids"), path)).collect()
    ]
    assert actual == [*map(tokenizer.decode, sequences), ""]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_can_be_restored_from_packed_sequences(huge, texts, vocabulary):
    path = resolve_tokenizer_path(vocabulary)
    capacity = 32
    pieces_df = tokenize_and_chunk(
        documents(huge, texts, *make_invalid_id_rows(texts)), path, 1, capacity
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "0 AS rank", "0 AS row", "0 AS offset"), capacity
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = {doc_id: [] for doc_id in texts}
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == row.piece * capacity
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]

    tokenizer = Tokenizer.from_file(path)
    assert restored == {
        key: [*tokenizer.encode(text or "").ids, 1] for key, text in texts.items()
    }
    sizes = list(map(len, sequences.values()))
    assert max(sizes) <= capacity and len(sizes) <= 1.002 * sum(sizes) / capacity
    assert sorted(sequences) == list(range(len(sizes)))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            create_df(
                spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]
            ),
            10,
        )


def test_knapsack_table_is_optimal():
    prices = np.full(40, -np.inf)
    prices[[3, 7, 8, 19, 39]] = [2.0, 5.5, 6.1, 15.2, 30.0]

    @functools.cache
    def max_value(capacity: int) -> float:
        return max(
            [
                0,
                *(
                    prices[size] + max_value(capacity - size)
                    for size in range(1, capacity + 1)
                ),
            ]
        )

    assert np.allclose(build_knapsack_table(prices), list(map(max_value, range(40))))


@pytest.mark.parametrize(
    ("seed", "most"), list(itertools.product(range(5), [1, 30, 10**11]))
)
def test_packing_plan_assigns_each_piece_exactly_once(seed, most):
    rng = random.Random(seed)
    histogram = {rng.randint(1, 200): rng.randint(1, most) for _ in range(30 * seed)}
    assigned = Counter()
    for lengths, repeats in plan_packing(histogram, 200).items():
        assert 0 < sum(lengths) <= 200 and repeats > 0
        assigned.update({length: lengths.count(length) * repeats for length in lengths})
    assert assigned == histogram


def test_lp_finds_optimal_packing_missed_by_best_fit_decreasing():
    # Best-fit decreasing needs 11 sequences for every 9 in the optimal packing.
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    lower_bound = math.sumprod(histogram, histogram.values()) / 100
    assert sum(plan_packing(histogram, 100).values()) == lower_bound


@pytest.mark.parametrize("copies", [3_000, 3 * 10**11])
def test_short_pieces_are_packed_with_frequent_long_pieces(copies):
    # Five short pieces fill a sequence best, but the optimal packing puts two with each long piece.
    plan = plan_packing({2_100: copies, 800: 2 * copies}, 4_096)
    assert copies <= sum(plan.values()) <= 1.001 * copies


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_is_within_optimality_gap(seed):
    rng = random.Random(seed)
    histogram = {rng.randint(15, 130): rng.randint(1, 10**9) for _ in range(20)}
    solution, lower_bound = solve_relaxation(histogram, 200)
    for min_length in histogram:
        slots = sum(
            amount
            for lengths, amount in solution.items()
            for n in lengths
            if n >= min_length
        )
        assert slots + 0.01 >= sum(
            count for n, count in histogram.items() if n >= min_length
        )
    assert (
        lower_bound
        <= sum(plan_packing(histogram, 200).values())
        <= 1.001 * lower_bound + len(solution)
    )
