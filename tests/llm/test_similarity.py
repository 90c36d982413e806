"""Test Jaccard and embedding similarity search against a brute-force all-pairs comparison."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import jaccard_join
from starforge.llm.corpus import step
from starforge.llm.embedding_dedup import LSHConfig, find_near_duplicate_vectors
from starforge.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from tests.llm.brute_force import (
    compute_jaccard_groups,
    shingle_set,
    compute_vector_groups,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    make_invalid_id_rows,
    with_repeats,
)
from tests.support import create_df, to_sorted_tuples

IDS = range(200)


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Build a cluster spanning the threshold, a chain, and pairs just above and below it."""
    base = generate_text(50, 100)
    chain = generate_text(51, 200).split()
    unique_words = [f"w{index}" for index in range(22)]
    texts = [
        *(apply_random_edits(base, seed, seed % 4) for seed in range(60)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 60, 4)),
        *(" ".join(unique_words[:size]) for size in (22, 20, 18, 14, 12)),
        *(
            separator.join(unique_words[:size])
            for size in range(1, 9)
            for separator in " \n"
        ),
        *("Mixed Case Ünits", "mixed case Ünits", "mixed case ünits"),
    ]
    return with_repeats() | {
        10_000 - 3 * index: text for index, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("size", "threshold", "tuning"),
    [(3, "0.9", {"long_list": 3, "block_docs": 5}), (5, "0.8", {})],
)
def test_groups_match_brute_force_regardless_of_blocking(huge, size, threshold, tuning):
    texts = make_near_duplicate_texts()
    docs_df = documents(huge, texts, *make_invalid_id_rows(texts))
    groups_df = find_near_duplicate_groups(docs_df, size, float(threshold), **tuning)
    assert sorted(to_sorted_tuples(groups_df)) == compute_jaccard_groups(
        texts, size, Fraction(threshold)
    )


def test_finds_all_similar_pairs_and_exact_duplicates(huge):
    texts = make_near_duplicate_texts()
    canonical_ids = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    sets = {
        key: shingles
        for text, key in canonical_ids.items()
        if (shingles := shingle_set(text, 3))
    }
    pairs_df, duplicates_df = find_similar_pairs(
        documents(huge, texts), 3, 0.75, long_list=9, block_docs=20
    )
    assert sorted(to_sorted_tuples(pairs_df)) == [
        (a, b, similarity)
        for a, b in itertools.combinations(sorted(sets), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.75
    ]
    assert dict(to_sorted_tuples(duplicates_df)) == {
        key: canonical_ids[text]
        for key, text in texts.items()
        if key != canonical_ids[text] in sets
    }


def test_prefixes_are_built_without_joining_on_shingles(huge, monkeypatch, capsys):
    def step_with_explain(df):
        df.explain()
        return step(df)

    monkeypatch.setattr(jaccard_join, "step", step_with_explain)
    shared_text = generate_text(60, 80)
    docs_df = documents(
        huge,
        {n: f"{shared_text} {' '.join(f'{n}w{k}' for k in range(20))}" for n in IDS},
    )
    prefixes_df = jaccard_join._build_prefixes(docs_df, 3, Fraction("0.9"))
    shingles = [
        shingle
        for (prefix,) in to_sorted_tuples(prefixes_df.select("prefix"))
        for shingle in prefix
    ]
    assert len(set(shingles)) == len(shingles) == 13 * len(IDS)
    assert "Join" not in capsys.readouterr().out


def test_saturated_frequency_table_loses_no_matches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PAGE_CELLS", 16)
    monkeypatch.setattr(jaccard_join, "_MOST_PAGES", 3)
    texts = make_near_duplicate_texts()
    groups_df = find_near_duplicate_groups(documents(spark, texts), 3, 0.9)
    assert sorted(to_sorted_tuples(groups_df)) == compute_jaccard_groups(
        texts, 3, Fraction("0.9")
    )


def test_candidates_just_below_threshold_skip_pairwise_verification(monkeypatch):
    def make_doc(doc_id: int, n_unique: int) -> dict:
        ordered = [
            *range(1_000 * (doc_id + 1), 1_000 * (doc_id + 1) + n_unique),
            *range(90),
        ]
        slack = len(ordered) // 10
        fields = {
            "slack": slack,
            "prefix": ordered[: slack + 4],
            "shingles": sorted(ordered),
        }
        return {
            "doc_id": doc_id,
            "component_id": doc_id,
            "block": 0,
            "required": 1,
            **fields,
        }

    verified_pairs = []
    original_overlaps = jaccard_join._Tile._overlaps

    def spy_overlaps(tile, doc, candidates):
        verified_pairs.extend((candidate, doc) for candidate in candidates)
        return original_overlaps(tile, doc, candidates)

    monkeypatch.setattr(jaccard_join._Tile, "_overlaps", spy_overlaps)
    table = pa.Table.from_pylist([make_doc(n, 5 if n in (7, 70) else 6) for n in IDS])
    edges = jaccard_join._Tile(table, Fraction("0.9")).spanning_links()
    assert edges.to_pylist() == [{"a": 70, "b": 7}]
    assert len(verified_pairs) == 1


def test_prefix_is_extended_only_while_cheaper_than_verification(spark):
    cheap_postings = [(1, 900, level, 3) for level in (1, 1, 2, 3, 4)]
    costly_postings = [
        (2, 30, 1, 2),
        (2, 30, 2, 5_000),
        (2, 30, 3, 5_000),
        (2, 30, 4, 5_000),
    ]
    incidental_match = [(3, 900, 1, 9)]
    single_shingle = [(4, 1, 1, 9)]
    schema = "doc_id bigint, size bigint, level int, n_docs bigint"
    postings_df = create_df(
        spark,
        schema,
        cheap_postings + costly_postings + incidental_match + single_shingle,
    )
    required_df = jaccard_join._choose_required_matches(postings_df, Fraction("0.9"))
    assert to_sorted_tuples(required_df) == [(1, 4), (2, 1), (3, 2), (4, 1)]


def test_vector_groups_match_brute_force_when_hot_bucket_is_split(huge):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 16))
    points = centres[[*range(40), *range(20), *[0] * 60]] + 0.12 * rng.standard_normal(
        (120, 16)
    )
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 0.0],
    ]
    scaled = [[1.0, 2.0], [1e200, 2e200], [1e-200, 2e-200], [-1.0, -2.0]]
    vectors = [
        *points.tolist(),
        *[points[0].tolist()] * 9,
        *edge_cases,
        *edge_cases,
        *scaled,
    ]
    rows = [(500 - index, vector, 1) for index, vector in enumerate(vectors)]
    rows += [
        (index, [1.0, 2.0], label) for index, label in enumerate([None, None, 2, 3, 3])
    ]
    invalid_id_rows = [(None, [1.0, 2.0], 1), rows[0], (rows[1][0], None, 1)]
    vectors_df = create_df(
        huge,
        "vec_id bigint, embedding array<double>, label int",
        rows + invalid_id_rows,
    )
    name_collision_df = vectors_df.selectExpr(
        "*", "0 AS vector", "0 AS node", "0 AS kept"
    )
    groups_df = find_near_duplicate_vectors(
        name_collision_df, LSHConfig(recall=0.999999, cell_rows=20)
    )
    assert sorted(to_sorted_tuples(groups_df)) == compute_vector_groups(rows, 0.98)


def test_lsh_meets_recall_at_threshold_and_rejects_dissimilar_pairs():
    config = LSHConfig(recall=0.95)
    rng = np.random.default_rng(1)
    vectors, orthogonal = np.linalg.qr(rng.standard_normal((1_000, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    neighbours = (
        config.threshold * vectors + math.sqrt(1 - config.threshold**2) * orthogonal
    )
    passes_filter = config.collisions(vectors, neighbours) >= config.least_collisions
    buckets = [
        np.array(
            config.cells(
                pa.array(side.tolist()), pa.array([12] * len(side))
            ).to_pylist()
        )
        for side in (vectors, neighbours)
    ]
    assert (
        passes_filter.diagonal() & (buckets[0] == buckets[1]).any(axis=1)
    ).mean() >= 0.94
    assert np.triu(passes_filter, 1).mean() < 0.001
