"""Test byte- and word-level deduplication against brute force, and BWT merging against a sort."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import bwt
from starforge.llm.substring_dedup import remove_repeated_passages
from starforge.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import flag_repeated_units, find_flagged_spans, split_words
from tests.llm.corpora import documents, make_invalid_id_rows, with_repeats


def tangled() -> dict[int, str]:
    """Generate texts from a tiny vocabulary, so short n-grams recur with varied continuations."""
    rng = random.Random(5)
    return {
        n: " ".join(rng.choices(["a", "b", "ü"], k=rng.randrange(60)))
        for n in range(40)
    }


def drop_flagged_units(units, flags) -> list:
    return [unit for unit, is_removed in zip(units, flags) if not is_removed]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text("ab\0", min_size=1, max_size=40).map(str.encode), min_size=1
    ),
    depth=st.integers(1, 30),
    stride=st.integers(1, 7),
)
def test_bwt_merge_returns_suffix_order_and_lcp(texts, depth, stride):
    shards = [bwt.transform(np.frombuffer(text, np.uint8), depth) for text in texts]
    rotations = [
        (text * (depth + 1))[start : start + depth]
        for text, (_, suffixes) in zip(texts, shards)
        for start in suffixes
    ]
    order, lcp = bwt.merge([last_column for last_column, _ in shards], depth, stride)
    merged = [rotations[index] for index in order]
    assert merged == sorted(rotations)
    exact_lcp = np.array(
        [0, *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:]))]
    )
    assert ((lcp <= exact_lcp) & (exact_lcp < lcp + stride)).all()
    assert ((lcp == depth) == (exact_lcp == depth)).all()


@pytest.mark.parametrize(("corpus", "length"), [(with_repeats, 100), (tangled, 13)])
def test_removes_repeated_bytes_with_and_without_hot_anchors(huge, corpus, length):
    texts = corpus()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    docs_df = documents(huge, texts, *make_invalid_id_rows(texts))
    result_df = remove_repeated_bytes(docs_df, length, bucket_bytes=300, hot_anchor=9)
    actual = result_df.select(
        "doc_id", "kept_bytes", "n_bytes", "n_removed", "spans", "row"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (
            key,
            bytes(drop_flagged_units(encoded[key], flags)),
            len(flags),
            sum(flags),
            find_flagged_spans(flags),
            "mine",
        )
        for key, flags in flag_repeated_units(encoded, length).items()
    ]


@pytest.mark.parametrize(("corpus", "length"), [(with_repeats, 20), (tangled, 7)])
def test_removes_repeated_passages_and_preserves_other_texts(huge, corpus, length):
    texts = corpus()
    words = {doc_id: split_words(text) for doc_id, text in texts.items()}
    result_df = remove_repeated_passages(
        documents(huge, texts, *make_invalid_id_rows(texts)), length
    )
    actual = sorted(
        result_df.select(
            "doc_id", "kept_text", "n_words", "n_removed", "spans"
        ).collect()
    )
    assert [(key, list(split_words(text)), *rest) for key, text, *rest in actual] == [
        (
            key,
            drop_flagged_units(words[key], flags),
            len(flags),
            sum(flags),
            find_flagged_spans(flags),
        )
        for key, flags in flag_repeated_units(words, length).items()
    ]
    assert all(
        row.kept_text == (texts[row.doc_id] or "")
        for row in actual
        if not row.n_removed
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_rejects_zero_window_length(spark, remove):
    with pytest.raises(ValueError, match="length"):
        remove(documents(spark, {}), 0)
