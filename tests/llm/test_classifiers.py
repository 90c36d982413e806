"""Test the language and toxicity models on held-out texts and verify their math by enumeration."""

import itertools
import random

import numpy as np
import pytest

from starforge.llm import crf
from starforge.llm.corpus import sample_per_label
from starforge.llm.language_id import (
    LanguageModel,
    codewords,
    identify_languages,
    train_language_model,
)
from starforge.llm.toxicity import infer_toxic_spans, score_toxicity, train_span_tagger
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df, physical_plan, to_sorted_tuples

# Synthetic languages, and nonsense words used as placeholders for insults.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ter ung lo ä", "cc": "жи ло ка ми не"}
TOXIC_WORDS = ["grobnak", "zúrgle", "snarfle", "snarfing"]


def test_identifies_language_of_held_out_texts_and_flags_ambiguous_ones(spark):
    rows = [
        (3 * seed + i, generate_text(seed, 40, syllables), lang)
        for seed in range(40)
        for i, (lang, syllables) in enumerate(SYLLABLES.items())
    ]
    rows += [
        (-1, None, "dd"),
        (-2, "123", "dd"),
        (-3, "word", None),
        (None, "word", "dd"),
        rows[0],
    ]
    model = train_language_model(
        create_df(spark, "doc_id bigint, text string, lang string", rows)
    )
    assert model.languages == tuple(SYLLABLES)

    expected = {
        generate_text(99 + n, n, SYLLABLES[lang]): lang
        for lang in SYLLABLES
        for n in (8, 30_000)
    }
    mixed_text = f"{generate_text(1, 3_000, SYLLABLES['aa'])} {generate_text(2, 30_000, SYLLABLES['bb'])}"
    expected |= {mixed_text: "bb"} | dict.fromkeys([None, "", "12 !?"], "und")
    unknown_lang_text = "日本語"
    texts = [*expected, unknown_lang_text, *EDGE_CASE_TEXTS]
    result_df = identify_languages(
        documents(spark, {}, *((None, text) for text in texts)), model
    )
    by_text = {row.text: row for row in result_df.collect()}
    assert {text: by_text[text].lang_pred for text in expected} == expected
    assert all(
        by_text[text].ambiguous == (lang == "und") for text, lang in expected.items()
    )
    assert (
        by_text[unknown_lang_text].ambiguous
        and by_text[unknown_lang_text].lang_pred in SYLLABLES
    )
    assert all(0 <= row.score <= 1 for row in by_text.values())
    assert result_df.count() == len(texts) and "Exchange" not in physical_plan(
        result_df
    )


@pytest.mark.parametrize(
    ("known", "expected"), [([], "und"), ([(1, "word", "aa")], "aa")]
)
def test_handles_fewer_than_two_languages(spark, known, expected):
    model = train_language_model(
        create_df(spark, "doc_id bigint, text string, lang string", known)
    )
    result_df = identify_languages(documents(spark, {1: "any", 2: None}), model)
    assert to_sorted_tuples(result_df.select("doc_id", "lang_pred")) == [
        (1, expected),
        (2, "und"),
    ]


@pytest.mark.parametrize("n_languages", [4, 6, 7, 40])
def test_corrects_single_bit_errors(n_languages):
    codebook = codewords(n_languages)
    model = LanguageModel(
        (), codebook, np.ones(codebook.shape), np.empty(0), np.empty(0)
    )
    for error_mask in np.eye(codebook.shape[1]):
        assert list(
            model.losses(codebook * (1 - 2 * error_mask)).argmin(axis=1)
        ) == list(range(n_languages))


def test_sampling_respects_per_label_limit_and_keeps_rare_labels(huge):
    labels = [(doc_id, "common" if doc_id else "rare") for doc_id in range(300)]
    docs_df = documents(huge, dict.fromkeys(range(300), "text"), (0, "text"))
    sample_df = sample_per_label(
        docs_df, create_df(huge, "doc_id bigint, label string", labels), 20, 40
    )
    assert to_sorted_tuples(sample_df.groupBy("label").count()) == [
        ("common", 20),
        ("rare", 1),
    ]


@pytest.mark.parametrize(("most_docs", "each"), [(100, 3), (10, 1)])
def test_sampling_splits_total_limit_evenly_across_labels(spark, most_docs, each):
    labels_df = create_df(
        spark, "doc_id bigint, label int", [(n, n % 30) for n in range(3_000)]
    )
    docs_df = documents(spark, dict.fromkeys(range(3_000), "text"))
    sample_df = sample_per_label(docs_df, labels_df, 20, most_docs)
    assert dict(to_sorted_tuples(sample_df.groupBy("label").count())) == dict.fromkeys(
        range(30), each
    )


def test_learns_hundreds_of_languages(spark):
    # Each synthetic language uses its own set of four ideographs.
    scripts = {
        f"l{n}": " ".join(chr(0x4E00 + 4 * n + k) for k in range(4)) for n in range(300)
    }
    rows = [
        (n, generate_text(n, 40, scripts[lang]), lang)
        for n, lang in enumerate(3 * list(scripts))
    ]
    docs_df = create_df(spark, "doc_id bigint, text string, lang string", rows)
    model = train_language_model(docs_df.filter("doc_id < 600"))
    result_df = identify_languages(docs_df.filter("doc_id >= 600"), model)
    assert dict(to_sorted_tuples(result_df.select("lang", "lang_pred"))) == {
        lang: lang for lang in scripts
    }


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = [1, 6, 2, 8]
    sequences = [3 * rng.standard_normal(n) for n in lengths]
    transitions = rng.random((2, 2))
    expected = []
    for emissions in sequences:
        tags = np.array(list(itertools.product((0, 1), repeat=len(emissions))))
        padded_tags = np.pad(tags, ((0, 0), (1, 1)))
        scores = tags @ emissions + transitions[
            padded_tags[:, :-1], padded_tags[:, 1:]
        ].sum(axis=1)
        expected.extend(np.exp(scores) @ tags / np.exp(scores).sum())
    is_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    marginals = crf.compute_pairwise_marginals(
        np.concatenate(sequences), is_start, transitions
    )
    assert np.allclose(marginals[:, 1].sum(axis=0), expected)


def test_learns_toxic_spans_from_document_labels(spark):
    rng = random.Random(0)
    texts = {
        n: f"{generate_text(n, 30)} {rng.choice(TOXIC_WORDS) if n % 5 == 0 else ''} {generate_text(-n - 1_000, 30)}"
        for n in range(500)
    }
    labels = [(n, int(n % 5 == 0)) for n in texts] + [
        (None, 1),
        (1, None),
        (999, 1),
        (0, 1),
    ]
    labels = create_df(spark, "doc_id bigint, toxic int", labels)
    model = train_span_tagger(
        infer_toxic_spans(documents(spark, texts, (999, None)), labels)
    )

    long_text = generate_text(777, 40_000)
    expected = {
        "É — «ZÚRGLE!» kalo, grobnak snarfle.": ["ZÚRGLE", "grobnak snarfle"],
        f"{long_text} grobnak": ["grobnak"],
        **{text: [] for text in [long_text, *EDGE_CASE_TEXTS]},
    }
    result_df = score_toxicity(
        documents(spark, {}, *((None, text) for text in expected)), model
    )
    rows = result_df.collect()
    assert {
        r.text: [r.text[span.start : span.stop] for span in r.spans] for r in rows
    } == expected
    assert all(0 <= row.score <= 1 and row.toxic == bool(row.spans) for row in rows)
    assert "Exchange" not in physical_plan(result_df)


def test_does_not_tag_benign_word_sharing_prefix_with_toxic_word(spark):
    texts = {n: f"{generate_text(n, 30)} grobnak" for n in range(60)}
    texts |= {n: generate_text(n, 30) for n in range(60, 400)}
    texts |= {n: f"{texts[n]} grobnery" for n in (0, 100, 101)}
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", [(n, int(n < 60)) for n in texts]
    )
    tagged_rows = infer_toxic_spans(documents(spark, texts), labels_df).collect()
    (mixed_row,) = (row for row in tagged_rows if row.text == texts[0])
    assert [mixed_row.text[span.start : span.stop] for span in mixed_row.spans] == [
        "grobnak"
    ]


def test_learns_phrase_from_labeled_spans_without_tagging_benign_word_alone(spark):
    rows = [
        (f"grobnak head {generate_text(n, 9)}", [{"start": 0, "stop": 12}])
        for n in range(60)
    ]
    rows += [
        (f"{generate_text(n, 3)} head {generate_text(n + 500, 9)}", None)
        for n in range(300)
    ]
    train_df = create_df(
        spark, "text string, spans array<struct<start: int, stop: int>>", rows
    )
    docs_df = documents(spark, {1: "grobnak head", 2: "some head"})
    result_df = score_toxicity(docs_df, train_span_tagger(train_df))
    assert to_sorted_tuples(
        result_df.select("doc_id", "spans.start", "spans.stop")
    ) == [
        (1, [0], [12]),
        (2, [], []),
    ]


def test_predicts_non_toxic_when_trained_without_labels(spark):
    docs_df = documents(spark, {1: "grobnak"})
    model = train_span_tagger(
        infer_toxic_spans(docs_df, create_df(spark, "doc_id bigint, toxic int", []))
    )
    assert not score_toxicity(docs_df, model).first().toxic
