"""Toxic span tagging and document scoring with a conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, `infer_toxic_spans`
derives token labels from the words that best explain why a document was labelled toxic.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import (
    is_run_start,
    build_list_array,
    map_text_batches,
    get_parent_indices,
    concat_ranges,
    records,
)
from starforge.llm.corpus import sample_per_label, step, valid_text, with_struct_fields
from starforge.llm.crf import (
    LinearChainCRF,
    fit_crf,
    compute_pairwise_marginals,
    lookup_sorted,
)
from starforge.llm.jaccard_join import shingles
from starforge.llm.words import (
    byte_to_char_offsets,
    normalize_texts,
    hash_ranges,
    split_words,
)
from starforge.operators.dedupe import first_per_key

# Token features, from general to specific: byte suffixes, byte prefixes and the whole word.
_SUFFIXES, _PREFIXES = (4,), (4, 5, 6, 7)
_N_FEATURES = 1 + len(_PREFIXES) + len(_SUFFIXES)
_SEQUENCE_TOKENS = 16

# Minimum odds ratio and log-likelihood ratio for a feature to count as a toxicity cue.
_CUE_ODDS, _CUE_EVIDENCE = 20, 5.5
# A non-cue feature seen in this many non-toxic documents overrides a word's more general cues.
_MIN_NON_TOXIC_DOCS = 2
# A word in a toxic document is tagged if its evidence exceeds this fraction of the document's max.
_EXPLAINING_SHARE = 0.4
# Pseudo-count of true positives that smooths the precision of texts with a single toxic token.
_SINGLE_TOKEN_PRIOR = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF and the probability that a text with exactly one toxic token is toxic."""

    chain: LinearChainCRF
    lone_trust: float


def infer_toxic_spans(
    docs: DataFrame, labels: DataFrame, docs_per_label: int = 5_000
) -> DataFrame:
    """Return ``text`` and inferred toxic ``spans`` for up to ``docs_per_label`` texts per label.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows missing either are ignored. The sample is
    deduplicated by MinHash, since near-duplicates would make all their rare words look like cues.
    """
    labels = labels.select("doc_id", (F.col("toxic") != 0).alias("label"))
    sample = sample_per_label(
        docs, labels, docs_per_label, most_docs=2 * docs_per_label
    )
    minhashed = sample.withColumn("family", F.array_min(shingles(5)))
    sample = step(first_per_key(minhashed, ["family", "label"], ["doc_id"]))
    scored = _score_features(sample).toArrow()
    features = scored["feature"].to_numpy().view(np.uint64)
    evidence = scored["evidence"].to_numpy()
    select_spans = functools.partial(
        _select_toxic_spans, np.sort(features), evidence[np.argsort(features)]
    )
    schema = "spans array<struct<start: int, stop: int>>"
    spans = map_text_batches(select_spans, schema, F.col("text"), F.col("label"))[
        "spans"
    ]
    return step(sample.select("text", spans.alias("spans")))


def train_span_tagger(
    tagged_docs: DataFrame, sequences_per_class: int = 10_000
) -> ToxicityModel:
    """Fit the CRF on ``text`` and toxic ``spans``, given as ``[start, stop)`` character ranges.

    Texts are split into sequences of 16 tokens. At most ``sequences_per_class`` with a toxic token
    and as many without are collected for training. With no toxic tokens, the model tags nothing.
    """
    schema = "sequences array<struct<features: array<bigint>, tags: array<int>>>"
    sequences_col = map_text_batches(
        _build_tagged_sequences, schema, valid_text(), F.col("spans")
    )["sequences"]
    sequences = tagged_docs.select(F.inline(sequences_col)).withColumns(
        {
            "kind": F.array_max("tags"),
            "draw": F.pmod(F.xxhash64("features"), F.lit(1 << 40)),
        }
    )
    class_counts = dict(sequences.groupBy("kind").count().collect())
    class_size = F.when(F.col("kind") == 1, class_counts.get(1, 0)).otherwise(
        class_counts.get(0, 0)
    )
    downsampled = step(
        sequences.filter(
            F.col("draw") / (1 << 40) * class_size < 2 * sequences_per_class
        )
    )
    non_toxic_df, toxic_df = (
        downsampled.filter(F.col("kind") == label)
        .orderBy("draw", "tags")
        .limit(sequences_per_class)
        for label in (0, 1)
    )
    sample = non_toxic_df.union(toxic_df).toArrow()
    features = sample["features"].combine_chunks()
    tags = sample["tags"].combine_chunks()
    crf = fit_crf(
        features.flatten().to_numpy().view(np.uint64).reshape(-1, _N_FEATURES),
        tags.flatten().to_numpy(),
        is_run_start(get_parent_indices(tags)),
    )
    return ToxicityModel(crf, _estimate_single_token_precision(tagged_docs, crf))


def predict_toxicity(model: ToxicityModel, threshold: float = 0.5) -> Column:
    """Return a struct of ``score``, ``toxic`` and ``spans`` for the whole ``text``.

    The score is the second highest token marginal plus its gap to the highest, with the gap
    weighted by ``model.lone_trust``. This keeps it from growing with the length of a non-toxic
    text. It is 0 for a null text or one without words. Spans are the runs of tokens that reach
    ``threshold``, given as ``[start, stop)`` character ranges, each with its own ``score``.
    """

    def predict_batch(texts: pa.Array) -> tuple:
        tokens = _Tokens(texts)
        marginals = tokens.marginals(model.chain)
        highest, second_highest = tokens.two_greatest_per_text(marginals)
        scores = np.minimum(
            second_highest + model.lone_trust * (highest - second_highest), 1
        )
        toxic_indices = np.flatnonzero(marginals >= threshold)
        is_span_start = is_run_start(
            tokens.owners[toxic_indices], toxic_indices - np.arange(len(toxic_indices))
        )
        span_scores = np.maximum.reduceat(
            marginals[toxic_indices], np.flatnonzero(is_span_start)
        )
        spans = tokens.spans(
            toxic_indices[is_span_start],
            toxic_indices[np.roll(is_span_start, -1)],
            score=span_scores,
        )
        return scores, scores >= threshold, spans

    spans_type = "array<struct<start: int, stop: int, score: double>>"
    return map_text_batches(
        predict_batch, f"score double, toxic boolean, spans {spans_type}", valid_text()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the fields of `predict_toxicity` to every row, without a shuffle."""
    return with_struct_fields(docs, predict_toxicity(model, threshold))


class _Tokens:
    """The lowercased alphanumeric tokens of a batch of texts.

    ``owners`` holds each token's text index and ``words`` its row index in ``features``, which has
    one row per distinct word.
    """

    def __init__(self, texts: pa.Array):
        self.units = units = split_words(normalize_texts(texts))
        self.owners = np.repeat(np.arange(len(texts)), units.counts)
        encoded = pa.array(units.hashes()).dictionary_encode()
        self.words = encoded.indices.to_numpy()
        word_to_token = np.empty(len(encoded.dictionary), np.int64)
        word_to_token[self.words] = np.arange(len(self.words))
        starts = units.starts[word_to_token]
        ends = units.ends[word_to_token]
        affix_ranges = [(np.maximum(starts, ends - size), ends) for size in _SUFFIXES]
        affix_ranges += [
            (starts, np.minimum(ends, starts + size)) for size in _PREFIXES
        ]
        affix_hashes = (
            hash_ranges(units.data, start, stop - start) for start, stop in affix_ranges
        )
        self.features = np.column_stack((*affix_hashes, encoded.dictionary.to_numpy()))
        self.features += np.arange(_N_FEATURES, dtype=np.uint64)

    def marginals(self, crf: LinearChainCRF) -> np.ndarray:
        """Return the marginal probability that each token is toxic."""
        emissions = crf.emissions(self.features)[self.words]
        return compute_pairwise_marginals(
            emissions, is_run_start(self.owners), crf.moves
        )[:, 1].sum(axis=0)

    def two_greatest_per_text(
        self, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the two largest token ``values`` in each text, defaulting to 0."""
        max_values = self.greatest_per_text(values)
        remaining = values.copy()
        max_indices = np.flatnonzero(values == max_values[self.owners])
        remaining[max_indices[is_run_start(self.owners[max_indices])]] = 0
        return max_values, self.greatest_per_text(remaining)

    def greatest_per_text(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of each text's token ``values``, or 0 if it has no tokens."""
        max_values = np.zeros(len(self.units.counts))
        has_tokens = self.units.counts > 0
        max_values[has_tokens] = np.maximum.reduceat(
            values, self.units.offsets[:-1][has_tokens]
        )
        return max_values

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Convert byte offsets to character offsets in the concatenated texts."""
        return byte_to_char_offsets(self.units.data, places)

    def spans(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        """Return each text's character ranges from ``first_tokens`` through ``last_tokens``."""
        text_indices = self.owners[first_tokens]
        text_starts = self.characters(self.units.bounds[text_indices])
        start = self.characters(self.units.starts[first_tokens]) - text_starts
        stop = self.characters(self.units.ends[last_tokens]) - text_starts
        return records(
            text_indices, len(self.units.counts), start=start, stop=stop, **fields
        )


def _estimate_single_token_precision(
    tagged_docs: DataFrame, crf: LinearChainCRF
) -> float:
    """Estimate the fraction of texts with exactly one likely toxic token that have a toxic span."""

    def compute_margins(texts: pa.Array) -> tuple:
        tokens = _Tokens(texts)
        return (np.subtract(*tokens.two_greatest_per_text(tokens.marginals(crf))),)

    weighted_docs = with_struct_fields(
        tagged_docs, map_text_batches(compute_margins, "lone double", valid_text())
    )
    toxic_weight = F.sum(F.when(F.array_size("spans") > 0, F.col("lone")))
    toxic_weight, total_weight = weighted_docs.agg(toxic_weight, F.sum("lone")).first()
    return ((toxic_weight or 0) + _SINGLE_TOKEN_PRIOR) / (
        (total_weight or 0) + _SINGLE_TOKEN_PRIOR
    )


def _score_features(sample: DataFrame) -> DataFrame:
    """Return each cue (a ``feature`` found almost only in toxic documents) with its ``evidence``.

    Features that override a word's cues have an evidence of -1. They matter only in toxic documents
    and for words that have a cue, so most of the vocabulary is not returned.
    """
    label_counts = dict(sample.groupBy("label").count().collect())
    prior = (label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2)
    partial_counts = sample.mapInArrow(
        _count_features, "feature bigint, toxic bigint, total bigint"
    )
    n_toxic, n_total = F.sum("toxic"), F.sum("total")

    def compute_llr_term(count: Column, expected_rate: float) -> Column:
        return F.coalesce(count * F.log(count / n_total / expected_rate), F.lit(0.0))

    scored = partial_counts.groupBy("feature").agg(
        n_total.alias("total"),
        (n_total - n_toxic).alias("clean"),
        (n_toxic * (1 - prior) >= _CUE_ODDS * (n_total - n_toxic) * prior).alias(
            "is_confined"
        ),
        (
            compute_llr_term(n_toxic, prior)
            + compute_llr_term(n_total - n_toxic, 1 - prior)
        ).alias("evidence"),
    )
    is_cue = F.col("is_confined") & (F.col("evidence") >= _CUE_EVIDENCE)
    selected_features = scored.filter(is_cue | (F.col("clean") >= _MIN_NON_TOXIC_DOCS))
    evidence = F.when(is_cue, F.col("evidence")).otherwise(-1.0)
    selected_features = step(
        selected_features.select("feature", evidence.alias("evidence"))
    )
    cues = (
        selected_features.filter(F.col("evidence") > 0)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )
    return selected_features.join(
        _extract_cue_word_features(sample.filter("label"), cues), "feature"
    )


def _extract_cue_word_features(docs: DataFrame, cues: np.ndarray) -> DataFrame:
    """Return each distinct ``feature`` of the words that have one of ``cues``.

    The features for each batch slice are emitted on its first row.
    """

    def extract_features(texts: pa.Array) -> tuple:
        features = _Tokens(texts).features
        matched = np.unique(features[np.isin(features, cues).any(axis=1)]).view(
            np.int64
        )
        return (records(np.zeros(len(matched)), len(texts), feature=matched),)

    features_col = map_text_batches(
        extract_features, "found array<struct<feature: bigint>>", F.col("text")
    )["found"]
    return docs.select(F.inline(features_col)).distinct()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and total document frequency per chunk of up to 500 documents."""
    for batch in batches:
        for offset in range(0, len(batch), 500):
            chunk = batch.slice(offset, 500)
            tokens = _Tokens(chunk["text"])
            features, feature_ids = np.unique(tokens.features, return_inverse=True)
            packed_keys = np.sort(
                feature_ids[tokens.words] * len(chunk) + tokens.owners[:, None],
                axis=None,
            )
            feature_ids, text_indices = np.divmod(
                packed_keys[is_run_start(packed_keys)], len(chunk)
            )
            is_toxic = chunk["label"].to_numpy(zero_copy_only=False)[text_indices]
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "toxic": np.bincount(
                        feature_ids[is_toxic], minlength=len(features)
                    ),
                    "total": np.bincount(feature_ids, minlength=len(features)),
                }
            )


def _select_toxic_spans(
    features: np.ndarray, evidence: np.ndarray, texts: pa.Array, toxic: pa.Array
) -> tuple:
    tokens = _Tokens(texts)
    scores = np.zeros(len(tokens.features))
    for feature_scores in lookup_sorted(tokens.features, features, evidence).T:
        scores = np.where(feature_scores < 0, 0, np.maximum(scores, feature_scores))
    scores = scores[tokens.words] * toxic.to_numpy(zero_copy_only=False)[tokens.owners]
    thresholds = _EXPLAINING_SHARE * tokens.greatest_per_text(scores)
    toxic_indices = np.flatnonzero(scores > thresholds[tokens.owners])
    return (tokens.spans(toxic_indices, toxic_indices),)


def _build_tagged_sequences(texts: pa.Array, spans: pa.ListArray) -> tuple:
    """Split texts into short sequences, with tag 1 for each token that overlaps a span."""
    tokens = _Tokens(texts)
    flat_spans = spans.flatten()
    text_starts = tokens.characters(tokens.units.bounds)[get_parent_indices(spans)]
    starts, stops = (
        np.sort(text_starts + flat_spans.field(name).to_numpy())
        for name in ("start", "stop")
    )
    n_started = np.searchsorted(starts, tokens.characters(tokens.units.ends))
    n_ended = np.searchsorted(stops, tokens.characters(tokens.units.starts), "right")
    sequence_starts = np.flatnonzero(
        concat_ranges(0, tokens.units.counts) % _SEQUENCE_TOKENS == 0
    )
    offsets = np.append(sequence_starts, len(tokens.words))
    features = build_list_array(
        offsets * _N_FEATURES, tokens.features[tokens.words].ravel().view(np.int64)
    )
    tags = build_list_array(offsets, (n_started > n_ended).astype(np.int32))
    return (
        records(
            tokens.owners[sequence_starts], len(texts), features=features, tags=tags
        ),
    )
