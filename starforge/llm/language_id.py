"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit is predicted by a binary classifier over byte n-grams.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) finds the nearest codeword, weighting each
bit by its classifier's accuracy on that language.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import map_text_batches
from starforge.llm.corpus import sample_per_label, valid_text, with_struct_fields
from starforge.llm.words import normalize_texts, read_uint64_windows

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 4)
_FEATURE_BITS = 17
_HASH_FACTOR = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 1 << 15
# Weight of the all-language profile mixed into each language's, to avoid zero probabilities.
_SMOOTHING = 0.01
# Shrinkage for short texts: a text with this many n-grams gets half the margins of a long one.
_HALF_TRUST = 20
_MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """Per-language +1/-1 codewords and bit weights, with one linear classifier per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    bit_weights: np.ndarray
    gram_weights: np.ndarray
    biases: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds that each bit is 1, for each text."""
        margins = np.zeros((len(texts), len(self.biases)))
        for row, text in zip(margins, normalize_texts(texts).to_pylist()):
            smoothed_count = _HALF_TRUST
            for ngrams in _iter_ngram_blocks(text):
                row += np.ones(len(ngrams), np.float32) @ self.gram_weights.take(
                    ngrams, axis=0
                )
                smoothed_count += len(ngrams)
            row /= smoothed_count
        return margins + self.biases

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text against each language's codeword."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        positive_weights = self.bit_weights * (self.codewords > 0)
        return (
            positive_loss @ positive_weights.T
            + negative_loss @ (self.bit_weights - positive_weights).T
        )


def train_language_model(
    docs: DataFrame, docs_per_language: int = 2_000, max_docs: int = 200_000
) -> LanguageModel:
    """Train on the full ``text`` of at most ``docs_per_language`` documents per ``lang``.

    Every language is included; if there are many, they share a sample of ``max_docs``. Rows with no
    id, no language or no letters are ignored. Each classifier weights an n-gram by its log odds
    between the bit's positive and negative languages, and is then calibrated.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = sample_per_label(docs, labels, docs_per_language, max_docs)
    sample = sample.filter(F.col("text").rlike(r"\p{L}"))
    partial_counts = sample.mapInArrow(
        _count_ngrams, "label string, gram int, count bigint"
    )
    counts = (
        partial_counts.groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(counts["label"]).sort()

    def encode_labels(table: pa.Table) -> np.ndarray:
        return pc.index_in(table["label"], languages).to_numpy()

    sparse_counts = (
        encode_labels(counts),
        counts["gram"].to_numpy(),
        counts["count"].to_numpy(),
    )
    model = _fit_uncalibrated_model(tuple(languages.to_pylist()), *sparse_counts)
    if len(languages) < 2:
        return model
    margins = map_text_batches(
        lambda texts: (list(model.margins(texts)),),
        "margins array<double>",
        F.col("text"),
    )
    scored = with_struct_fields(sample, margins).drop("text").toArrow()
    scored = scored.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    return _calibrate_model(
        model, np.stack(scored["margins"].to_numpy()), encode_labels(scored)
    )


def predict_language(model: LanguageModel, min_gap: float = 0.2) -> Column:
    """Return a struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for the full ``text``.

    A text is ambiguous unless the lowest loss is below the second lowest by more than the fraction
    ``min_gap``. Ties go to the language that sorts first. If the text is null or has no letters, or
    the model has no languages, the result is `UNDETERMINED` and ambiguous, with a score of 0.
    """

    def decode(texts: pa.Array) -> tuple:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        can_predict = has_letter & bool(model.languages)
        # Pad with two infinite losses in case the model has fewer than two languages.
        losses = np.hstack(
            (model.losses(model.margins(texts)), np.full((len(texts), 2), np.inf))
        )
        best_loss, second_loss = np.sort(losses, axis=1)[:, :2].T
        labels = np.array([*model.languages, UNDETERMINED], object)
        return (
            labels[np.where(can_predict, losses.argmin(axis=1), -1)],
            np.where(can_predict, np.exp(-best_loss), 0.0),
            ~can_predict | (best_loss >= (1 - min_gap) * second_loss),
        )

    return map_text_batches(
        decode, "lang_pred string, score double, ambiguous boolean", valid_text()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.2
) -> DataFrame:
    """Add the fields of `predict_language` to every row, without a shuffle."""
    return with_struct_fields(docs, predict_language(model, min_gap))


def codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one well-separated +1/-1 row per language.

    Uses an exhaustive code for a small number of languages, and otherwise the random code with the
    largest minimum Hamming distance.
    """
    if n_languages < 2:
        return np.ones((n_languages, 0))
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = list(itertools.product((1, -1), repeat=n_languages - 1))[1:]
        return np.array([(1, *split) for split in splits]).T
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize((1.0, -1.0), (n_languages, 1)), n_bits)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(codes, key=lambda code: np.triu(code @ code.T, 1).max())


def _iter_ngram_blocks(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hashed n-gram feature indices of a normalized text in blocks of bounded size."""
    data = np.frombuffer(b" " + text.translate(None, b"0123456789") + b" ", np.uint8)
    is_letter = data != 32
    data = data[np.concatenate(([True], is_letter[1:] | is_letter[:-1]))]
    windows = read_uint64_windows(data)
    for order in _NGRAM_ORDERS:
        valid_windows = windows[: max(len(data) - order + 1, 0)]
        for start in range(0, len(valid_windows), _BLOCK_BYTES):
            ngrams = valid_windows[start : start + _BLOCK_BYTES] & (
                (1 << 8 * order) - 1
            )
            yield ((ngrams * _HASH_FACTOR) >> (64 - _FEATURE_BITS)).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for label, text in zip(
            batch["label"].to_pylist(), normalize_texts(batch["text"]).to_pylist()
        ):
            if label not in totals:
                totals[label] = np.zeros(1 << _FEATURE_BITS, np.int64)
            for ngrams in _iter_ngram_blocks(text):
                np.add.at(totals[label], ngrams, 1)
    for label, counts in totals.items():
        seen = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {"label": [label] * len(seen), "gram": seen, "count": counts[seen]}
        )


def _fit_uncalibrated_model(
    languages: tuple[str, ...],
    labels: np.ndarray,
    ngrams: np.ndarray,
    counts: np.ndarray,
) -> LanguageModel:
    """Fit the per-bit classifiers from parallel arrays of ``labels``, ``ngrams`` and ``counts``."""
    code = codewords(len(languages))
    frequencies = counts / np.bincount(labels, counts)[labels]

    def mean_profile(mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            ngrams, frequencies * mask[labels], 1 << _FEATURE_BITS
        ) / max(mask.sum(), 1)

    floor = _SMOOTHING * mean_profile(np.ones(len(languages))) + 1 / (counts.sum() + 1)
    gram_weights = np.empty((1 << _FEATURE_BITS, code.shape[1]), np.float32)
    for weights, bit in zip(gram_weights.T, code.T):
        weights[:] = np.log(mean_profile(bit > 0) + floor) - np.log(
            mean_profile(bit < 0) + floor
        )
    biases = np.zeros(code.shape[1])
    return LanguageModel(languages, code, np.ones(code.shape), gram_weights, biases)


def _calibrate_model(
    model: LanguageModel, margins: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Calibrate the margins to log odds and weight each bit by its per-language accuracy."""
    bits = model.codewords[labels]
    class_counts = np.bincount(labels)
    sample_weights = class_counts.mean() / class_counts[labels]
    coefs = [
        _fit_logistic(margin, bit > 0, sample_weights)
        for margin, bit in zip(margins.T, bits.T)
    ]
    scales, biases = np.transpose(coefs)
    n_correct = np.ones(model.codewords.shape)
    np.add.at(n_correct, labels, (margins * scales + biases) * bits > 0)
    return replace(
        model,
        bit_weights=n_correct / n_correct.sum(axis=1, keepdims=True),
        gram_weights=model.gram_weights * scales.astype(np.float32),
        biases=biases,
    )


def _fit_logistic(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with Newton's method and return its slope and intercept.

    The intercept is regularized toward 0 so that a text with no evidence favors neither class.
    """
    features = np.column_stack((values, np.ones(len(values))))
    coefs = np.zeros(2)
    penalty = np.array([1.0, 0.1 * len(values)])
    for _ in range(25):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (weights * (probs - targets)) + penalty * coefs
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.diag(
            penalty
        )
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs
