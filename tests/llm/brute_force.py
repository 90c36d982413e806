"""Brute-force reference implementations of the corpus operators."""

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def flag_repeated_units(
    sequences: Mapping[int, Sequence], window_size: int
) -> dict[int, list[bool]]:
    """Flag each unit covered by a window that already occurred earlier in the corpus."""
    seen, flags_by_doc = set(), {}
    for doc_id, units in sorted(sequences.items()):
        flags_by_doc[doc_id] = flags = [False] * len(units)
        for start in range(len(units) - window_size + 1):
            if (window := units[start : start + window_size]) in seen:
                flags[start : start + window_size] = [True] * window_size
            seen.add(window)
    return flags_by_doc


def find_flagged_spans(flags: Sequence[bool]) -> list[tuple[int, int]]:
    bounds = [
        i
        for i, pair in enumerate(itertools.pairwise([0, *flags, 0]))
        if pair[0] != pair[1]
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        words[start : start + size] for start in range(max(len(words) - size, 0) + 1)
    } - {()}


def compute_jaccard_groups(
    texts: Texts, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    numerator, denominator = threshold.as_integer_ratio()
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(shingles.items(), 2)
        if a and min(len(a), len(b)) * denominator >= max(len(a), len(b)) * numerator
        if len(a & b) * denominator >= len(a | b) * numerator
    ]
    groups = components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), groups[doc_id]) for doc_id in shingles
    )


def compute_vector_groups(rows: Sequence[tuple], threshold: float) -> list[tuple]:
    normalized_rows = [
        (vec_id, [x / math.hypot(*vector) for x in vector], label)
        for vec_id, vector, label in rows
        if label is not None and vector and None not in vector
        if any(vector) and all(map(math.isfinite, vector))
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a, label_a), (id_b, b, label_b) in itertools.combinations(
            normalized_rows, 2
        )
        if label_a == label_b and len(a) == len(b) and math.sumprod(a, b) >= threshold
    ]
    degrees = Counter(itertools.chain(*edges))
    groups = components((row[0] for row in rows), edges)
    return sorted(
        (node, degrees[node], group, node == group) for node, group in groups.items()
    )


def compute_text_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )
