"""Test quality metrics against a brute-force reference and line removal on handwritten cases."""

from starforge.llm.quality_rules import (
    BoilerplateThresholds,
    add_quality_metrics,
    remove_frequent_lines,
)
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    with_repeats,
)
from tests.support import create_df

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_quality_metrics_match_brute_force_for_every_row(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_texts = [
        " ".join(unique_words[:size] + unique_words[:13]) for size in (39, 38)
    ]
    texts = [
        *with_repeats().values(),
        *boundary_texts,
        generate_text(1, 49),
        " ".join(unique_words),
        "#*$%&|<>! x\nx",
    ]
    docs_df = documents(spark, {}, *((None, text) for text in texts))
    actual = add_quality_metrics(docs_df).select("text", *METRIC_COLUMNS).collect()
    assert [tuple(row) for row in actual] == [
        (text, *compute_text_metrics(text)) for text in texts
    ]


def test_removes_frequent_lines_and_flags_depleted_documents(huge):
    cases = [
        # Three texts from one host share variants of the same line. Another host has it once.
        ("a", "Page 1 of 9\none two three four", "one two three four", False),
        ("a", "five six seven\n\n  page  22\tof 9 \r", "five six seven\n", True),
        ("a", "PAGE 3 OF 9\nPAGE 4 OF 9", "", True),
        ("b", "Page 1 of 9", "Page 1 of 9", False),
        # A line in two distinct texts is within the threshold, regardless of duplicates.
        *[("a", "twice\nx", "twice\nx", False)] * 3,
        ("a", "twice\ntwice", "twice\ntwice", False),
        # A line that appears once on each of five hosts exceeds the corpus threshold.
        *((host, f"ad\n{host} stays", f"{host} stays", False) for host in "cdefg"),
        *((None, f"menu\n{word}", word, True) for word in "xyz"),
        *(("a", text, text or "", False) for text in (None, "", " \n ")),
    ]
    rows = [(doc_id, host, text) for doc_id, (host, text, _, _) in enumerate(cases)]
    docs_df = create_df(
        huge, "doc_id bigint, source string, text string", [*rows, rows[0], (None,) * 3]
    )
    docs_df = docs_df.selectExpr(
        "*", *(f"0 AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "host", "line"])
    )
    limits = BoilerplateThresholds(
        host_documents=2, corpus_documents=4, min_words_left=2, min_share_left=0.5
    )
    actual = remove_frequent_lines(docs_df, limits=limits).orderBy("doc_id").collect()
    assert [(row.kept_text, row.depleted) for row in actual] == [
        case[2:] for case in cases
    ]
    assert [(row.n_lines_removed, row.n_words_removed) for row in actual[1:4]] == [
        (1, 4),
        (2, 8),
        (0, 0),
    ]
