"""Tests for JSON outlines and the key profiling that groups by them. All documents are synthetic."""

import json
import random
from collections import Counter

from starforge.functions import outlines
from starforge.operators.profiling import profile_json_keys
from tests.support import (
    evaluate_column_function,
    create_df,
    physical_plan,
    to_sorted_tuples,
)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
EDGE_CASE_DOCUMENTS = [
    '{"2020": {"v": 1}, "2021": {"v": -2.5e3, "w": "x"}, "a": [1, "b", false], "n": null}',
    '{"2020": {"v": 1}, "2020": {"w": 1}, "a": 1, "a": "last"}',
    r'{"2020": 1, "\u0032020": "same key", "20\u00320": true}',
    '{"a": {"1": 1, "2": {"3": 4}}, "b": [{"5": 6}], "c": [[1]], "": {}}',
    '{"false": false, "false,": 1, "a[0]": 2, "b: 7": 3, "}": {"7": 1}, "é": 1e999}',
    r'{"a": "x\": 5, \"1\": \\", "b\"": "\ud83d", "c": "Infinity", "d": ["12:30", ":"]}',
    ' {\n"1" : false ,"2":[ ]\t}\n',
]


def get_leaf_types(text: str | None) -> list[tuple[str, str]]:
    document = text
    try:
        while isinstance(document, str):
            document = json.loads(document, parse_constant=int)
    except ValueError:
        return []
    leaves = []
    for key, value in document.items() if isinstance(document, dict) else ():
        outer_key = "*" if "0" <= key[:1] <= "9" else key
        if isinstance(value, dict):
            leaves += [
                (f"{outer_key}.{inner_key}", inner_value)
                for inner_key, inner_value in value.items()
            ]
        else:
            leaves.append((outer_key, value))
    return [(path, JSON_TYPES.get(type(leaf), "number")) for path, leaf in leaves]


def test_documents_differing_in_values_and_date_keys_share_an_outline(spark):
    first_doc = {
        "2020-01-02": {"price": 5, "by": 'A "B"'},
        "2021": None,
        "pool": True,
        "names": ["C"],
    }
    second_doc = {
        "1999-12-31": {"price": -1e-9, "by": "é"},
        "7": None,
        "pool": False,
        "names": [1, 2],
    }
    texts = [
        json.dumps(first_doc),
        json.dumps(second_doc),
        json.dumps(json.dumps(second_doc)),
    ]
    assert set(evaluate_column_function(spark, outlines.outline, texts)) == {
        '{"0": {"price": 0, "by": "0"}, "0": null, "pool": true, "names": []}'
    }


def test_only_documents_without_an_outline_are_parsed_before_aggregation(spark):
    df = spark.range(9).selectExpr("string(id) AS doc")
    pre_shuffle_plan = physical_plan(profile_json_keys(df, ["doc"])).rpartition(
        "Exchange "
    )[2]
    assert "CASE WHEN isnull(outline" in pre_shuffle_plan


def test_key_profile_matches_full_parse_for_edge_case_duplicate_and_malformed_documents(
    spark,
):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "NaN",
        "null",
        "{}",
        "[{}]",
        '{"a": 01}',
        '{"a": 1e5e5}',
        *EDGE_CASE_DOCUMENTS,
        *EDGE_CASE_DOCUMENTS,
    ]
    texts += [
        r'"\u007b\"a\": 1}"',
        '{"a": [1,]}',
        '{"a": [\f1]}',
        '{"1\t": 1}',
        '{"a": 1} {}',
    ]
    texts += ['{"1"\f: 1}', '{"a": "\t"}', r'{"a": "\x"}']
    # Fuzz the documents by replacing or deleting one character in each sample.
    for text in rng.choices(
        [*EDGE_CASE_DOCUMENTS[:2], *EDGE_CASE_DOCUMENTS[3:]], k=600
    ):
        position = rng.randrange(len(text))
        texts.append(
            text[:position]
            + rng.choice(["", *'"\\{}[]:, 01-.e\t'])
            + text[position + 1 :]
        )
    texts += map(json.dumps, texts[:100])

    leaves_per_doc = [get_leaf_types(text) for text in texts]
    value_counts = Counter(leaf for leaves in leaves_per_doc for leaf in leaves)
    record_counts = Counter(leaf for leaves in leaves_per_doc for leaf in set(leaves))
    profile_df = profile_json_keys(
        create_df(spark, "doc string", [(text,) for text in texts]), ["doc"]
    )
    assert sorted(to_sorted_tuples(profile_df)) == sorted(
        ("doc", *leaf, count, record_counts[leaf])
        for leaf, count in value_counts.items()
    )


def test_empty_input_returns_empty_key_profile(spark):
    assert profile_json_keys(create_df(spark, "doc string", []), ["doc"]).isEmpty()
