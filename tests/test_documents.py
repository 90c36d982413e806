"""Test JSON decoding against hand-written cases and Python's json module."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions import documents, parts
from tests.support import evaluate_column_function

ENCODED_ONCE = json.dumps('{"a":1}')
ENCODED_TWICE = json.dumps(ENCODED_ONCE)

# Synthetic (input, normalised, repaired) cases, including deliberately malformed JSON.
CASES = [
    ('{"a": 1}', '{"a":1}', '{"a":1}'),
    (' {"b": 2.50, "a": 2.0}\n', '{"b":2.5,"a":2.0}', '{"b":2.5,"a":2.0}'),
    (ENCODED_ONCE, '{"a":1}', '{"a":1}'),
    (ENCODED_TWICE, '{"a":1}', ENCODED_ONCE),
    ("[1, 2]", "[1,2]", "[1,2]"),
    ('"12"', "12", "12"),
    ("hello", "{}", '"hello"'),
    ('"hello"', "{}", json.dumps('"hello"')),
    ("123 Main St", "{}", '"123 Main St"'),
    ("1,2", "{}", '"1,2"'),
    ("[1]]", "{}", '"[1]]"'),
    ('{"a": NaN}', "{}", json.dumps('{"a": NaN}')),
    ("null", "null", "null"),
    ("NaN", "NaN", "NaN"),
    (None, "NaN", "NaN"),
    ("", "{}", '""'),
]

STRINGS = st.text(alphabet='aE1 "\\/:,{}[]\n\té🏠', max_size=6)
NUMBERS = st.integers(-(10**25), 10**25) | st.builds(
    lambda digits, exponent: float(f"{digits}e{exponent}"),
    st.integers(-9999, 9999),
    st.integers(-12, 14),
)
VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | STRINGS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(STRINGS, inner, max_size=3),
    max_leaves=5,
)
OBJECTS = st.lists(
    st.dictionaries(STRINGS, VALUES, max_size=4), min_size=15, max_size=15
)
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

hypothesis_settings = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def encode_json_layers(text: str, layers: int) -> str:
    return encode_json_layers(json.dumps(text), layers - 1) if layers else text


def test_normalise_returns_canonical_form_and_is_idempotent(spark):
    texts, expected, _ = zip(*CASES)
    assert evaluate_column_function(spark, documents.normalise, texts + expected) == [
        *expected,
        *expected,
    ]


def test_repair_decodes_one_layer_and_quotes_malformed_json(spark):
    texts, _, expected = zip(*CASES)
    assert evaluate_column_function(spark, documents.repair, texts) == list(expected)


@pytest.mark.parametrize("layers", [0, 1, 2, 3, 14])
def test_unwraps_all_encoding_layers(spark, layers):
    assert evaluate_column_function(
        spark, documents.peel, [encode_json_layers("1", layers)]
    ) == [("1", layers)]


def test_unwraps_deeply_nested_unicode_escaped_layers(spark):
    text = "1"
    for _ in range(40):
        text = '"' + text.replace("\\", "\\u005c").replace('"', "\\u0022") + '"'
    assert evaluate_column_function(spark, documents.peel, [text]) == [("1", 40)]


@hypothesis_settings
@given(values=OBJECTS, layers=st.integers(0, 3))
def test_normalise_matches_compact_json_dumps(spark, values, layers):
    texts = [
        encode_json_layers(json.dumps(value, indent=1), layers) for value in values
    ]
    assert evaluate_column_function(spark, documents.normalise, texts) == list(
        map(compact, values)
    )


@hypothesis_settings
@given(values=OBJECTS, cut=st.integers(1, 5))
def test_truncated_json_decodes_to_null(spark, values, cut):
    texts = [json.dumps(value)[:-cut] for value in values]
    assert set(evaluate_column_function(spark, documents.decode, texts)) == {None}


@hypothesis_settings
@given(values=OBJECTS)
def test_extract_entries_preserves_keys_types_and_values(spark, values):
    def describe_entry(entry):
        text = F.coalesce(parts.as_json(entry["value"]), F.lit("null"))
        return F.array(entry["key"], parts.kind(entry["value"]), text)

    def describe_document(text):
        return F.transform(
            parts.extract_entries(parts.from_document(text)), describe_entry
        )

    assert evaluate_column_function(
        spark, describe_document, map(json.dumps, values)
    ) == [
        [
            [key, JSON_TYPES.get(type(value), "number"), compact(value)]
            for key, value in obj.items()
        ]
        for obj in values
    ]


def test_field_accessors_do_not_coerce_types(spark):
    def read_field(text):
        field = parts.extract_fields(parts.from_document(text), ["a"])["a"]
        return F.struct(
            parts.as_string(field), parts.as_number(field), parts.as_boolean(field)
        )

    cases = {
        '{"a": "12"}': ("12", None, None),
        '{"a": 12}': (None, 12.0, None),
        '{"a": "true"}': ("true", None, None),
        '{"a": true}': (None, None, True),
        '{"a": 1, "a": 2}': (None, 2.0, None),
        '{"a": [1]}': (None, None, None),
        '{"A": 1}': (None, None, None),
        '[{"a": 1}]': (None, None, None),
    }
    assert evaluate_column_function(spark, read_field, cases) == list(cases.values())
