"""Tests with valid synthetic input just beyond the limits of Spark's JSON parser and of doubles."""

import json
import re
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions import documents, json_tokens, parts
from starforge.operators.learning import classify
from starforge.plans import extract
from starforge.sources import http, landing
from starforge.sources.record_fields import field_types, typed_records
from tests.awkward_tables import write_tables
from tests.support import evaluate_column_function, physical_plan, to_sorted_tuples
from tests.test_documents import OBJECTS, compact, hypothesis_settings
from tests.test_extract import create_responses_df

DEEPLY_NESTED_JSON = "[" * 1_001 + "]" * 1_001
LONG_KEY_JSON = compact({"k" * 50_001: 1})
OVERSIZED_INPUTS = [
    DEEPLY_NESTED_JSON,
    LONG_KEY_JSON,
    "9" * 1_001,
    "12345678901234567.89",
    "1e-999",
    "1e999",
    r'"a\ud83db"',
]


def exactly(text: str):
    return json.loads(text, parse_float=Decimal)


def test_oversized_value_lands_intact_without_dropping_other_records(spark, tmp_path):
    records = [f'{{"v": {value}, "id": "\\u0022 odd"}}' for value in OVERSIZED_INPUTS]
    records.append(f'{LONG_KEY_JSON[:-1]}, "id": "\\" odd"}}')
    responses_df = create_responses_df(
        spark, *((n, 200, f'[{{"id": "a"}}, 1, {r}]') for n, r in enumerate(records))
    )
    landed = extract.land_records(responses_df, f"{tmp_path}/landing", strict=True)
    landed = landed.orderBy("record_no").collect()
    assert [row[1:5] for row in landed] == [
        (3, record_no, '" odd', 2) if record_no % 2 == 0 else (1, record_no, "a", 1)
        for record_no in range(1, 2 * len(records) + 1)
    ]
    assert [exactly(row.record_json) for row in landed[1::2]] == list(
        map(exactly, records)
    )


def test_parses_string_longer_than_twenty_million_characters(spark):
    body = F.concat(
        F.lit('[{"id": "'), F.repeat(F.col("id").cast("string"), 20_000_001)
    )
    record = parts.extract_array_objects(F.concat(body, F.lit('"}]')))[0]
    assert spark.range(1).select(F.length(record)).first()[0] == 20_000_001 + len(
        '{"id":""}'
    )


def test_normalise_decodes_oversized_documents_but_not_malformed_ones(spark):
    valid_docs = [
        DEEPLY_NESTED_JSON,
        LONG_KEY_JSON,
        "9" * 1_001,
        "1e999",
        '{"a":-1e999,"b":"Infinity"}',
    ]
    unnormalised_doc = f'{{"a": 2.50, "b": {DEEPLY_NESTED_JSON}, "c": "\\u00e9]"}}'
    assert evaluate_column_function(
        spark,
        documents.normalise,
        [
            *valid_docs,
            unnormalised_doc,
            DEEPLY_NESTED_JSON[:-1],
            f"{DEEPLY_NESTED_JSON} x",
        ],
    ) == [
        *valid_docs,
        f'{{"a":2.5,"b":{DEEPLY_NESTED_JSON},"c":"é]"}}',
        "{}",
        "{}",
    ]


def test_overflowing_number_keeps_numeric_type(spark):
    body = f'[{{"id": 1e999, "price": -1e999, "text": "Infinity", "all": [1e999], "deep": {DEEPLY_NESTED_JSON}}}]'
    shallow_body = body.replace(DEEPLY_NESTED_JSON, "[]")
    records_df = landing.parse_responses(
        create_responses_df(spark, (1, 200, body), (2, 200, shallow_body))
    )
    records_df = landing.extract_records(records_df)
    declared_types = {
        "id": "string",
        "price": "double",
        "text": "string",
        "all": "json",
        "deep": "json",
    }
    typed_df = typed_records(
        records_df, {key: (key, data_type) for key, data_type in declared_types.items()}
    )
    assert to_sorted_tuples(typed_df) == [
        (request_id, 1, None, float("-inf"), "Infinity", "[1e999]", nested_json, 1)
        for request_id, nested_json in enumerate([DEEPLY_NESTED_JSON, "[]"], 1)
    ]
    inferred_types = dict(
        to_sorted_tuples(field_types(records_df).select("field_name", "inferred_type"))
    )
    assert (inferred_types["id"], inferred_types["text"], inferred_types["deep"]) == (
        "double",
        "string",
        "array",
    )


@hypothesis_settings
@given(
    values=OBJECTS,
    place=st.integers(0, 60),
    damage=st.sampled_from(["", *',:"[]{}0 x\\']),
)
def test_token_grammar_matches_python_json_parser(spark, values, place, damage):
    def try_parse_json(text: str) -> list | None:
        try:
            return json.loads(text)
        except ValueError:
            return None

    valid_texts = [json.dumps([value, 1.5, []]) for value in values]
    texts = valid_texts + [
        f"[{text[1:][:place]}{damage}{text[place + 2 :]}" for text in valid_texts
    ]
    actual = evaluate_column_function(
        spark, lambda text: json_tokens.extract_members(json_tokens.tokens(text)), texts
    )
    assert [members and list(map(json.loads, members)) for members in actual] == list(
        map(try_parse_json, texts)
    )


def test_landing_shuffles_response_bodies_once(huge, tmp_path, monkeypatch):
    plans = []
    original_materialize = landing.materialize
    original_replace_tables = landing.replace_tables

    def spy_materialize(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    def spy_replace_tables(tables, *args, **kwargs):
        plans.extend(map(physical_plan, tables.values()))
        return original_replace_tables(tables, *args, **kwargs)

    monkeypatch.setattr(landing, "materialize", spy_materialize)
    monkeypatch.setattr(landing, "replace_tables", spy_replace_tables)
    responses_df = create_responses_df(
        huge, *((n % 50, 200, ["[{}, {}]", "[]", "["][n % 50 % 3]) for n in range(99))
    )
    landed_df = landing.land_responses(responses_df, f"{tmp_path}/landing").orderBy(
        "request_id", "element_no"
    )
    assert [row.record_no for row in landed_df.collect()] == list(range(1, 35))
    assert len(re.findall("Exchange |Join", "".join(plans))) == 1


def test_non_utf8_body_is_marked_unreadable(spark):
    requests_df = extract.build_page_requests(spark, "https://records.example/all", 1)
    responses_df = http.fetch_responses(
        requests_df, {}, transport=lambda *_: (200, b'[{"id": "\xff"}]')
    )
    assert to_sorted_tuples(
        landing.parse_responses(responses_df).select("outcome")
    ) == [("unreadable",)]


def test_schema_inference_preserves_integer_precision(spark, tmp_path):
    body = '[{"exact": 9007199254740993, "vast": 9223372036854775808}, {"vast": 1}]'
    responses = [{"request_id": 1, "status_code": 200, "body": body}]
    records_df = extract.parse_inferred_records(
        spark, write_tables(tmp_path, {"api_responses": responses})
    )
    assert to_sorted_tuples(records_df) == [
        (1, 1, 9007199254740993, "9223372036854775808"),
        (1, 2, None, "1"),
    ]


def test_parses_record_with_thousands_of_keys(spark, tmp_path):
    record = {f"k{index:04d}": index % 2 == 0 for index in range(2_001)}
    responses = [{"request_id": 1, "status_code": 200, "body": json.dumps([record])}]
    records_df = extract.parse_inferred_records(
        spark, write_tables(tmp_path, {"api_responses": responses})
    )
    assert records_df.first()[2:] == tuple(record.values())


def test_classify_supports_over_a_thousand_classes(spark):
    label = F.col("id").cast("string")
    predictions_df = classify(
        spark.range(1_001), label, {"one": label, "other": label}, ["id"]
    )
    assert sum(row.predicted == str(row.id) for row in predictions_df.collect()) >= 990
