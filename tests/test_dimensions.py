"""Test building and extending dimensions of any schema, and attaching their surrogate keys."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from starforge.errors import SchemaError
from starforge.operators.columns import fill_defaults, serialize_nested_columns
from starforge.operators.dimensions import (
    attach_surrogate_keys,
    build_star_schema,
    extend_dimension,
)
from starforge.operators.joins import lookup
from starforge.specs import DimensionSpec, StarSpec
from tests.support import assert_same_rows, create_df, to_sorted_tuples

SCHEMA = "seq int, shop string, till int, amount double"
SHOP_DIMENSION = DimensionSpec("dim_shop", "shop_id", ["shop", "till"])
STAR_SPEC = StarSpec(
    "fact_sale",
    "seq",
    {"shop": "?", "amount": 0.0},
    [SHOP_DIMENSION],
    ["shop_id", "amount"],
)
RECORDS = [
    (90, "a", 1, 2.5),
    (-4, "z", None, None),
    (7, None, 1, float("nan")),
    (8, "?", 1, 1.0),
    (95, "z", None, 4.0),
]


def test_surrogate_keys_follow_first_appearance_after_filling_defaults(spark):
    star = build_star_schema(create_df(spark, SCHEMA, RECORDS), STAR_SPEC)
    assert to_sorted_tuples(star["dim_shop"]) == [
        (1, "z", None),
        (2, "?", 1),
        (3, "a", 1),
    ]


def test_star_join_restores_filled_records_regardless_of_partitioning(huge):
    records_df = create_df(huge, SCHEMA, RECORDS * 20)
    star = build_star_schema(records_df.repartition(7), STAR_SPEC)
    restored_df = (
        star["fact_sale"].join(star["dim_shop"], "shop_id").select(*records_df.columns)
    )
    assert_same_rows(restored_df, fill_defaults(records_df, STAR_SPEC.defaults))


def test_missing_spec_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="till"):
        build_star_schema(create_df(spark, SCHEMA, RECORDS).drop("till"), STAR_SPEC)


def test_extend_dimension_continues_key_sequence_and_is_idempotent(spark):
    records_df = create_df(spark, SCHEMA, RECORDS)
    existing_df = create_df(
        spark, "shop_id bigint, shop string, till int", [(4, "z", None), (6, "z", None)]
    )
    added_df, _ = extend_dimension(records_df, existing_df, SHOP_DIMENSION, "seq")
    assert to_sorted_tuples(added_df) == [(7, None, 1), (8, "?", 1), (9, "a", 1)]
    assert extend_dimension(
        records_df, existing_df.union(added_df), SHOP_DIMENSION, "seq"
    )[0].isEmpty()


def test_lookup_returns_lowest_existing_key_after_normalisation(spark):
    spec = dataclasses.replace(SHOP_DIMENSION, normalisers={"shop": F.upper})
    records_df = create_df(
        spark, SCHEMA, [(1, "b", 1, 0.0), (2, "ab", 1, 0.0), (3, "B", 1, 0.0)]
    )
    existing_df = create_df(
        spark, "shop_id bigint, shop string, till int", [(6, "AB", 1), (4, "Ab", 1)]
    )
    added_df, key_map_df = extend_dimension(
        records_df, existing_df, spec, "seq", above=10
    )
    keyed_df = lookup(records_df, key_map_df, spec.columns)
    assert to_sorted_tuples(added_df) == [(11, "B", 1)]
    assert to_sorted_tuples(keyed_df.select("seq", "shop_id")) == [
        (1, 11),
        (2, 4),
        (3, 11),
    ]


def test_attach_surrogate_keys_matches_normalised_values_and_is_idempotent(spark):
    spec = dataclasses.replace(SHOP_DIMENSION, normalisers={"shop": F.upper})
    records_df = create_df(spark, SCHEMA, [(1, "a", 1, 0.0), (2, "A", 1, 0.0)])
    dimension_df = create_df(
        spark, "shop_id bigint, shop string, till int", [(5, "A", 1)]
    )
    keyed_df = attach_surrogate_keys(records_df, [spec], {spec.name: dimension_df})
    renumbered_df = dimension_df.withColumn("shop_id", F.lit(9))
    assert to_sorted_tuples(keyed_df.select("shop_id")) == [(5,), (5,)]
    assert_same_rows(
        attach_surrogate_keys(keyed_df, [spec], {spec.name: renumbered_df}), keyed_df
    )


def test_serializes_nested_columns_and_leaves_strings_unchanged(spark):
    df = create_df(
        spark, "nested struct<a: int, b: int>, text string", [({"a": 1}, '{"a":1}')]
    )
    assert to_sorted_tuples(serialize_nested_columns(df)) == [
        ('{"a":1,"b":null}', '{"a":1}')
    ]
