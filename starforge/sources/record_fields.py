"""Parse the ``record_json`` of landed records into columns with a declared or inferred schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import documents, parts
from starforge.functions.binding import let
from starforge.operators.columns import (
    count_true,
    generate_unique_column_names,
    with_costly_columns,
)
from starforge.operators.type_inference import infer_field_types
from starforge.specs import to_ddl

_PARSERS_BY_TYPE = {
    "string": parts.as_string,
    "double": parts.as_number,
    "bigint": lambda value: F.when(parts.is_integer(value), value.try_cast("bigint")),
    "boolean": parts.as_boolean,
    "json": parts.as_json,
    "text": parts.as_text,
}
_TYPES_BY_KIND = {"integer": "bigint", "double": "double", "boolean": "boolean"}
_RESERVED_COLUMNS = ["n_mistyped", "_parts", "_keys"]


def record_string(key: str) -> Column:
    """Return the record's value for ``key`` if it is a JSON string, otherwise null."""
    return let(parts.extract_fields(_parsed_record(), [key])[key], parts.as_string)


def field_types(records: DataFrame) -> DataFrame:
    """Return the inferred type, occurrence count and first request ID of each top-level key."""
    inferred_df = infer_field_types(records, _parsed_record(), "request_id").drop(
        "overflows"
    )
    return inferred_df.withColumnRenamed("first_origin", "first_request_id")


def typed_records(
    records: DataFrame, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Parse the declared columns. ``fields`` maps each column name to its JSON key and type.

    ``string``, ``double``, ``bigint`` and ``boolean`` accept only JSON values of that type;
    mismatches become null and are counted in ``n_mistyped``. ``json`` returns any value as JSON
    text, with ``NaN`` for a missing key. ``text`` is similar, but leaves strings unquoted and
    missing values null.
    """
    # Use positional aliases because JSON keys can differ only by case, but struct fields cannot.
    aliases = {key: f"part_{index}" for index, (key, _) in enumerate(fields.values())}
    columns = []
    mismatch_flags = []
    null_json_flags = []
    for name, (key, field_type) in fields.items():
        raw_value = F.col("_parts")[aliases[key]]
        typed_value = _PARSERS_BY_TYPE[field_type](raw_value)
        if field_type == "json":
            null_json_flags.append(raw_value.isNull())
            fallback = F.when(F.array_contains("_keys", key), "null").otherwise(
                documents.MISSING_TOKEN
            )
            typed_value = F.coalesce(typed_value, fallback)
        elif field_type != "text":
            mismatch_flags.append(raw_value.isNotNull() & typed_value.isNull())
        columns.append(typed_value.alias(name))

    struct_type = f"struct<{to_ddl(dict.fromkeys(aliases.values(), 'string'))}>"
    parsed_df = with_costly_columns(
        records,
        _parts=parts.extract_fields(_parsed_record(), aliases).cast(struct_type),
    )
    # The key list is the only way to distinguish an explicit JSON null from a missing key.
    if null_json_flags:
        present_keys = F.when(
            count_true(null_json_flags) > 0, parts.keys(F.col("record_json"))
        )
        parsed_df = with_costly_columns(parsed_df, _keys=present_keys)
    passthrough_cols = [name for name in records.columns if name != "record_json"]
    return parsed_df.select(
        *passthrough_cols, *columns, count_true(mismatch_flags).alias("n_mistyped")
    )


def parse_with_inferred_schema(records: DataFrame) -> DataFrame:
    """Parse every top-level key into a column, using the common type of its values.

    Nested values, integers that overflow ``bigint`` and mixed-type fields fall back to text.
    Column names that collide (case-insensitively) get a numeric suffix.
    """
    inferred_df = infer_field_types(records, _parsed_record(), "request_id")
    types_df = inferred_df.select(
        "field_name", F.when(~F.col("overflows"), F.col("inferred_type"))
    )
    fields = [
        (key, _TYPES_BY_KIND.get(kind, "text"))
        for key, kind in sorted(types_df.collect())
    ]
    if not fields:
        return records.drop("record_json")
    names = generate_unique_column_names(
        (key for key, _ in fields), taken=[*records.columns, *_RESERVED_COLUMNS]
    )
    return typed_records(records, dict(zip(names, fields))).drop("n_mistyped")


def _parsed_record() -> Column:
    return parts.from_compact(F.col("record_json"))
