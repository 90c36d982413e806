"""Extract values from JSON objects and arrays while preserving their JSON types.

``from_json`` can return any value as a string, but ``12`` and ``"12"`` are then indistinguishable.
The text is therefore *marked* first with a space after every quote. This preserves the structure
and makes strings, and only strings, start with a space. A value in this form is a *part*; JSON null
maps to SQL null. Code outside this module should treat parts as opaque.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions import documents, json_tokens
from starforge.functions.binding import let
from starforge.specs import quoted

_STRING_MARKER = " "
# The parser serializes a number that overflows a double as Infinity, without the string marker.
_INFINITY_PATTERN = r'(?:^|")(?<sign>-?)Infinity"?'
_MAX_KEY_LENGTH = 25_000
# A double preserves 15 digits, so only longer numbers and those with an exponent can be rounded.
_LONG_NUMBER_PATTERN = r"[:,\[]\s*+(-?[\d.]++[eE][+-]?\d++|-?[\d.]{17,}+)"
_LONE_SURROGATE_PATTERN = (
    r"\\u(?i:d[89ab]..(?!\\ud[c-f])|d[c-f](?<![^\\]\\ud[89ab]..\\ud[c-f]))"
)


def from_compact(compact_json: Column) -> Column:
    """Convert a compact JSON object or array to a part. Scalars have no members to extract."""
    return F.replace(compact_json, F.lit('"'), F.lit(f'"{_STRING_MARKER}'))


def from_document(text: Column) -> Column:
    """Convert JSON text with any number of encoding layers to a part; null if it is malformed."""
    return from_compact(documents.decode_nested_json(text))


def extract_array_objects(text: Column) -> Column:
    """Parse exactly one JSON array into each object's JSON text, with null for other elements.

    Extraction is lossless: if a round trip through the parser would round a number, drop a lone
    surrogate or fail, the objects are sliced directly from the text instead.
    """

    def get_significant_digits(number: Column) -> Column:
        return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))

    def loses_precision(number: Column) -> Column:
        round_tripped = number.try_cast("double").cast("string")
        return ~is_integer(number) & (
            get_significant_digits(round_tripped) != get_significant_digits(number)
        )

    def split_array(source: Column) -> Column:
        numbers = F.regexp_extract_all(source, F.lit(_LONG_NUMBER_PATTERN), 1)
        is_lossy = F.exists(numbers, loses_precision) | source.rlike(
            _LONE_SURROGATE_PATTERN
        )
        parsed = F.when(
            ~is_lossy,
            documents.parse_json_strict(from_compact(source), "array<string>"),
        )
        needs_tokenizer = source.rlike(r"^\s*\[") & (
            is_lossy | documents.may_exceed_parser_limits(source)
        )
        raw_members = F.when(
            needs_tokenizer, json_tokens.extract_members(json_tokens.tokens(source))
        )
        return F.coalesce(
            F.transform(parsed, lambda part: F.when(is_object(part), _serialize(part))),
            F.transform(raw_members, lambda member: F.when(is_object(member), member)),
        )

    # A quote written as a Unicode escape would not get a marker, so rewrite it first.
    normalized = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*+\\)u0022", '$1"')
    return let(
        F.when(text.contains("\\u0022"), normalized).otherwise(text), split_array
    )


def elements(part: Column) -> Column:
    """Return an array's elements as parts; null for other types."""
    return _parse(part, "[", "array<string>")


def extract_fields(part: Column, keys: Iterable[str]) -> Column:
    """Extract the given keys of an object as a struct of parts; null for other types.

    Keys are case-sensitive, and duplicate keys use the last value. Other keys are not parsed.
    """
    names = list(keys)
    marked_schema = ", ".join(
        f"{quoted(_add_key_markers(name))} string" for name in names
    )
    output_schema = ", ".join(f"{quoted(name)} string" for name in names)
    return _parse(part, "{", marked_schema).cast(f"struct<{output_schema}>")


def extract_entries(part: Column) -> Column:
    """Return a struct of ``key`` and part ``value`` per distinct key; null for non-objects."""

    def deduplicate_keys(entries: Column) -> Column:
        names = entries["key"]

        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(names, index + 2, F.size(names)), entry["key"]
            )

        has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
        return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        )

    def strip_key_markers(entry: Column) -> Column:
        return F.struct(
            _get_string_content(entry["key"]).alias("key"),
            entry["value"].alias("value"),
        )

    def parse_entries(bound: Column) -> Column:
        parsed = F.map_entries(
            F.from_json(bound, "map<string,string>", documents.UNLIMITED_PARSER_OPTIONS)
        )
        fallback = F.when(
            documents.may_exceed_parser_limits(bound), _parse_entries_from_tokens(bound)
        )
        return F.when(bound.startswith("{"), F.coalesce(fallback, parsed))

    return F.transform(
        let(let(part, parse_entries), deduplicate_keys), strip_key_markers
    )


def keys(compact_json: Column) -> Column:
    """Return the distinct keys of a compact JSON object."""
    distinct_keys = F.array_distinct(F.json_object_keys(compact_json))
    return F.coalesce(distinct_keys, extract_entries(from_compact(compact_json))["key"])


def is_object(part: Column) -> Column:
    """Return whether the part is an object."""
    return part.startswith("{")


def is_integer(part: Column) -> Column:
    """Return whether the part is a number written without a decimal point or an exponent."""
    return part.rlike(r"^-?\d++\z")


def kind(part: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return (
        F.when(part.isNull(), "null")
        .when(part.startswith(_STRING_MARKER), "string")
        .when(_is_number(part), "number")
        .otherwise(documents.kind(part))
    )


def as_string(part: Column) -> Column:
    """Return the content of a JSON string; null for other types."""
    return F.when(part.startswith(_STRING_MARKER), _get_string_content(part))


def as_number(part: Column) -> Column:
    """Return a JSON number as a double (infinite on overflow); null for other types."""
    return F.when(_is_number(part), F.btrim(part, F.lit('"')).cast("double"))


def as_boolean(part: Column) -> Column:
    """Return JSON ``true`` or ``false`` as a boolean; null for other types."""
    return F.when(part.isin("true", "false"), part == "true")


def as_json(part: Column) -> Column:
    """Serialize any non-null value as compact JSON. Strings keep their quotes."""
    return F.coalesce(documents.quote(as_string(part)), _serialize(part))


def as_text(part: Column) -> Column:
    """Like `as_json`, but return strings without JSON encoding."""
    return F.coalesce(as_string(part), _serialize(part))


def _is_number(part: Column) -> Column:
    return F.substring(part, 1, 1).between('"', "I")


def _serialize(part: Column) -> Column:
    without_infinity = F.regexp_replace(part, _INFINITY_PATTERN, "${sign}1e999")
    return documents.normalize_json(
        _strip_markers(
            F.when(part.contains("Infinity"), without_infinity).otherwise(part)
        )
    )


def _parse(part: Column, bracket: str, sql_type: str) -> Column:
    """Parse a part that starts with ``bracket`` as ``sql_type``.

    A part that may exceed the parser's limits is flattened first: its values are quoted so that
    the parser does not descend into them, and keys too long to be column names are dropped.
    """

    def flatten(bound: Column) -> Column:
        if bracket == "[":
            return F.to_json(_parse_members_from_tokens(bound))
        valid_entries = F.filter(
            _parse_entries_from_tokens(bound),
            lambda e: F.length(e["key"]) <= _MAX_KEY_LENGTH,
        )
        json_objects = F.transform(
            valid_entries, lambda e: F.to_json(F.create_map(e["key"], e["value"]))
        )
        pairs = F.transform(json_objects, lambda obj: F.btrim(obj, F.lit("{}")))
        return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))

    def prepare_input(bound: Column) -> Column:
        text = F.when(
            documents.may_exceed_parser_limits(bound), flatten(bound)
        ).otherwise(bound)
        return F.when(bound.startswith(bracket), text)

    return F.from_json(
        let(part, prepare_input), sql_type, documents.UNLIMITED_PARSER_OPTIONS
    )


def _parse_members_from_tokens(part: Column) -> Column:
    def to_part(member: Column) -> Column:
        wrapped = F.concat(F.lit("["), member, F.lit("]"))
        scalar = F.from_json(
            wrapped, "array<string>", documents.UNLIMITED_PARSER_OPTIONS
        )[0]
        return F.when(member.rlike(r"^[\[{]"), member).otherwise(scalar)

    compact_tokens = F.transform(json_tokens.tokens(part), documents.reprint)
    return F.transform(json_tokens.extract_members(compact_tokens), to_part)


def _parse_entries_from_tokens(part: Column) -> Column:
    def pair_members(members: Column) -> Column:
        def build_entry(_: Column, index: Column) -> Column:
            return F.struct(
                members[2 * index].alias("key"), members[2 * index + 1].alias("value")
            )

        return F.transform(
            F.slice(members, 1, F.shiftright(F.size(members), 1)), build_entry
        )

    return let(_parse_members_from_tokens(part), pair_members)


def _add_key_markers(key: str) -> str:
    return _STRING_MARKER + key.replace('"', f'"{_STRING_MARKER}')


def _strip_markers(part: Column) -> Column:
    return F.replace(part, F.lit(f'"{_STRING_MARKER}'), F.lit('"'))


def _get_string_content(part: Column) -> Column:
    return _strip_markers(F.substr(part, F.lit(len(_STRING_MARKER) + 1)))
