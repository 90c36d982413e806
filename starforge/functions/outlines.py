"""Reduce JSON objects to a structural outline without parsing them.

Most documents differ only in their values and *date keys* (top-level keys that start with a digit).
Masking both leaves few distinct texts, and only those need to be parsed to inspect the structure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions import documents
from starforge.functions.binding import let

_UNESCAPED_CHARS_PATTERN = r'[^"\\\x00-\x1f]*'
_STRING_CONTENT_PATTERN = rf'{_UNESCAPED_CHARS_PATTERN}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED_CHARS_PATTERN})*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?(?=[\s,\]}])"
# A non-date key with no characters that could be mistaken for the end of a value.
_FIELD_NAME_PATTERN = r'"(?!\d)[^"\\,\]}]*"\s*:'
_DATE_KEY_PATTERN = r'"(\d[^"]*)"(?=\s*:)'

# Matches the next date key, string value or number. Each match is anchored to the previous one, so
# none starts inside a string, and text from the first unexpected token onward is left unchanged.
_LITERAL_PATTERN = (
    rf'\G((?>[^"\d-]*)(?:{_FIELD_NAME_PATTERN}[^"\d-]*)*+)'
    rf'(?:(")(?:\d{_UNESCAPED_CHARS_PATTERN}"|{_STRING_CONTENT_PATTERN}"(?!\s*:))|{_NUMBER_PATTERN})'
)
# Keep the prefix ($1) and replace the literal with a zero, preserving any quotes ($2).
_ZERO_REPLACEMENT = "$1$20$2"
_FALSE_PATTERN = r"false(?=\s*[,\]}])"
_ELEMENT_PATTERN = r'[ \t\r\n]*(?:"0"|0|true|null)[ \t\r\n]*'
_FLAT_ARRAY_PATTERN = rf"\[{_ELEMENT_PATTERN}(?:,{_ELEMENT_PATTERN})*+\]"

_FILLER_PATTERN = r'(?>[^"{}\[]*)'
_INNER_OBJECT_PATTERN = rf'\{{{_FILLER_PATTERN}(?:(?:{_FIELD_NAME_PATTERN}|"0"(?!\s*:)|\[\]){_FILLER_PATTERN})*+\}}'
_TWO_LEVEL_OBJECT_PATTERN = rf'^\s*\{{{_FILLER_PATTERN}(?:(?:{_FIELD_NAME_PATTERN}|"0"|\[\]|{_INNER_OBJECT_PATTERN}){_FILLER_PATTERN})*+\}}\s*\z'


def outline(text: Column) -> Column:
    """Unwrap an object's encoding layers and mask its date keys and values, preserving types.

    Returns null if the outline would be lossy or rarely repeat: for more than two levels, a
    nested array, a duplicate date key, an inner key that starts with a digit, or a key that
    contains an escape, a comma or a closing bracket.
    """

    def are_distinct(date_keys: Column) -> Column:
        return (F.size(date_keys) < 2) | (
            F.size(F.array_distinct(date_keys)) == F.size(date_keys)
        )

    def build_outline(json_text: Column) -> Column:
        date_keys = F.regexp_extract_all(json_text, F.lit(_DATE_KEY_PATTERN), 1)
        zeroed = F.regexp_replace(json_text, _LITERAL_PATTERN, _ZERO_REPLACEMENT)
        masked = F.regexp_replace(
            F.regexp_replace(zeroed, _FALSE_PATTERN, "true"), _FLAT_ARRAY_PATTERN, "[]"
        )
        validated = let(
            masked, lambda bound: F.when(bound.rlike(_TWO_LEVEL_OBJECT_PATTERN), bound)
        )
        return F.when(let(date_keys, are_distinct), validated)

    return let(
        F.when(text.startswith("{"), text).otherwise(documents.peel(text)["text"]),
        build_outline,
    )


def example(outline_text: Column) -> Column:
    """Build a sample document from an `outline`, valid JSON if and only if the originals are."""

    def prepend_date_key(segment: Column, index: Column) -> Column:
        return F.when(index == 0, segment).otherwise(
            F.format_string('"%s"%s', index, segment)
        )

    return F.array_join(
        F.transform(F.split(outline_text, _DATE_KEY_PATTERN), prepend_date_key), ""
    )
