"""Strict decoding of whole JSON documents, built on ``from_json``.

Results are *compact* JSON text: no whitespace outside strings, and keys in their original order.
Spark's variant type is unsuitable because it sorts keys, serializes ``2.0`` as ``2``, rejects
duplicate keys and parses ``2 car garage`` as the number 2.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions import json_tokens
from starforge.functions.binding import let

# Sentinel for a field that is missing from the source.
MISSING_TOKEN = "NaN"
EMPTY_OBJECT = "{}"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# Parser limits that can be raised through options.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
# Fixed parser limits: nesting depth and key length in characters.
_DEEPEST, _LONGEST_KEY = 1_000, 50_000
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_PARSER_OPTIONS,
}
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-\d][-\d.E]*+|[^"\d-]++'
# The parser serializes a number that overflows a double as one of these strings.
_INFINITY_TOKENS = ('"Infinity"', '"-Infinity"')


def is_missing_json(text: Column) -> Column:
    """Return whether a cell is SQL null or the unquoted token ``NaN``."""
    return text.isNull() | _starts_with_pattern(
        text, rf"{MISSING_TOKEN}{_WHITESPACE_PATTERN}\z"
    )


def may_exceed_parser_limits(text: Column) -> Column:
    """Return whether ``text`` is large enough that ``from_json`` may reject it even if valid."""
    # Adding markers to the quotes in a key can lengthen it, but never doubles its size.
    n_bytes = F.octet_length(text)
    n_brackets = F.regexp_count(text, F.lit(r"[\[{]"))
    return (2 * n_bytes > _LONGEST_KEY) | (
        (n_bytes > _DEEPEST) & (n_brackets >= _DEEPEST - 1)
    )


def parse_json_strict(
    text: Column, sql_type: str, if_null: str | None = None
) -> Column:
    """Parse ``text`` as exactly one JSON value of ``sql_type``; null if it is anything else.

    ``from_json`` ignores content after the first value. To detect it, the text is parsed in an
    array that ends with its own hash, which comes second only if exactly one value precedes it.
    """

    def parse(json_text: Column) -> Column:
        sentinel = F.concat(
            F.lit("["), F.xxhash64(json_text).cast("string"), F.lit("]")
        )
        wrapped = F.concat(F.lit("["), json_text, F.lit(","), sentinel, F.lit("]"))
        return let(
            F.from_json(wrapped, f"array<{sql_type}>", _STRICT_PARSER_OPTIONS),
            lambda pair: F.when(
                F.get(pair, 1).cast("string") == sentinel,
                F.coalesce(pair[0], F.lit(if_null)),
            ),
        )

    return let(text, parse)


def decode(text: Column) -> Column:
    """Decode exactly once, into compact JSON; null if the text is malformed."""
    as_string = quote(parse_json_strict(text, "string"))
    return F.when(_starts_with_quote(text), as_string).otherwise(_to_compact_json(text))


def peel(text: Column) -> Column:
    """Unwrap all JSON string encoding into a struct of ``text`` and the number of ``layers``."""

    def make_state(content: Column, layers: Column) -> Column:
        return F.struct(content.alias("text"), layers.alias("layers"))

    def decode_layer(acc: Column, _: Column) -> Column:
        next_state = let(
            parse_json_strict(acc["text"], "string"),
            lambda decoded: make_state(
                decoded, acc["layers"] + decoded.isNotNull().cast("int")
            ),
        )
        return F.when(_starts_with_quote(acc["text"]), next_state).otherwise(acc)

    # Each layer escapes the quotes and backslashes of the inner layers, so n layers take more
    # than n * n characters.
    max_layers = F.when(
        _starts_with_quote(text), F.sqrt(F.length(text)).cast("int")
    ).otherwise(0)
    return F.aggregate(
        F.array_repeat(F.lit(0), max_layers), make_state(text, F.lit(0)), decode_layer
    )


def decode_nested_json(text: Column) -> Column:
    """Decode into compact JSON, repeating while the result is a string; null if any step fails."""
    return _to_compact_json(
        F.when(text.startswith("{"), text).otherwise(peel(text)["text"])
    )


def normalise(text: Column) -> Column:
    """Normalize a document with any number of encoding layers; ``{}`` if it is malformed."""
    normalized = F.coalesce(
        normalize_json(decode_nested_json(text)), F.lit(EMPTY_OBJECT)
    )
    return F.when(is_missing_json(text), MISSING_TOKEN).otherwise(normalized)


def repair(text: Column) -> Column:
    """Remove one extra encoding layer. Undecodable text is preserved as a JSON string."""
    unwrapped = F.when(
        _starts_with_quote(text), parse_json_strict(text, "string")
    ).otherwise(text)
    repaired = F.coalesce(normalize_json(let(unwrapped, decode)), quote(text))
    return F.when(is_missing_json(text), MISSING_TOKEN).otherwise(repaired)


def kind(compact_json: Column) -> Column:
    """Return the JSON type name, or null for SQL null.

    The name is ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    json_types = _JSON_TYPE_BY_FIRST_CHAR | dict.fromkeys("-0123456789", "number")
    return F.from_json(F.lit(json.dumps(json_types)), "map<string,string>")[
        F.substring(compact_json, 1, 1)
    ]


def quote(text: Column) -> Column:
    """Encode plain text as a JSON string."""
    return F.to_json(text.cast("variant"))


def reprint(token: Column) -> Column:
    """Serialize a token as compact JSON. A number that overflows a double keeps its digits."""
    wrapped = F.from_json(
        F.concat(F.lit("[["), token, F.lit("]]")),
        "array<string>",
        UNLIMITED_PARSER_OPTIONS,
    )
    serialized = F.btrim(wrapped[0], F.lit("[]"))
    return (
        F.when(F.length(token) == 1, token)
        .when(
            ~token.startswith('"') & serialized.isin(*_INFINITY_TOKENS), F.lower(token)
        )
        .otherwise(serialized)
    )


def normalize_json(compact_json: Column) -> Column:
    """Format compact JSON for output, rewriting Spark's ``1.25E7`` notation and emoji escapes."""

    def normalize_token(token: Column) -> Column:
        return (
            F.when(
                token.startswith('"'),
                F.coalesce(F.to_json(F.try_parse_json(token)), token),
            )
            .when(token.contains("E"), _normalize_number(token))
            .otherwise(token)
        )

    def normalize_text(text: Column) -> Column:
        tokens = F.transform(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), normalize_token
        )
        needs_rewrite = text.contains("\\uD") | (
            text.contains("E") & text.rlike(r"E(?<=\dE)[-\d]")
        )
        return F.when(needs_rewrite, F.array_join(tokens, "")).otherwise(text)

    return let(compact_json, normalize_text)


def _starts_with_quote(text: Column) -> Column:
    return _starts_with_pattern(text, '"')


def _starts_with_pattern(text: Column, pattern: str) -> Column:
    # Most documents are plain objects, and checking the first byte is cheaper than the regex.
    return ~text.startswith("{") & text.rlike(f"^{_WHITESPACE_PATTERN}{pattern}")


def _to_compact_json(text: Column) -> Column:
    """Convert any non-string value to compact JSON."""

    def apply_tokenizer_fallback(source: Column, parsed: Column) -> Column:
        needs_tokenizer = F.coalesce(
            parsed.contains("Infinity"), may_exceed_parser_limits(source)
        )
        fallback = F.array_join(F.transform(json_tokens.tokens(source), reprint), "")
        return F.when(needs_tokenizer, fallback).otherwise(parsed)

    def compact(source: Column) -> Column:
        parsed = parse_json_strict(source, "string", if_null="null")
        return let(parsed, lambda bound: apply_tokenizer_fallback(source, bound))

    return let(text, compact)


def _normalize_number(scientific: Column) -> Column:
    exponent = F.substring_index(scientific, "E", -1).try_cast("int")
    padded = scientific.try_cast("decimal(38,21)").cast("string")
    mantissa = F.regexp_replace(scientific, r"(\.0)?E.*", "")
    return F.when(
        exponent.between(-4, 15), F.regexp_replace(padded, r"(?<=\d)0+$", "")
    ).otherwise(F.format_string("%se%+03d", mantissa, exponent))
