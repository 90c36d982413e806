"""Token-based JSON validation and splitting, for rare inputs that ``from_json`` rejects or alters.

Regardless of options, Spark's parser rejects nesting beyond 1,000 levels and keys beyond 50,000
characters, and it round-trips numbers through doubles. The functions here have no such limits and
preserve every token verbatim, but are several times slower.
"""

import json

from pyspark.sql import Column

from starforge.functions.binding import apply

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Invalid input consumes the rest of the text and produces one empty token.
_TOKEN_PATTERN = rf"({_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[\[\]{{}}:,])|[^ \t\r\n](?s:.*)"

# Pushdown automaton transitions: the top stack symbol and a token's first character map to the
# replacement symbols. V is a value, K a key and C a colon; A and O follow an opening bracket, and
# a and o follow a value in an array or object. 0 represents any number or literal.
_GRAMMAR = {
    **{'V"': "", "V0": "", "V[": "A", "V{": "O"},
    **{'A"': "a", "A0": "a", "A[": "Aa", "A{": "Oa", "A]": "", "a,": "Va", "a]": ""},
    **{'O"': "CVo", "O}": "", 'K"': "CVo", "C:": "", "o,": "K", "o}": ""},
}
_TRANSITION_SQL = f"""from_json(r'{json.dumps(_GRAMMAR)}', 'map<string,string>')[
    left(state.expected, 1) || translate(left(token, 1), '-123456789tfn', '0000000000000')
    ] || substr(state.expected, 2)"""
_TOKENS_SQL = f"regexp_extract_all(text, r'{_TOKEN_PATTERN}', 1)"

_VALIDATED_TOKENS_SQL = f"""text -> transform(array({_TOKENS_SQL}), tokens -> if(
    aggregate(tokens, struct('V' AS expected), (state, token) -> struct({_TRANSITION_SQL} AS expected))
        .expected = '', tokens, NULL))[0]"""

# The aggregate records the byte offset of each top-level comma and colon.
_MEMBERS_SQL = """tokens -> transform(array(binary(array_join(tokens, ''))), whole -> aggregate(
    tokens,
    named_struct('depth', 0, 'at', 0, 'cuts', '1'),
    (state, token) -> named_struct(
        'depth', state.depth + int(token IN ('[', '{')) - int(token IN (']', '}')),
        'at', state.at + octet_length(token),
        'cuts', if(state.depth = 1 AND state.at > 1 AND token IN (',', ':', ']', '}'),
            state.cuts || ',' || (state.at + 1), state.cuts)),
    state -> transform(array(cast(split(state.cuts, ',') AS array<int>)), cuts ->
        transform(slice(cuts, 2, size(cuts)), (cut, n) ->
            string(substr(whole, cuts[n] + 1, cut - cuts[n] - 1))))[0]))[0]"""


def tokens(text: Column) -> Column:
    """Tokenize ``text``; null unless it is exactly one valid JSON value."""
    return apply(_VALIDATED_TOKENS_SQL, text)


def extract_members(token_array: Column) -> Column:
    """Extract array elements, or alternating object keys and values, from `tokens` output."""
    return apply(_MEMBERS_SQL, token_array)
