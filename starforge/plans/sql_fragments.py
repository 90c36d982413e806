"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define single-node reference queries that the tests compare with each job's output.
The jobs themselves never run this SQL.
"""

HAS_ID = "coalesce(id NOT IN ('', 'unknown'), false)"
FIRST_RECORDS = f"""(
    SELECT * FROM property_records WHERE {HAS_ID}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq) = 1)"""
LATEST_FIRST = "ORDER BY fetched_at DESC, record_seq DESC"

NUMERAL = r"' *[+-]?(\d+|(\d+\.\d*|\.\d+)([eE][+-]?\d+)?) *'"
DECIMAL_NUMBER = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
INTEGER = r"' *[+-]?\d+ *'"
AMOUNT = "DECIMAL(38,6)"


def day(text: str) -> str:
    """Parse an ISO date, alone or followed by a ``T`` separator. Invalid dates become null."""
    return rf"""CASE WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d(T|$)')
        AND {text} NOT LIKE '0000%' THEN try_cast(left({text}, 10) AS DATE) END"""


def nan_to_null(number: str) -> str:
    """Replace NaN with null."""
    return f"if(isnan({number}), NULL, {number})"


def cast_or_zero(number: str, sql_type: str) -> str:
    """Cast a double to ``sql_type``, defaulting to 0 if it is null or the cast fails."""
    return f"coalesce(try_cast(({number})::VARCHAR AS {sql_type}), 0)"


def whole(text: str) -> str:
    """Truncate a numeric string to an integer string. Non-numeric input becomes null."""
    return f"""CASE WHEN regexp_full_match({text}, {NUMERAL}) THEN regexp_replace(
        CASE WHEN contains({text}, '.') THEN printf('%.0f', trunc(try_cast({text} AS DOUBLE)))
            ELSE try_cast(trim({text}) AS BIGNUM)::VARCHAR END, '^-0$', '0') END"""


def normalise_name(name: str) -> str:
    """Normalise a name by upper-casing it, trimming it and collapsing repeated spaces."""
    return (
        f"upper(regexp_replace(trim(replace({name}, 'ß', 'ss'), ' '), ' +', ' ', 'g'))"
    )


def is_absent(text: str) -> str:
    """Check whether a JSON cell represents a missing field (SQL null or ``NaN``)."""
    return rf"({text} IS NULL OR regexp_full_match({text}, '\s*NaN\s*'))"


def strict_json(text: str) -> str:
    """Minify JSON, or return null if invalid. Rejects NaN and trailing commas, unlike DuckDB."""
    outside_strings = r"""regexp_replace(raw, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""list_transform([{text}], lambda raw: CASE WHEN json_valid(raw)
        AND NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')
        THEN json(raw) END)[1]"""


def peeled(text: str) -> str:
    """Decode up to 16 layers of JSON string encoding into a struct of ``text`` and ``layers``."""
    return rf"""list_reduce(
        list_transform(range(17), lambda step: {{'text': {text}::VARCHAR, 'layers': 0}}),
        lambda rest, unused: CASE WHEN regexp_matches(rest.text, '^\s*"') AND json_valid(rest.text)
            THEN {{'text': json_extract_string(rest.text, '$'), 'layers': rest.layers + 1}}
            ELSE rest END)"""


def unwrap_json(text: str) -> str:
    """Parse JSON that may be string-encoded several times. Invalid JSON becomes null."""
    return strict_json(f"({peeled(text)}).text")


def normalise_document(text: str) -> str:
    """Convert a feature document to its canonical string form."""
    return f"""CASE WHEN {is_absent(text)} THEN 'NaN'
        ELSE coalesce(({unwrap_json(text)})::VARCHAR, '{{}}') END"""


def object_or_empty(value: str) -> str:
    """Return the JSON value if it is an object, otherwise an empty object."""
    return f"""list_transform([{value}],
        lambda found: CASE WHEN json_type(found) = 'OBJECT' THEN found ELSE '{{}}'::JSON END)[1]"""


def document(text: str) -> str:
    """Parse a possibly string-encoded JSON object, defaulting to an empty object."""
    return object_or_empty(unwrap_json(text))


def kind(value: str) -> str:
    """Return the type name of a JSON value."""
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE replace(lower(json_type({value})), 'varchar', 'string') END"""


def member(value: str, key: str, sql_type: str) -> str:
    """Extract a JSON field as ``string``, ``double`` or ``boolean``, or null on a type mismatch."""
    field = f"json_extract({value}, '$.{key}')"
    return f"""CASE WHEN {kind(field)} = '{sql_type.replace("double", "number")}'
        THEN json_extract_string({value}, '$.{key}')::{sql_type} END"""
