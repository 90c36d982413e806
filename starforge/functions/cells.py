"""Parse numbers and dates from text cells.

Spark's casts are lenient: they accept ``1.5d`` as a number and ``2021`` as a date. The functions
here validate the cell's format first and return null if it does not match.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.binding import apply

INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
# Allow an exponent only after a decimal point, since ``1e3`` could be a parcel code.
NUMERIC_PATTERN = r"^ *+[+-]?(?:\d++|(?:\d++\.\d*+|\.\d++)(?:[eE][+-]?\d++)?) *+\z"

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:T|\z)"
_CANONICAL_NUMBER_PATTERN = r"^(?:0|-?[1-9]\d*+)(?:\.\d*+)?\z"
_SHORT_NUMBER_PATTERN = r"^[+-]?\d{1,18}+(?:\.\d*+)?\z"

# Digit arithmetic on a ``numeral``. Written as SQL because every column of a table needs a copy,
# and building those from Column objects would take longer than running a small load.
_DIGITS_SQL = r"regexp_replace(numeral, r'[eE].*|\D', '')"
_EXPONENT_SQL = (
    r"coalesce(double(nullif(regexp_extract(numeral, r'[eE]([+-]?\d+)'), '')), 0)"
)
_DECIMAL_POSITION_SQL = (
    rf"greatest(length(regexp_extract(numeral, r'^[ +-]*(\d*)')) + {_EXPONENT_SQL}, 0)"
)
_INTEGER_DIGITS_SQL = f"trim(LEADING '0' FROM rpad({_DIGITS_SQL}, try_cast({_DECIMAL_POSITION_SQL} AS int), '0'))"
# Cap the zeros an exponent can add. Otherwise a cell of a few bytes could exhaust memory.
MAX_PADDING_ZEROS = 1_000_000
_TRUNCATE_SQL = rf"""numeral -> CASE
    WHEN {_DIGITS_SQL} NOT RLIKE '[1-9]' THEN '0'
    WHEN {_DECIMAL_POSITION_SQL} <= length({_DIGITS_SQL}) + {MAX_PADDING_ZEROS} THEN
    regexp_replace(regexp_extract(numeral, '^ *(-?)') || {_INTEGER_DIGITS_SQL}, r'^-?\z', '0') END"""
_HAS_FRACTION_SQL = f"""numeral ->
    substr({_DIGITS_SQL}, int(least({_DECIMAL_POSITION_SQL}, length(numeral))) + 1) RLIKE '[1-9]'"""


def empty_to_null(cell: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return sentinels_to_null(cell, [""])


def sentinels_to_null(
    cell: Column, sentinels: Sequence[str], ignore_case: bool = False
) -> Column:
    """Replace cells that exactly match one of ``sentinels`` with null."""
    return F.when(~is_one_of(cell, sentinels, ignore_case), cell)


def is_one_of(cell: Column, values: Sequence[str], ignore_case: bool = False) -> Column:
    """Return whether the entire cell matches one of ``values``."""
    if ignore_case:
        return cell.rlike(rf"(?iu)^(?:{'|'.join(map(re.escape, values))})\z")
    return cell.isin(*values)


def whole_number(cell: Column) -> Column:
    """Truncate a numeric string toward zero into a plain integer string; null if not numeric.

    Operates directly on the digits, so there is no length limit or rounding. Also returns null
    if the result would need more than `MAX_PADDING_ZEROS` zeros of padding.
    """
    integer_part = F.substring_index(cell, ".", 1)
    return (
        F.when(cell.rlike(_CANONICAL_NUMBER_PATTERN), integer_part)
        .when(
            cell.rlike(_SHORT_NUMBER_PATTERN),
            integer_part.cast("bigint").cast("string"),
        )
        .when(cell.rlike(NUMERIC_PATTERN), apply(_TRUNCATE_SQL, cell))
    )


def truncate_numeral(cell: Column) -> Column:
    """Like `whole_number`, but leave non-numeric text unchanged."""
    # Numeric strings sort before ":", so this comparison skips the regex for most text.
    return F.when(
        (cell < ":") & cell.rlike(NUMERIC_PATTERN), whole_number(cell)
    ).otherwise(cell)


def has_fraction(numeral: Column) -> Column:
    """Return whether a numeric string has a nonzero fractional part."""
    return numeral.rlike(r"[eE]|\.0*+[1-9]") & apply(_HAS_FRACTION_SQL, numeral)


def strip_leading_zeros(cell: Column) -> Column:
    """Strip leading zeros from digit-only strings, leaving other text unchanged."""
    return F.regexp_replace(cell, r"^(?=\d++\z)0+(?=\d)", "")


def parse_day(cell: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, alone or before a ``T``, without time zone conversion."""
    return F.when(
        cell.rlike(_DATE_PATTERN), F.substring_index(cell, "T", 1).try_cast("date")
    )


def parse_cell(cell: Column, sql_type: str) -> Column:
    """Parse a text cell as ``sql_type``; null if it is invalid or out of range."""
    if sql_type == "date":
        return parse_day(cell)
    if is_integer_type(sql_type):
        return F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast(sql_type))
    if is_number_type(sql_type):
        # Rescaling a decimal such as 1e-99999999 takes minutes; as a double it underflows to 0.
        number = F.when(cell.try_cast("double") == 0, "0").otherwise(cell)
        return F.when(cell.rlike(DECIMAL_PATTERN), number.try_cast(sql_type))
    return cell.try_cast(sql_type)


def is_integer_type(sql_type: str) -> bool:
    """Return whether ``sql_type`` is a Spark integer type."""
    return sql_type in ("tinyint", "smallint", "int", "bigint")


def is_number_type(sql_type: str) -> bool:
    """Return whether ``sql_type`` is a Spark numeric type."""
    return is_integer_type(sql_type) or sql_type.startswith(
        ("decimal", "double", "float")
    )
