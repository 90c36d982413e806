"""Test parsing numbers and dates from string cells."""

import itertools
from datetime import date
from decimal import Decimal

from starforge.functions import cells
from starforge.operators.conform import clean_cell
from starforge.plans import model
from tests.support import evaluate_column_function

VALID_NUMERIC_STRINGS = [
    f"{padding}{sign}{integer_part}{suffix}{padding}"
    for padding, sign, integer_part, suffix in itertools.product(
        ["", " "],
        ["", "+", "-"],
        ["", "0", "007", "12", "9" * 18, "9" * 45],
        ["", ".", ".0", ".75", ".5e1", ".25E+7", ".0e-1", ".5e-60", "." + "9" * 30],
    )
    if integer_part or suffix[1:2].isdigit()
]
INVALID_NUMERIC_STRINGS = [
    "",
    " ",
    ".",
    "-",
    "1e3",
    "1.5d",
    "1,850",
    "12/34",
    "1_000",
    "٣",
    "4\n",
    "NaN",
]


def test_numeric_strings_are_truncated_exactly(spark):
    values = list(map(Decimal, VALID_NUMERIC_STRINGS))
    assert evaluate_column_function(
        spark, cells.whole_number, VALID_NUMERIC_STRINGS
    ) == [str(int(x)) for x in values]
    assert evaluate_column_function(
        spark, cells.has_fraction, VALID_NUMERIC_STRINGS
    ) == [x != int(x) for x in values]


def test_invalid_numeric_strings_are_not_parsed(spark):
    assert set(
        evaluate_column_function(spark, cells.whole_number, INVALID_NUMERIC_STRINGS)
    ) == {None}
    assert (
        evaluate_column_function(spark, cells.truncate_numeral, INVALID_NUMERIC_STRINGS)
        == INVALID_NUMERIC_STRINGS
    )


def test_extreme_exponents_are_not_expanded(spark):
    texts = ["1.0e999999999999", "1.0e-999999999999"]
    assert evaluate_column_function(spark, cells.whole_number, texts) == [None, "0"]
    assert evaluate_column_function(
        spark, lambda cell: cells.parse_cell(cell, model.AMOUNT), texts
    ) == [None, 0]


def test_parses_only_valid_dates_without_timezone_conversion(spark):
    valid = ["2024-02-29", "2024-02-29T", "2024-02-29T23:59:59-08:00"]
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29 10:00",
        " 2024-02-29",
        "0000-01-01",
    ]
    assert set(evaluate_column_function(spark, cells.parse_day, valid)) == {
        date(2024, 2, 29)
    }
    assert set(evaluate_column_function(spark, cells.parse_day, invalid)) == {None}


def test_cleaning_rules_are_table_specific(spark):
    def clean_samples(spec):
        texts = ["", "unknown", "Unknown", "-2.5", "02134"]
        return evaluate_column_function(
            spark, lambda cell: clean_cell(cell, spec.rules), texts
        )

    assert clean_samples(model.DIM_LOCATION) == [
        None,
        "unknown",
        "Unknown",
        "-2",
        "2134",
    ]
    assert clean_samples(model.DIM_SALE) == [None, None, None, "-2.5", "02134"]
    assert clean_samples(model.FACT_PROPERTY) == [None, None, "Unknown", "-2", "2134"]
