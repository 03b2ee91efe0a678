"""Test column expressions against Python arithmetic and formatting. Bad inputs are synthetic."""

import random
import sys
import unicodedata
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lotline.functions import display, numbers, text
from lotline.operators.reshape import create_local_dataframe
from tests.support.datasets import values


@pytest.fixture
def evaluate(spark):
    def apply(function, inputs, *types):
        rows = inputs if len(types) > 1 else [[value] for value in inputs]
        df = create_local_dataframe(
            spark, rows, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types))
        )
        return [row[0] for row in values(df.select(function(*map(F.col, df.columns))))]

    return apply


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_accepts_only_finite_decimal_literals(evaluate, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid = {
        "+3": 3,
        ".5": 0.5,
        "2.": 2,
        "1.2E+03": 1200,
        " 12\t": 12,
        "7\n": 7,
        "-1e308": -1e308,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1_000",
        "$5",
        "1,200",
    ]
    invalid += ["１２", "\xa05", "5\x00", "1 2", "--1", "1e"]
    assert evaluate(numbers.parse_number, valid, "string") == list(valid.values())
    assert evaluate(numbers.parse_number, invalid, "string") == [None] * len(invalid)


def test_whole_number_validates_before_truncating(evaluate):
    cases = {
        "2.5": 2,
        "0.5": 0,
        "0": None,
        "-1": None,
        "2147483647.9": 2**31 - 1,
        "3e9": None,
    }
    assert evaluate(numbers.whole_number, cases, "string") == list(cases.values())


def test_parse_money_rounds_exact_decimal_value(evaluate):
    cases = {
        "1.005": "1.01",
        "0.004": "0.00",
        "99999999.994": "99999999.99",
        "12e1": "120.00",
    }
    out_of_range = ["99999999.995", "0", "-2", "1e-999999999", "1e999999999"]
    inputs = [*cases, *out_of_range]
    rounded = evaluate(
        lambda col: numbers.parse_money(col, "decimal(10,2)"), inputs, "string"
    )
    assert rounded == [*map(Decimal, cases.values()), *[None] * len(out_of_range)]


def test_rounded_quotient_avoids_double_rounding(evaluate):
    rng = random.Random(0)
    pairs = [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, rng.randint(1, 400))
        for _ in range(500)
    ]
    pairs += [
        (Decimal("49999999.99"), 10**9),
        (Decimal("-0.25"), 1),
        (Decimal("0.25"), 1),
    ]

    def compute_expected(dividend, divisor):
        tenths = abs(Fraction(dividend) * 10 / divisor) + Fraction(1, 2)
        return (Decimal(int(tenths)) / 10).copy_sign(dividend)

    def divide_and_round(dividend, divisor):
        return numbers.rounded_quotient(dividend, divisor, 1)

    actual = evaluate(
        divide_and_round, [*pairs, (Decimal(1), 0)], "decimal(12,2)", "bigint"
    )
    assert actual == [*(compute_expected(*pair) for pair in pairs), None]


def test_thousands_rounds_half_away_from_zero(evaluate):
    amounts = list(
        map(Decimal, ["1234.50", "1235.50", "-1234.50", "0.49", "9999999999.99"])
    )
    expected = [f"{amount.quantize(1, ROUND_HALF_UP):,}" for amount in amounts]
    assert evaluate(display.thousands, [*amounts, None], "decimal(12,2)") == [
        *expected,
        None,
    ]


def test_thousands_avoids_negative_zero(evaluate):
    amounts = [Decimal("-0.40"), Decimal("-0.50")]
    assert evaluate(display.thousands, amounts, "decimal(12,2)") == ["0", "-1"]


def test_plain_form_is_independent_of_stripped_characters(evaluate):
    actual = evaluate(text.plain_form, ["ΟΔΟΣ Α", "ΟΔΟΣΑ", "İz-1", "- -"], "string")
    assert actual == ["οδοσα", "οδοσα", "iz1", None]


def test_dollars_formats_exact_value_of_double(evaluate):
    rng = random.Random(0)
    amounts = [thousandths / 1000 for thousandths in range(-2000, 2000, 5)]
    amounts += [-0.0, 5e-324, -sys.float_info.max]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 45) for _ in range(3000)]
    expected = [f"${amount:,.2f}" for amount in amounts]
    assert evaluate(display.dollars, [*amounts, None], "double") == [*expected, "$nan"]


def test_first_and_last_decade_buckets_are_unbounded(evaluate):
    cases = {
        None: "Unknown",
        -3: "Pre-1970s",
        1969: "Pre-1970s",
        1970: "1970s",
        9999: "2020s",
    }
    assert evaluate(display.decade, cases, "int") == list(cases.values())


def test_clean_text_detects_null_markers_before_trimming(evaluate):
    cases = {
        "NA": None,
        " NA ": "NA",
        " None ": None,
        "\xa0\t": None,
        "\u3000 0 7\n": "0 7",
    }
    assert evaluate(text.clean_text, cases, "string") == list(cases.values())


def test_whitespace_includes_all_unicode_separators():
    separators = {
        c for c in map(chr, range(0x10000)) if unicodedata.category(c).startswith("Z")
    }
    assert set(text.WHITESPACE) == separators | set("\t\n\v\f\r\x85")


def test_folding_ignores_only_case_and_accents(evaluate):
    equivalent = ["Café Việt", "CAFE VIET", "cafe\u0301 vie\u0323\u0302t"]
    different = ["Cafe Viet ", "Cafe\xa0Viet", "Cafe Viet.", "Cafe\u200b Viet"]
    assert set(evaluate(text.fold_case_and_accents, equivalent, "string")) == {
        "CAFE VIET"
    }
    folded = evaluate(text.fold_case_and_accents, different, "string")
    assert folded == [title.upper() for title in different]


def test_plain_form_keeps_only_letters_and_digits(evaluate):
    cases = {"1, Élm St.": "1élmst", "E\u0301lm": "elm", " -½ ": None, None: None}
    assert evaluate(text.plain_form, cases, "string") == list(cases.values())
