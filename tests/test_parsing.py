"""Tests for the column parsers against Python's standard parsers, using synthetic edge cases."""

import datetime
import decimal
import random
import re
import sys

import pytest
from pyspark.sql import functions as F

from orderloom.functions.parsing import (
    NEGATIVE_SENTINEL,
    normalize_digits,
    parse_date,
    parse_integer,
    parse_money,
)
from orderloom.functions.text import WHITESPACE_CHARS, clean_text
from tests.odd_tables import EDGE_CASE_AMOUNTS, EDGE_CASE_DATES, EDGE_CASE_INTEGERS


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in set(texts)], "text string")
    is_numeric_parser = column_fn in (parse_integer, parse_money)
    input_col = normalize_digits(F.col("text")) if is_numeric_parser else F.col("text")
    return dict(
        df.withColumn("cell", input_col)
        .select("text", column_fn(F.col("cell")))
        .collect()
    )


def generate_random_strings(fragments, count=6000, longest=6):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def parse_reference_integer(text):
    try:
        number = int(text)
    except ValueError:
        return None
    return max(number, NEGATIVE_SENTINEL) if number < 2**31 else None


def parse_reference_money(text):
    with decimal.localcontext(prec=200, traps=[]):
        number = decimal.Decimal(text)
        if number.is_nan() or number >= decimal.Decimal("9999999999.995"):
            return None
        if number < 0:
            return NEGATIVE_SENTINEL
        return number.quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)


def parse_reference_date(text):
    pattern = r"\d{4}(-\d\d-\d\d|\d{4}|-W\d\d(-\d)?|W\d\d\d?)"
    try:
        return (
            datetime.date.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def test_whitespace_chars_match_python_isspace():
    assert WHITESPACE_CHARS == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_trimming_matches_python(spark):
    texts = generate_random_strings(
        [
            *WHITESPACE_CHARS,
            "a",
            "b",
            "~",
            "!",
            "\x00",
            "\x7f",
            "\xe9",
            "\N{ZERO WIDTH SPACE}",
        ]
    )
    assert apply_to_texts(spark, clean_text, texts) == {
        text: text.strip() for text in texts
    }


def test_clean_text_converts_null_to_empty_string(spark):
    assert apply_to_texts(spark, clean_text, [None]) == {None: ""}


def test_integers_match_python(spark):
    texts = EDGE_CASE_INTEGERS + generate_random_strings(
        [*"00127_+-.e", "\N{THAI DIGIT FOUR}", "21474836"]
    )
    assert apply_to_texts(spark, parse_integer, texts) == {
        text: parse_reference_integer(text) for text in texts
    }


def test_money_matches_python(spark):
    fragments = [*"00459_+-..eE", "\N{THAI DIGIT FOUR}", "99999", "inf", "e-"]
    texts = EDGE_CASE_AMOUNTS + generate_random_strings(
        fragments, count=20_000, longest=7
    )
    assert apply_to_texts(spark, parse_money, texts) == {
        text: parse_reference_money(text) for text in texts
    }


def test_dates_match_python(spark):
    years = ["0000", "0001", "1582", "1900", "2020", "2024", "2025", "2026", "9999"]
    days = [
        f"{y}-{m:02}-{d:02}"
        for y in years
        for m in range(14)
        for d in (0, 1, 28, 29, 31, 32)
    ]
    weeks = [f"{y}-W{week:02}" for y in years for week in (0, 1, 2, 41, 52, 53, 54, 99)]
    texts = days + weeks + [f"{week}-{day}" for week in weeks for day in range(9)]
    texts += [
        text.replace("-", "", count) for text in texts for count in (1, 2)
    ] + EDGE_CASE_DATES
    assert apply_to_texts(spark, parse_date, texts) == {
        text: parse_reference_date(text) for text in texts
    }


def test_parse_money_handles_extreme_exponents_and_long_digit_strings(spark):
    expected = {
        "1e-999999999": 0,
        "1e-" + "9" * 400: 0,
        "0e" + "9" * 400: 0,
        "1e999999999": None,
        "-1e" + "9" * 400: NEGATIVE_SENTINEL,
        "1e" + "0" * 400 + "2": 100,
        "0" * 20_000 + "1.5": decimal.Decimal("1.50"),
        "0." + "3" * 20_000: decimal.Decimal("0.33"),
    }
    assert apply_to_texts(spark, parse_money, expected) == expected


@pytest.mark.parametrize("parser", [parse_date, parse_integer, parse_money])
def test_very_long_cells_do_not_cause_stack_overflow(spark, parser):
    assert set(
        apply_to_texts(spark, parser, ["1_" * 50_000 + "1", "x" * 100_000]).values()
    ) == {None}
