"""Parse trimmed strings into dates, integers and decimal amounts without raising on bad input.

Spark's casts are too lenient for some inputs (`2026-7-1`, `1.5d`) and too strict for others
(`1_000`, week dates), so each parser validates the format first. The common format takes a fast
path of one regex match and one cast. Other values use a fallback that evaluates the input many
times, so pass a column precomputed with `normalize_digits` rather than an expensive expression.
"""

import functools
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schemas import UNIT_MONEY

# Sentinel for all negative numbers, since the storage type cannot represent some (-0.001, -1e99).
NEGATIVE_SENTINEL = -1

_DASHED_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_WEEK_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-?)W[0-9]{2}(\1[1-7])?\z"

_SIMPLE_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:_[0-9]++)*+\z"

_SIMPLE_MONEY_PATTERN = r"\A[0-9]{1,10}(?:\.[0-9]{1,2})?\z"
_MONEY_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_NEGATIVE_INFINITY_PATTERN = r"(?i)\A-inf(?:inity)?\z"

_NEGATIVE_NUMBER_PATTERN = r"\A-[0._]*+[1-9]"


def normalize_digits(text: Column) -> Column:
    """Convert Unicode decimal digits to ASCII 0-9, the only digits the parsers accept."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(
        F.translate(text, *_build_digit_translation())
    )


def parse_date(text: Column) -> Column:
    """Parse a dashed or compact ISO 8601 calendar or week date (years 1-9999); null if invalid."""
    return F.when(text.rlike(_DASHED_DATE_PATTERN), text.try_cast("date")).otherwise(
        _parse_date_fallback(text)
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and single underscores between digits.

    Return `NEGATIVE_SENTINEL` for negative numbers and null for malformed or overflowing values.
    """
    return F.when(text.rlike(_SIMPLE_INTEGER_PATTERN), text.try_cast("int")).otherwise(
        _parse_integer_fallback(text)
    )


def parse_money(text: Column) -> Column:
    """Parse a monetary amount, rounding half up to cents.

    Return `NEGATIVE_SENTINEL` for negative numbers and null for malformed or overflowing values.
    A sign, decimal point and exponent are allowed, as are underscores in any position. The sign is
    checked before rounding, so -0.001 is negative.
    """
    return F.when(
        text.rlike(_SIMPLE_MONEY_PATTERN), text.try_cast(UNIT_MONEY)
    ).otherwise(_parse_money_fallback(_without(text, "_")))


def _parse_date_fallback(text: Column) -> Column:
    compact_date = F.regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3").try_cast(
        "date"
    )
    # Default to Monday when the weekday is omitted.
    week_and_day = F.rpad(_without(text, "-"), len("YYYYWwwD"), "1")
    return F.when(text.rlike(_COMPACT_DATE_PATTERN), compact_date).when(
        text.rlike(_WEEK_DATE_PATTERN), _parse_week_date(week_and_day)
    )


def _parse_week_date(text: Column) -> Column:
    """Parse a YYYYWwwD week date, returning null if the week does not exist in that year."""
    year, week, day = (
        text.substr(*span).cast("int") for span in ((1, 4), (6, 2), (8, 1))
    )
    first_week_anchor = F.make_date(year, F.lit(1), F.lit(4))
    date = F.date_add(
        first_week_anchor, (week - 1) * 7 + (day - 1) - F.weekday(first_week_anchor)
    )
    return F.when((F.weekofyear(date) == week) & (F.year(date) <= 9999), date)


def _parse_integer_fallback(text: Column) -> Column:
    value = F.when(text.rlike(_NEGATIVE_NUMBER_PATTERN), NEGATIVE_SENTINEL).otherwise(
        _without(text, "_").try_cast("int")
    )
    return F.when(text.rlike(_INTEGER_PATTERN), value)


def _parse_money_fallback(text: Column) -> Column:
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _MONEY_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = F.length(
        F.regexp_replace(F.concat(integer_part, fraction), r"\A0++", "")
    )
    exponent_value = F.when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    # Check the magnitude first so extreme exponents such as 1e-999999999 never reach the cast.
    integer_digits = significant_digits - F.length(fraction) + exponent_value
    return (
        F.when(text.rlike(_NEGATIVE_INFINITY_PATTERN), NEGATIVE_SENTINEL)
        .when(~text.rlike(_MONEY_PATTERN), None)
        .when(text.rlike(_NEGATIVE_NUMBER_PATTERN), NEGATIVE_SENTINEL)
        .when((significant_digits == 0) | (integer_digits < -UNIT_MONEY.scale), 0)
        .when(
            integer_digits <= UNIT_MONEY.precision - UNIT_MONEY.scale,
            text.try_cast(UNIT_MONEY),
        )
    )


def _without(text: Column, character: str) -> Column:
    return F.replace(text, F.lit(character), F.lit(""))


@functools.cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents, for `F.translate`."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1))))
    return digits, "".join(str(int(digit)) for digit in digits)
