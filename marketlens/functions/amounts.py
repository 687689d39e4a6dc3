"""Parsing measure text into numbers, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.schemas import MONEY

# One number between white space; the first group holds it.
_PLAIN_DECIMAL = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
_PLAIN_INTEGER = r"(?U)^\s*([+-]?[0-9]+)\s*$"


def _number(text: Column, pattern: str, dtype: str) -> Column:
    """The number that ``text`` consists of, else null. ``text`` is worked out and searched once."""
    return F.regexp_extract(text, pattern, 1).try_cast(dtype)


def normalise_localised(text: Column) -> Column:
    """Localised amount text rewritten with '.' as the decimal mark.

    U+2212 becomes '-', U+202F and U+00A0 are removed. If the text holds both
    ',' and '.', commas are thousands separators and are dropped; otherwise a
    comma is the decimal mark.
    """
    t = F.translate(text, "\u2212\u202f\u00a0", "-")
    return F.when(t.contains(",") & t.contains("."), F.replace(t, F.lit(","), F.lit(""))) \
        .otherwise(F.replace(t, F.lit(","), F.lit(".")))


def parse_localised_amount(text: Column, dtype: str = MONEY) -> Column:
    """Settlement amount text -> decimal, rounded half away from zero.

    Null for null or empty text and for anything that is not, after
    normalisation, an optionally signed plain decimal number.
    """
    return _number(normalise_localised(text), _PLAIN_DECIMAL, dtype)


def parse_plain_decimal(text: Column, dtype: str = MONEY) -> Column:
    """Ad money text with '.' decimals -> decimal; anything else null."""
    return _number(text, _PLAIN_DECIMAL, dtype)


def parse_integer(text: Column) -> Column:
    """Ad count text -> bigint; anything else (decimals, commas) null."""
    return _number(text, _PLAIN_INTEGER, "bigint")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the divisor is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
