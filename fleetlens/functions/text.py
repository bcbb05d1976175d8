"""Text helpers: the decimal-number grammar, topic tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as understood by payload and line parsing:
# space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WS = " \t\n\x0b\f\r"

# Characters a decimal number may hold. Restricted to these, Spark's cast to
# double accepts exactly the grammar: optional sign, digits with an optional
# point (digits on at least one side), optional exponent. Other characters
# (letters of inf/nan, hex markers, type suffixes, non-ASCII digits, commas)
# are rejected before the cast.
DECIMAL_CHARS = "0123456789.eE+-"

# Characters of epoch milliseconds: an optional minus and decimal digits.
INTEGER_CHARS = "0123456789-"

# Largest magnitude of epoch milliseconds that a timestamp can hold.
MAX_EPOCH_MS = 9223372036854775


def _made_of(text: Column, chars: str) -> Column:
    """True for characters of ``chars`` alone, with white space around them.

    One match costs less than to trim the text and look for other characters in it.
    """
    return text.rlike(f"^[{ASCII_WS}]*[{chars}]+[{ASCII_WS}]*\\z")


def parse_decimal(text: Column) -> Column:
    """The value of a trimmed finite decimal number, else null.

    ``text`` must already be valid UTF-8 text. Numbers that overflow to an
    infinity are rejected, like any other non-finite value.
    """
    value = text.try_cast("double")
    return F.when(_made_of(text, DECIMAL_CHARS) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_epoch_ms(text: Column) -> Column:
    """Epoch milliseconds from trimmed ``-?digits`` text that fits a timestamp."""
    ms = text.try_cast("long")
    return F.when(_made_of(text, INTEGER_CHARS) & (F.abs(ms) <= F.lit(MAX_EPOCH_MS)), ms)


def utf8_text(binary: Column) -> Column:
    """Binary payload as text when it is valid UTF-8, else null."""
    text = binary.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def token(tokens: Column, index: int) -> Column:
    """Token ``index`` (0-based) of a split array, null when missing."""
    return F.get(tokens, index)
