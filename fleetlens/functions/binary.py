"""Integer fields packed in register bytes.

Bytes are read through their hexadecimal text, which Spark evaluates in
generated code without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_digits(data: Column) -> Column:
    """Upper-case hexadecimal text of a binary value, two digits per byte."""
    return F.hex(data)


def uint_be(hex_text: Column, offset: int, size: int) -> Column:
    """Unsigned big-endian integer of ``size`` bytes starting at byte ``offset``."""
    digits = F.substring(hex_text, 2 * offset + 1, 2 * size)
    return F.conv(digits, 16, 10).cast("long")


def uint_le16(hex_text: Column, offset: int) -> Column:
    """Unsigned little-endian 16-bit word starting at byte ``offset``."""
    low = F.substring(hex_text, 2 * offset + 1, 2)
    high = F.substring(hex_text, 2 * offset + 3, 2)
    return F.conv(F.concat(high, low), 16, 10).cast("long")


def signed(value: Column, bits: int) -> Column:
    """Two's-complement reading of an unsigned ``bits``-wide integer."""
    return F.when(value >= F.lit(1 << (bits - 1)), value - F.lit(1 << bits)).otherwise(value)


def byte_at(data: Column, index: int) -> Column:
    """Unsigned value of byte ``index`` (0-based) of a binary value."""
    return F.conv(F.hex(F.substring(data, index + 1, 1)), 16, 10).cast("int")
