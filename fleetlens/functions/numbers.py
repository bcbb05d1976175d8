"""Rounding and number formatting used in published payloads.

Spark rounds a double from its shortest decimal text (2.675 rounds to 2.68),
which is the rule all payloads follow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column) -> Column:
    """Round half up to two places, from the value's shortest decimal text."""
    return F.round(col, 2)


def fixed2(col: Column) -> Column:
    """Exactly two decimals, half up from the shortest decimal text, sign kept.

    ``-0.001`` gives ``-0.00``; no grouping separators and no exponent.
    """
    return F.format_string("%.2f", col)


def short_decimal(col: Column) -> Column:
    """A value already rounded to two places, written in its shortest form.

    At least one fractional digit, no exponent: ``20.0``, ``19.4``,
    ``101340.79``.
    """
    text = col.cast("decimal(38,2)").cast("string")
    return F.regexp_replace(text, "(\\.[0-9])0$", "$1")


def integer_text(col: Column) -> Column:
    """The value truncated toward zero, in plain decimal."""
    return col.try_cast("long").cast("string")


def is_finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


# Exact sums: values enter as decimals of their shortest text, so a mean of
# two-decimal readings is exact and ties such as 20.125 round as written.
EXACT_SUM_TYPE = "decimal(30,10)"


def exact_value(col: Column) -> Column:
    """A double as the decimal of its shortest text; null when it does not fit whole."""
    exact = col.try_cast(EXACT_SUM_TYPE)
    return F.when(exact.cast("double") == col, exact)


def mean_parts(col: Column, prefix: str = "_m", frame=None) -> list[Column]:
    """Aggregates from which ``exact_mean`` is computed (mergeable partials),
    optionally over a window ``frame``."""
    exact = exact_value(col)
    parts = {"sx": F.sum(exact), "nx": F.count(exact), "sd": F.sum(col), "n": F.count(col)}
    if frame is not None:
        parts = {k: v.over(frame) for k, v in parts.items()}
    return [v.alias(f"{prefix}_{k}") for k, v in parts.items()]


def merge_mean_parts(prefix: str = "_m") -> list[Column]:
    """Merge partials of ``mean_parts`` (sums of sums and of counts)."""
    return [F.sum(f"{prefix}_{p}").alias(f"{prefix}_{p}") for p in ("sx", "nx", "sd", "n")]


def exact_mean(prefix: str = "_m") -> Column:
    """Mean from ``mean_parts``: the exact decimal mean as the nearest double
    when every value fits the decimal type, else the double mean."""
    sx, nx, sd, n = (F.col(f"{prefix}_{p}") for p in ("sx", "nx", "sd", "n"))
    exact = (sx.try_cast("decimal(38,18)") / nx.cast("decimal(20,0)")).cast("double")
    approx = sd / n
    return F.when(nx == n, F.coalesce(exact, approx)).otherwise(approx)
