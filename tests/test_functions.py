"""Column helpers: number grammar, rounding, formatting and packed bytes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import binary, numbers, text


@pytest.mark.parametrize("raw,expected", [
    ("701", 701.0), (" 12.5\t", 12.5), ("+3", 3.0), ("-0.25", -0.25), ("1.", 1.0),
    (".5", 0.5), ("1e3", 1000.0), ("2E-2", 0.02), ("40.75\r", 40.75),
    ("", None), ("  ", None), ("nan", None), ("inf", None), ("1e999", None), ("1,5", None),
    ("0x1F", None), ("12abc", None), ("1.5d", None), ("١٢", None), (".", None), ("e5", None),
    ("1 2", None),
])
def test_parse_decimal(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(
        text.parse_decimal(F.col("s")).alias("v")).first().v
    assert got == expected


@pytest.mark.parametrize("raw,expected", [
    ("1777949847929", 1777949847929), (" 1000 ", 1000), ("-5", -5), ("", None),
    ("1777…0.0", None), ("1.5", None), ("+5", None), ("99999999999999999999", None),
])
def test_parse_epoch_ms(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(
        text.parse_epoch_ms(F.col("s")).alias("v")).first().v
    assert got == expected


def test_invalid_utf8_is_not_text(spark):
    # Deliberately corrupted payload bytes, made up for the test.
    rows = [(b"\xff\xfe12",), (b"12",)]
    got = [r.t for r in spark.createDataFrame(rows, "b binary").select(
        text.utf8_text(F.col("b")).alias("t")).collect()]
    assert got == [None, "12"]


@pytest.mark.parametrize("value,fixed,short", [
    (2.675, "2.68", "2.68"), (-0.001, "-0.00", "0.0"), (20.0, "20.00", "20.0"),
    (19.4, "19.40", "19.4"), (101340.79, "101340.79", "101340.79"), (0.125, "0.13", "0.13"),
    (-2.675, "-2.68", "-2.68"), (1234567.891, "1234567.89", "1234567.89"),
])
def test_rounding_and_formats(spark, value, fixed, short):
    row = spark.createDataFrame([(value,)], "v double").select(
        numbers.fixed2(F.col("v")).alias("f"),
        numbers.short_decimal(numbers.round2(F.col("v"))).alias("s")).first()
    assert row.f == fixed
    assert row.s == short


def test_exact_mean_keeps_ties(spark):
    df = spark.createDataFrame([(20.12,), (20.13,)], "v double")
    row = df.agg(*numbers.mean_parts(F.col("v"))).select(
        numbers.fixed2(numbers.exact_mean()).alias("m")).first()
    assert row.m == "20.13"


def test_mean_of_values_beyond_decimals_falls_back(spark):
    df = spark.createDataFrame([(1e30,), (3e30,)], "v double")
    row = df.agg(*numbers.mean_parts(F.col("v"))).select(numbers.exact_mean().alias("m")).first()
    assert row.m == 2e30


def test_integer_text_truncates(spark):
    got = [r.t for r in spark.createDataFrame([(5.9,), (-5.9,), (701.0,)], "v double").select(
        numbers.integer_text(F.col("v")).alias("t")).collect()]
    assert got == ["5", "-5", "701"]


def test_packed_integers(spark):
    df = spark.createDataFrame([(bytes.fromhex("0078E803FFFF"),)], "b binary")
    h = F.hex(F.col("b"))
    row = df.select(binary.uint_be(h, 0, 2).alias("be"), binary.uint_le16(h, 2).alias("le"),
                    binary.signed(binary.uint_be(h, 4, 2), 16).alias("s"),
                    binary.byte_at(F.col("b"), 1).alias("b1")).first()
    assert (row.be, row.le, row.s, row.b1) == (120, 1000, -1, 0x78)
    assert not math.isnan(row.be)
