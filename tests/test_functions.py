"""Scalar expressions: missing-value tokens, title case, dates, rounding and labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date_lenient, parse_date_strict, pattern_regex
from ledgerline.functions.labels import dollars_label, millions_label, signed_percent_label, signed_whole_percent_label
from ledgerline.functions.numeric import round_half_even
from ledgerline.functions.text import null_if_token, title_case
from ledgerline.schema import NULL_TOKENS


def one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_title_case_matches_word_rule(spark):
    got = one(spark, ["north", "SOUTH", "East", "west", "Central"], title_case("x"))
    assert got == ["North", "South", "East", "West", "Central"]
    got = one(spark, ["mid-west", "o'hare", "a1b", "north-east", "ÓPTICA señora", "", None], title_case("x"))
    assert got == ["Mid-West", "O'Hare", "A1B", "North-East", "Óptica Señora", "", None]


def test_title_case_column_form_agrees(spark):
    values = ["mid-west", "o'hare", "a1b", "x  y", None]
    assert one(spark, values, title_case(F.col("x"))) == one(spark, values, title_case("x"))


def test_title_case_law_case_insensitive(spark):
    values = ["nOrTh-EaSt", "south", "SOUTH", "o'HARE"]
    a = one(spark, values, title_case("x"))
    b = one(spark, [v.lower() for v in values], title_case("x"))
    c = one(spark, [v.upper() for v in values], title_case("x"))
    assert a == b == c


def test_null_tokens_exact_match_only(spark):
    values = NULL_TOKENS + [" NA", "na ", "Null", "value"]
    got = one(spark, values, null_if_token(F.col("x")))
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == [" NA", "na ", "Null", "value"]


def test_pattern_regex():
    assert pattern_regex("d/M/yyyy") == r"^\d{1,2}/\d{1,2}/\d{4}$"
    assert pattern_regex("yyyy-M-d") == r"^\d{4}\-\d{1,2}\-\d{1,2}$"


def test_lenient_retail_dates(spark):
    values = ["5/3/2021", "31/02/2021", "2021-03-05", "05/03/21", "03/25/2023", "03/05/2023", "5/3/2023 ", "NULL", None]
    got = one(spark, values, parse_date_lenient("x", "d/M/yyyy"))
    assert got == [dt.date(2021, 3, 5), None, None, None, None, dt.date(2023, 5, 3), None, None, None]


def test_strict_dates_pass_tokens_and_fail_on_garbage(spark):
    got = one(spark, ["2023-1-5", "2023-12-31", "NaN", "", None], parse_date_strict("x", "yyyy-M-d"))
    assert got == [dt.date(2023, 1, 5), dt.date(2023, 12, 31), None, None, None]
    with pytest.raises(Exception, match="malformed"):
        one(spark, ["2023-001-05"], parse_date_strict("x", "yyyy-M-d"))
    with pytest.raises(Exception, match="malformed"):
        one(spark, ["2023-02-31"], parse_date_strict("x", "yyyy-M-d"))


def test_half_cents_round_to_even(spark):
    got = one(spark, [0.125, 0.545, 1.015, 2.675, -0.125, 1195011.985, 1132339.975, float("inf"), None], round_half_even(F.col("x"), 2), "double")
    assert got == [0.12, 0.54, 1.02, 2.68, -0.12, 1195011.98, 1132339.98, float("inf"), None]


def test_labels(spark):
    assert one(spark, [1234567.0, 125000.0], millions_label(F.col("x"), 2), "double") == ["$1.23M", "$0.12M"]
    assert one(spark, [1234.5, 1235.5, 999.4], dollars_label(F.col("x")), "double") == ["$1,234", "$1,236", "$999"]
    assert one(spark, [23.0, -3.2, 0.0], signed_percent_label(F.col("x")), "double") == ["+23.0%", "-3.2%", "+0.0%"]
    assert one(spark, [23.4, -3.2, -0.4, 0.5], signed_whole_percent_label(F.col("x")), "double") == ["+23%", "-3%", "+0%", "+0%"]
