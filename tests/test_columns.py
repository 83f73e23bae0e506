"""Parsing rules of file text, on hand-built rows including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lodgeflow.functions import columns as C
from lodgeflow.functions.conform import typed_listing_columns


def test_dates_iso_then_day_first(spark):
    rows = [("2020-05-11",), ("5/3/2020",), ("31/02/2020",), ("",), ("NaT",), (" 2019-07-07 ",), (None,),
            ("07/07/2019",), ("2019-7-7",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(C.parse_date("s")).collect()]
    assert got == [dt.date(2020, 5, 11), dt.date(2020, 3, 5), None, None, None, dt.date(2019, 7, 7), None,
                   dt.date(2019, 7, 7), None]


def test_missing_spellings_become_null(spark):
    rows = [("NaN",), ("NaT",), ("NA",), ("N/A",), ("   ",), ("nan",), (" Bob ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(C.clean_text("s")).collect()]
    assert got == [None, None, None, None, None, "nan", " Bob "]


def test_flags_any_case(spark):
    rows = [("t",), ("TRUE",), ("f",), ("False",), ("yes",), (" t ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(C.parse_flag("s")).collect()]
    assert got == [True, True, False, False, None, None, None]


def test_scrape_id_whole_numbers(spark):
    rows = [("2.02005E+13",), ("20200520001414",), ("2.5",), ("junk",), (None,)]
    df = spark.createDataFrame(rows, "scrape_id string")
    got = [r[0] for r in df.select(typed_listing_columns(df)[1]).collect()]
    assert got == [20200500000000, 20200520001414, None, None, None]


def test_prices_round_half_away_from_zero_and_drop_nan(spark):
    rows = [(2.675,), (-2.675,), (float("nan"),), (1e30,), (None,)]
    df = spark.createDataFrame(rows, "price double")
    got = [r[0] for r in df.select(typed_listing_columns(df)[12]).collect()]
    assert got == [Decimal("2.68"), Decimal("-2.68"), None, None, None]


def test_surrogate_key_writes_null_parts(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 5, 1)), (None, dt.date(2020, 5, 1))], "a bigint, d date")
    got = [r[0] for r in df.select(C.surrogate_key("a", "d")).collect()]
    import hashlib
    assert got == [hashlib.md5(b"1-2020-05-01").hexdigest(), hashlib.md5(b"_null_-2020-05-01").hexdigest()]


def test_census_code_strips_prefix_letters(spark):
    df = spark.createDataFrame([("LGA10050",), ("10050",), ("GAL7",)], "c string")
    assert [r[0] for r in df.select(C.census_code("c")).collect()] == ["10050", "10050", "7"]


def test_percent_and_change_guards(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (2, None)], "a bigint, b bigint")
    got = [tuple(r) for r in df.select(C.percent(F.col("a"), F.col("b")), C.pct_change(F.col("a"), F.col("b"))).collect()]
    assert got == [(Decimal("33.33"), Decimal("-66.67")), (None, None), (None, None)]
