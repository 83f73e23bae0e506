"""Audits that must find planted faults, and the split of listings between training and test."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from lodgeflow.plans import audits, bronze, models

HISTORY = "k long, valid_from date, valid_to date"


def _day(n: int) -> dt.date:
    return dt.date(2021, 1, n)


def test_versions_without_duration_overlap_nothing(spark):
    rows = [(1, _day(5), _day(5)), (1, _day(5), None), (2, _day(1), _day(9)), (2, _day(4), None), (3, _day(1), _day(2))]
    found = audits.history_integrity(spark.createDataFrame(rows, HISTORY), "k", "planted").first()
    assert found == ("planted", 5, 3, 1, 1, False)


def test_failing_rows_are_those_that_break_the_check(spark):
    hosts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "host_id long, host_name string")
    wh = SimpleNamespace(clean=hosts, dim_hosts=hosts, dim_location=hosts, dim_property=hosts, dim_roomtype=hosts)
    assert [r.host_name for r in audits.failing_rows(wh, "dim_hosts", "host_id", "not_null").collect()] == ["d"]
    assert [r.host_id for r in audits.failing_rows(wh, "dim_hosts", "host_id", "unique").collect()] == [1]


def test_bronze_suburbs_keep_every_row(spark):
    rows = [("CITY", "ALBION"), ("CITY", "ALBION"), (None, "BONDI")]
    out = bronze.bronze_lga_suburb(spark.createDataFrame(rows, "lga_name string, suburb_name string"))
    assert sorted(((r.lga_name, r.suburb_name) for r in out.collect()), key=str) == sorted(rows, key=str)


def test_a_listing_is_either_trained_on_or_held_out(spark):
    rows = spark.range(3000).selectExpr("id % 1000 AS listing_id", "id AS month")
    train, test = ({r.listing_id for r in part.collect()} for part in models.split_by_listing(rows))
    assert not train & test and len(train | test) == 1000 and 130 < len(test) < 270
