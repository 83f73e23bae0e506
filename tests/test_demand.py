"""Forecasts of booked nights and the superhost effect, on small panels and on the sample tables."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import demand
from lodgeflow.plans.warehouse import ListingWarehouse


def _month(number: int) -> dt.date:
    return dt.date(2020 + (number - 1) // 12, (number - 1) % 12 + 1, 1)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_forecasts_are_about_as_good_as_the_latest_month_or_better(spark, data_root, tables):
    nights = demand.area_nights(ListingWarehouse.from_folder(spark, f"{data_root}/{tables}").clean).cache()
    for last in ("2021-03-01", "2021-01-01"):
        rows = demand.nights_forecast(nights, last).collect()
        known = [r for r in rows if r["actual_nights"] is not None]
        error, naive = (sum(abs(r[c] - r["actual_nights"]) for r in known) for c in ("forecast_nights", "naive_nights"))
        assert known and error <= 1.1 * naive and all(r["forecast_nights"] >= 0 for r in rows)
    nights.unpersist()


def test_later_months_change_no_forecast(spark):
    made = [("A", _month(m), 100 + 10 * (m % 3)) for m in range(1, 16)] + [("B", _month(3), 7), ("C", _month(14), 5), ("D", _month(9), 0)]
    nights = spark.createDataFrame(made, "area string, month_start date, nights long")
    forecast = demand.nights_forecast(nights, _month(12)).collect()
    earlier = demand.nights_forecast(nights.where(F.col("month_start") <= _month(12)), _month(12)).collect()
    assert sorted((r["area"], r["month_start"], r["naive_nights"], r["forecast_nights"]) for r in forecast) \
        == sorted((r["area"], r["month_start"], r["naive_nights"], r["forecast_nights"]) for r in earlier)
    assert {(r["area"], r["month_start"]): r["actual_nights"] for r in forecast} \
        == {(area, _month(m)): dict.fromkeys((13, 14, 15), None).get(m) if area != "A" else 100 + 10 * (m % 3) for area in "ABD" for m in (13, 14, 15)}
    assert demand.nights_forecast(nights.limit(0), _month(12)).collect() == []


def test_effect_equals_a_panel_worked_out_by_hand(spark):
    # (host, month, nights) of active rows; host 9 is the rest of the market.
    rows = [(1, 1, 10), (1, 2, 20), (1, 2, 20), (1, 4, 0), (1, 5, 30), (1, 9, 30), (2, 3, 5), (2, 6, 9), (3, 5, 8)] + [(9, m, 12) for m in range(1, 10)]
    fact = spark.createDataFrame([(h, _month(m), n, True) for h, m, n in rows] + [(1, _month(5), 0, False), (1, _month(2), 0, None)],
                                 "host_id long, month_start date, stays_in_month int, has_availability boolean")
    usual = {m: statistics.mean(n for _, x, n in rows if x == m) for m in range(1, 10)}

    def mean(host, months):
        return statistics.mean(n - usual[m] for h, m, n in rows if h == host and m in months)

    changes = [(1, dt.date(2020, 4, 17), False, True), (2, dt.date(2020, 4, 1), False, True), (3, dt.date(2020, 4, 1), False, True), (1, dt.date(2020, 6, 30), True, False)]
    found = {r["to_flag"]: tuple(r)[2:] for r in demand.superhost_effect(spark.createDataFrame(changes, "host_id long, changed_on date, from_flag boolean, to_flag boolean"), fact).collect()}
    before, after = [mean(1, (1, 2, 3)), mean(2, (1, 2, 3))], [mean(1, (5, 6, 7)), mean(2, (5, 6, 7))]
    change = [a - b for a, b in zip(after, before)]
    assert found[True] == pytest.approx((2, statistics.mean(before), statistics.mean(after), statistics.mean(change), statistics.stdev(change) / 2 ** 0.5))
    only = mean(1, (3, 4, 5)), mean(1, (7, 8, 9))
    assert found[False][:4] == pytest.approx((1, *only, only[1] - only[0])) and found[False][4] is None
