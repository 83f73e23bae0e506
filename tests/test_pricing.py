"""Price benchmarks against the plain median of the other listings, and the split of absurd prices."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import columns as C
from lodgeflow.plans import pricing
from lodgeflow.plans.warehouse import ListingWarehouse

MAY = dt.date(2020, 5, 1)
CLEAN = "listing_id long, scraped_date date, price decimal(18,2), listing_neighbourhood string, room_type string, accommodates int, has_availability boolean"


def _benchmark(spark, rows) -> dict:
    found = pricing.listing_price_benchmark(spark.createDataFrame(rows, CLEAN)).collect()
    return {(r["listing_id"], r["month_start"]): (r["comparable"], r["median_price"], r["gap_pct"]) for r in found}


@pytest.mark.parametrize("seed", range(3))
def test_medians_leave_out_the_listing_itself(spark, seed):
    draw = random.Random(seed)
    rows = [(i, MAY, Decimal(draw.choice((0, 5, 5, 7, 100, 12345))) / 4, draw.choice((" Bondi", "BONDI ", None)), draw.choice(("Room", None)), draw.choice((2, None)), True)
            for i in range(60)]
    kind = {r[0]: (r[3] and r[3].strip().lower(), r[4], r[5]) for r in rows}
    expected = {}
    for row in rows:
        others = [o[2] for o in rows if o[0] != row[0] and kind[o[0]] == kind[row[0]]]
        median = statistics.median(others) if others else None
        gap = (100 * (row[2] - median) / median).quantize(Decimal("0.01"), ROUND_HALF_UP) if median else None
        expected[row[0], MAY] = (len(others), median, gap)
    assert _benchmark(spark, rows) == expected


def test_one_row_of_a_listing_counts_per_month(spark):
    rows = [(1, dt.date(2020, 5, 3), Decimal(50), "a", "r", 1, True), (1, dt.date(2020, 5, 9), Decimal(10), "a", "r", 1, True), (1, dt.date(2020, 5, 9), Decimal(20), "a", "r", 1, True),
            (2, dt.date(2020, 5, 1), Decimal(40), "a", "r", 1, True), (3, MAY, Decimal(1), "a", "r", 1, False), (4, MAY, None, "a", "r", 1, True), (None, MAY, Decimal(1), "a", "r", 1, True),
            (5, dt.date(2020, 6, 1), Decimal(40), "a", "r", 1, True)]
    assert _benchmark(spark, rows) == {(1, MAY): (1, 40, -50), (2, MAY): (1, 20, 100), (5, dt.date(2020, 6, 1)): (0, None, None)}


def test_outliers_and_the_rest_add_up_to_the_fact(spark, odd, scratch):
    fact = ListingWarehouse.from_folder(spark, odd, as_of="2021-09-30").fact
    kept, outliers = pricing.quarantine_price_outliers(fact, f"{scratch}/prices")
    stored = Counter(map(tuple, kept.collect())) + Counter(map(tuple, outliers.select(fact.columns).collect()))
    assert stored == Counter(map(tuple, fact.collect())) and outliers.count() > 0
    again, _ = pricing.quarantine_price_outliers(fact.orderBy(F.rand(1)), f"{scratch}/again")
    assert again.count() == fact.count() - outliers.count()


def test_outliers_lie_far_from_the_listings_own_median(spark):
    def rows(listing, *prices):
        return [(listing, dt.date(2020, m + 1, 1), p if p is None else Decimal(p)) for m, p in enumerate(prices)]

    made = rows(1, 10, 10, 11, 100, 101) + rows(2, 10, 1000) + rows(3, 10, 10, 10, 100, 1, "1.01", 0, -4, None) + rows(None, 5, 0) + rows(1, 10, 10)
    found = pricing.with_price_outliers(spark.createDataFrame(made, "listing_id long, month_start date, price decimal(18,2)"))
    outliers = sorted((r["listing_id"], r["price"], r["typical_price"]) for r in found.where("outlier").collect())
    typical = statistics.median(map(Decimal, (10, 10, 10, 100, 1, "1.01")))
    assert outliers == [(3, -4, typical), (3, 0, typical), (3, 1, typical), (3, 100, typical)] and found.count() == len(made)


def test_huge_prices_have_a_change(spark):
    made = spark.createDataFrame([(Decimal("4000000000000.00"), Decimal("100.00")), (Decimal(1), Decimal("9999999999999999.99")), (Decimal(9999999999999999), Decimal("0.01"))],
                                 "price decimal(18,2), before decimal(18,2)")
    assert [r[0] for r in made.select(C.pct_change(F.col("price"), F.col("before"))).collect()] == [None, -100, None]
