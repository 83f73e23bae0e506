"""Mart KPIs on a hand-built group with a missing month, in both rate modes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

from lodgeflow.plans import marts

COLS = ("listing_neighbourhood string, property_type string, room_type string, accommodates int, "
        "month_start date, listing_id int, host_id bigint, host_is_superhost boolean, has_availability boolean, "
        "price decimal(18,2), review_scores_rating decimal(18,2), stays_in_month int, est_revenue decimal(18,2), "
        "location_lga_name string, host_neighbourhood string")
MAY, JULY = dt.date(2020, 5, 1), dt.date(2020, 7, 1)
ROWS = [
    (MAY, 1, 10, True, True, 100, 90, 10, 1000),
    (MAY, 2, 10, True, True, 200, None, 30, 6000),
    (MAY, 3, 10, True, False, 300, 80, 30, 0),
    (MAY, 4, 20, False, True, 50, 100, 5, 250),
    (JULY, 1, 10, True, True, 100, 90, 20, 2000),
    (JULY, 3, 10, True, False, 300, 80, 30, 0),
    (JULY, 4, 20, False, False, 50, 100, 0, 0),
]


def _fact(spark):
    data = [("Nb", "house", "room", 2, m, lid, h, s, a, Dec(p), None if r is None else Dec(r), st, Dec(rev), "AREA", "nb")
            for m, lid, h, s, a, p, r, st, rev in ROWS]
    return spark.createDataFrame(data, COLS)


def _by_month(df):
    return {r.month_start: r for r in df.collect()}


def test_neighbourhood_kpis(spark):
    got = _by_month(marts.listing_neighbourhood_mart(_fact(spark)))
    may, july = got[MAY], got[JULY]
    assert (may.total_listings, may.active_listings, may.distinct_hosts) == (4, 3, 2)
    assert (july.total_listings, july.active_listings, july.distinct_hosts) == (3, 1, 2)
    assert (may.active_listings_rate, july.active_listings_rate) == (Dec("75.00"), Dec("33.33"))
    assert (may.min_price, may.max_price, may.median_price) == (Dec("50.00"), Dec("200.00"), 100.0)
    assert abs(may.avg_price - 116.666667) < 1e-5
    assert (may.superhost_rate, july.superhost_rate) == (Dec("50.00"), Dec("50.00"))
    assert (may.avg_review_score, july.avg_review_score) == (Dec("95.00"), Dec("90.00"))
    assert (may.total_stays, july.total_stays) == (45, 20)
    assert (may.avg_est_revenue_active, july.avg_est_revenue_active) == (Dec("2416.67"), Dec("2000.00"))
    assert (may.pct_change_active, may.pct_change_inactive) == (None, None)
    assert (july.pct_change_active, july.pct_change_inactive) == (Dec("-66.67"), Dec("100.00"))


def test_whole_number_rates(spark):
    nb = _by_month(marts.listing_neighbourhood_mart(_fact(spark), literal=True))
    prop = _by_month(marts.property_type_mart(_fact(spark), literal=True))
    assert (nb[MAY].active_listings_rate, nb[JULY].active_listings_rate) == (Dec("0.00"), Dec("0.00"))
    assert (nb[MAY].superhost_rate, nb[JULY].superhost_rate) == (Dec("100.00"), Dec("100.00"))
    assert (prop[MAY].superhost_rate, prop[JULY].superhost_rate) == (Dec("0.00"), Dec("0.00"))


def test_property_mart_counts_all_stays(spark):
    got = _by_month(marts.property_type_mart(_fact(spark)))
    assert (got[MAY].total_stays, got[JULY].total_stays) == (75, 50)


def test_host_area_revenue_per_host(spark):
    got = _by_month(marts.host_neighbourhood_mart(_fact(spark)))
    assert (got[MAY].est_revenue_per_host, got[JULY].est_revenue_per_host) == (Dec("3625.00"), Dec("1000.00"))


def test_host_area_every_version_repeats_rows(spark):
    fact = _fact(spark)
    versions = spark.createDataFrame([("nb", "AREA"), ("NB", "AREA")], "host_neighbourhood string, lga_name string")
    got = _by_month(marts.host_neighbourhood_mart_every_version(fact, versions))
    assert (got[MAY].est_revenue_per_host, got[JULY].est_revenue_per_host) == (Dec("7250.00"), Dec("2000.00"))
