"""Revenue concentration, price bands and name changes, computed by hand; histories that grow by months."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.operators.history import extend_history
from lodgeflow.plans import insights, snapshots
from lodgeflow.plans.warehouse import ListingWarehouse
from lodgeflow.sources.versioned import HistoryStore

MAY, JUNE = dt.date(2020, 5, 1), dt.date(2020, 6, 1)


def test_top_hosts_are_rounded_up_and_ties_share_the_cut(spark):
    earned = [(MAY, host, Decimal(host)) for host in range(1, 102)] + [(MAY, 101, None), (MAY, 500, None), (MAY, None, Decimal(9))]
    earned += [(JUNE, 1, Decimal(0)), (JUNE, 2, Decimal(0))]
    fact = spark.createDataFrame(earned, "month_start date, host_id long, est_revenue decimal(18,2)")
    may, june = insights.host_revenue_concentration(fact).orderBy("month_start").collect()
    assert may[:3] == (MAY, 101, Decimal(5151))
    assert may[3:] == (201 / 5151, sum(range(91, 102)) / 5151)
    assert june == (JUNE, 2, Decimal(0), None, None)
    tied = spark.createDataFrame([(MAY, h, Decimal(5)) for h in range(30)], fact.schema)
    assert insights.host_revenue_concentration(tied).first()[3:] == (1 / 30, 3 / 30)


def test_equal_prices_share_a_decile(spark):
    rows = [(" Bondi", 10), ("BONDI ", 10), ("bondi", 20), ("Bondi", 30), (None, 5)]
    fact = spark.createDataFrame([(a, MAY, True, Decimal(p), 15) for a, p in rows] + [("Bondi", MAY, None, Decimal(1), 30), ("Bondi", MAY, True, None, 30)],
                                 "listing_neighbourhood string, month_start date, has_availability boolean, price decimal(18,2), stays_in_month int")
    found = {(r["area"], r["price_decile"]): (r["n_rows"], r["min_price"], r["max_price"], r["booked_nights"], r["occupancy_rate"])
             for r in insights.price_band_occupancy(fact).collect()}
    assert found == {(None, 1): (1, 5, 5, 15, 0.5), ("BONDI", 1): (2, 10, 10, 30, 0.5), ("BONDI", 6): (1, 20, 20, 15, 0.5), ("BONDI", 8): (1, 30, 30, 15, 0.5)}


def test_name_changes_pass_over_versions_without_a_name(spark):
    names = ["Ann", None, "Ann", "ann", None, "Ann"]
    history = spark.createDataFrame([(1, n, dt.date(2020, m + 1, 1)) for m, n in enumerate(names)] + [(2, "Bo", MAY)],
                                    "host_id long, host_name string, valid_from date")
    assert sorted(insights.host_name_changes(history).collect()) == [(1, dt.date(2020, 4, 1), "Ann", "ann"), (1, JUNE, "ann", "Ann")]


def test_months_that_arrive_together_keep_their_versions(spark, small, scratch):
    clean = ListingWarehouse.from_folder(spark, small).clean.cache()
    first = clean.where(F.col("valid_from") <= "2020-12-31")
    for name, key, build in (("host", "host_id", snapshots.host_history), ("room", "room_type", snapshots.roomtype_history)):
        store = HistoryStore(spark, f"{scratch}/{name}")
        store.commit(build(first))
        for _ in range(2):  # the second time nothing is new
            store.commit(extend_history(store.open_versions(), build(clean), key))
        assert sorted(store.read().collect(), key=str) == sorted(build(clean).collect(), key=str)
    clean.unpersist()


def test_the_run_date_stands_in_for_missing_scrape_dates(spark, odd):
    dates = {r[0] for r in jobs.listings_clean(spark, odd, as_of="2019-02-03").where("valid_from IS NULL").select("scraped_date").distinct().collect()}
    assert dates == {dt.date(2019, 2, 3)}
