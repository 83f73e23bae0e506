"""Type-2 merges, the monthly backfill and the point-in-time join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodgeflow.operators import history as H
from lodgeflow.plans import silver, snapshots
from lodgeflow.plans.warehouse import ListingWarehouse

D = dt.date
HIST = "k int, v string, snapshot_ts date, valid_from date, valid_to date"
BATCH = "k int, v string, snapshot_ts date"


def _merge_all(spark, batches):
    history = spark.createDataFrame([], HIST)
    for rows in batches:
        merged = H.scd2_merge(history, spark.createDataFrame(rows, BATCH), "k", ["v"])
        history = spark.createDataFrame(merged.collect(), HIST)
    return history


BATCHES = [
    [(1, "a", D(2020, 5, 11)), (2, "b", D(2020, 5, 11))],
    [(1, "a", D(2020, 6, 11)), (2, "c", D(2020, 5, 11)), (3, "d", D(2020, 6, 11))],
    [(1, "y", D(2020, 7, 1)), (1, "z", D(2020, 7, 15))],
]


def test_timestamp_rule_merge(spark):
    got = sorted((r.k, r.v, r.valid_from, r.valid_to) for r in _merge_all(spark, BATCHES).collect())
    assert got == [
        (1, "a", D(2020, 5, 11), D(2020, 6, 11)),
        (1, "a", D(2020, 6, 11), D(2020, 7, 15)),
        (1, "z", D(2020, 7, 15), None),
        (2, "b", D(2020, 5, 11), None),
        (3, "d", D(2020, 6, 11), None),
    ]


def test_merging_a_batch_twice_changes_nothing(spark):
    once = _merge_all(spark, BATCHES)
    twice = _merge_all(spark, BATCHES + [BATCHES[-1]])
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


VERSIONS = [("1", "v1", D(2020, 5, 11), D(2020, 6, 11)), ("1", "v2", D(2020, 6, 11), D(2020, 7, 15)),
            ("1", "v3", D(2020, 9, 10), D(9999, 12, 31))]
PROBES = [("1", D(2020, 5, 1)), ("1", D(2020, 6, 1)), ("1", D(2020, 7, 1)), ("1", D(2020, 8, 1)),
          ("1", D(2020, 10, 1)), ("1", None), ("2", D(2020, 6, 1))]


def _pit(spark, latest_prior):
    versions = spark.createDataFrame(VERSIONS, "key string, sk string, valid_from date, valid_to date")
    fact = spark.createDataFrame([(i, k, at) for i, (k, at) in enumerate(PROBES)], "i int, key string, at date")
    out = H.point_in_time(fact, versions, F.col("key"), F.col("key"), "at", "sk", latest_prior=latest_prior)
    return [r.sk for r in out.orderBy("i").collect()]


def test_point_in_time_prefers_interval_then_latest_prior(spark):
    assert _pit(spark, True) == ["v1", "v1", "v2", "v2", "v3", "v1", None]


def test_point_in_time_oldest_prior_variant(spark):
    assert _pit(spark, False) == ["v1", "v1", "v2", "v1", "v3", "v1", None]


def test_point_in_time_keeps_every_fact_row(spark, small):
    wh = ListingWarehouse.from_folder(spark, small)
    assert wh.fact_scd.count() == wh.fact.count()


def test_monthly_backfill_equals_month_by_month_merges(spark, small):
    """The one-pass backfill gives the history of merging a snapshot after every month."""
    clean = ListingWarehouse.from_folder(spark, small).clean.cache()
    months = sorted(r[0] for r in clean.select(F.trunc("valid_from", "month")).distinct().collect() if r[0])
    schema = snapshots.host_history(clean).schema
    history = spark.createDataFrame([], schema)
    for m in months:
        end = F.last_day(F.lit(m))
        batch = silver.dim_hosts(clean.where(F.col("valid_from") <= end))
        history = spark.createDataFrame(snapshots.merge_hosts(history, batch).collect(), schema)
    expected = snapshots.host_history(clean).collect()
    clean.unpersist()
    assert sorted(history.collect(), key=str) == sorted(expected, key=str)


def _pit_sorted(spark, latest_prior):
    versions = spark.createDataFrame(VERSIONS, "key string, sk string, valid_from date, valid_to date")
    fact = spark.createDataFrame([(i, k, at) for i, (k, at) in enumerate(PROBES)], "i int, key string, at date")
    picks = H.resolve_versions_sorted(fact, versions, F.col("key"), F.col("key"), "at", "sk", latest_prior=latest_prior)
    out = H.attach_versions(fact, picks, F.col("key"), "at")
    return [r.sk for r in out.orderBy("i").collect()]


def test_sorted_resolution_agrees_on_non_overlapping_versions(spark):
    assert _pit_sorted(spark, True) == ["v1", "v1", "v2", "v2", "v3", "v1", None]
    assert _pit_sorted(spark, False) == ["v1", "v1", "v2", "v1", "v3", "v1", None]
