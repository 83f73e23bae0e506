"""Stored histories: small batches rewrite few buckets, and repairs leave other hosts alone."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from lodgeflow.plans import restatements
from lodgeflow.sources.tables import SourceTables
from lodgeflow.sources.versioned import BUCKETS, HistoryStore, merge_history

MAY, JUNE = dt.date(2020, 5, 1), dt.date(2020, 6, 1)
SCHEMA = "host_id long, host_name string, snapshot_ts date, valid_from date, valid_to date"


def _rows(df) -> Counter:
    return Counter(map(tuple, df.select(sorted(df.columns)).collect()))


def _version(host, name, start, end=None):
    return host, name, start, start, end


def test_a_small_batch_rewrites_few_buckets(spark, scratch):
    store = HistoryStore(spark, scratch)
    assert store.read() is None
    first = [_version(h, "Ann", MAY) for h in range(1_000)]
    merge_history(spark.createDataFrame(first, SCHEMA), "host_id", scratch)
    assert store.open.parts().count() == BUCKETS
    later = [_version(7, "Ann", MAY, JUNE), _version(7, "Bo", JUNE), _version(2_000, "Cy", JUNE), *(v for v in first if v[0] != 7)]
    for _ in range(2):  # the second time nothing is new
        whole = merge_history(spark.createDataFrame(later, SCHEMA), "host_id", scratch)
        assert _rows(whole) == _rows(spark.createDataFrame(later, SCHEMA))
        assert store.open.current_version() == 2 and 1 <= len(store.open.changed_since(1)) <= 2
        written = [name for name in os.listdir(f"{scratch}/open/version=2") if name.startswith("bucket=")]
        assert len(written) <= 2


def test_repairs_replace_all_versions_of_their_hosts(spark, scratch):
    store = HistoryStore(spark, scratch)
    stored = [_version(1, "Ann", MAY, JUNE), _version(1, "Ann", JUNE), _version(2, "Bo", MAY, JUNE), _version(2, "Bo", JUNE), _version(3, "Cy", MAY)]
    store.commit(spark.createDataFrame(stored, SCHEMA))
    right = [_version(1, "Anna", MAY, JUNE), _version(1, "Ann", JUNE), _version(4, "Di", MAY)]  # 3 has no version any more
    store.repair(spark.createDataFrame(right, SCHEMA), spark.createDataFrame([(1,), (3,), (4,)], "host_id long"))
    assert _rows(store.read()) == _rows(spark.createDataFrame(right + stored[2:4], SCHEMA))
    assert store.repair(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "host_id long")) == 2


def test_repaired_history_equals_a_rebuild(spark, small, scratch):
    scrapes = SourceTables(spark, small).listing_scrapes
    closed, last_day = "2021-01-31 00:00:00", "2020-12-31"
    changes = restatements.repair_host_history(scrapes, scratch, closed, last_day)
    store, right = HistoryStore(spark, scratch), restatements.host_versions(scrapes, last_day)
    assert changes.count() > 0 and _rows(store.read()) == _rows(right)
    version = store.open.current_version()
    assert restatements.repair_host_history(scrapes, scratch, closed, last_day).count() == 0 and store.open.current_version() == version
    later = restatements.host_versions(scrapes, "2021-09-30")  # months merged after a repair
    assert _rows(merge_history(later, "host_id", scratch)) == _rows(later)
    again = scrapes.withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 1 year")).unionByName(scrapes)  # loaded again unchanged
    assert restatements.changed_versions(restatements.host_versions(scrapes, last_day), restatements.host_versions(again, last_day)).count() == 0
