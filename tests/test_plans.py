"""Physical plan properties: no Python in the hot path, no pairwise joins, pruned scans."""

from __future__ import annotations

from lodgeflow import jobs
from lodgeflow.sources.versioned import VersionedTable, upsert

BAD_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_stay_in_the_jvm(spark, small):
    for job in (jobs.dm_listing_neighbourhood, jobs.dm_property_type, jobs.dm_host_neighbourhood,
                jobs.best_listing_type, jobs.mortgage_coverage, jobs.history_integrity_checks):
        plan = _plan(job(spark, small))
        assert not any(node in plan for node in BAD_NODES), job.__name__


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.multi_listing_hosts(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "listing_scrapes" in line]
    assert scans and all("review_scores_accuracy" not in s and "host_name" not in s for s in scans)


def test_versioned_table_upsert(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read() is None
    table.commit(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    upsert(table, spark.createDataFrame([(2, "c"), (None, "n")], "k int, v string"), ["k"])
    upsert(table, spark.createDataFrame([(None, "m")], "k int, v string"), ["k"])
    assert table.current_version() == 3
    assert sorted(table.read().collect(), key=str) == sorted(
        spark.createDataFrame([(1, "a"), (2, "c"), (None, "m")], "k int, v string").collect(), key=str)
    assert table.read(1).count() == 2
