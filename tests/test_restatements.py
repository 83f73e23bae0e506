"""The stored monthly fact after late and corrected files: equal to a rebuild, with untouched months left alone."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodgeflow.plans import restatements
from lodgeflow.sources.partitioned import MonthlyTable
from lodgeflow.sources.tables import SourceTables

AS_OF, CLOSED = "2021-09-30", "2021-01-31 00:00:00"


def _files(folder: str) -> dict[str, float]:
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names if "month_start=" in at}


def _rows(df) -> Counter:
    return Counter(map(tuple, df.select(sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def scrapes(spark, small):
    return SourceTables(spark, small).listing_scrapes


def test_updated_fact_equals_a_rebuild(spark, scrapes, scratch):
    target = f"{scratch}/fact"
    report = restatements.restate_published_months(scrapes, target, CLOSED, AS_OF)
    table = MonthlyTable(spark, target)
    assert _rows(table.read()) == _rows(restatements.monthly_fact(scrapes, AS_OF))
    published = restatements.monthly_fact(scrapes.where(F.col("loaded_at") <= F.lit(CLOSED).cast("timestamp_ntz")), AS_OF)
    assert _rows(table.read(1)) == _rows(published)
    assert _rows(report) == _rows(restatements.restated_areas(published, restatements.monthly_fact(scrapes, AS_OF))) and report.count() > 0

    before = _files(target)
    assert restatements.restate_published_months(scrapes, target, CLOSED, AS_OF).count() == 0
    assert table.current_version() == 2 and before.items() <= _files(target).items()


def test_a_corrected_file_rewrites_only_its_months(spark, scrapes, scratch):
    target, file = f"{scratch}/fact", scrapes.orderBy("source_file").first()["source_file"]
    table = MonthlyTable(spark, target)
    table.commit(restatements.monthly_fact(scrapes, AS_OF))
    before, last = _files(target), scrapes.agg(F.max("loaded_at")).first()[0]
    latest = scrapes.where(F.col("source_file") == file).withColumn("newest", F.expr("max(loaded_at) over ()")).where("loaded_at = newest").drop("newest") \
        .withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 1 year"))
    assert restatements.update_fact(table, scrapes.unionByName(latest), last, AS_OF) == 1  # loaded again unchanged

    corrected = scrapes.unionByName(latest.withColumn("availability_30", F.lit(1)))
    assert restatements.update_fact(table, corrected, last, AS_OF) == 2
    months = {r["month_start"] for r in restatements.affected_months(corrected, last, AS_OF).collect()}
    assert 0 < len(set(table.changed_since(1))) <= len(months) < table.parts().count() and set(table.changed_since(1)) <= months
    assert before.items() <= _files(target).items()
    assert _rows(table.read()) == _rows(restatements.monthly_fact(corrected, AS_OF)) and _rows(table.read(1)) == _rows(restatements.monthly_fact(scrapes, AS_OF))


def test_months_can_go_and_tables_can_be_empty(spark, scratch):
    table = MonthlyTable(spark, f"{scratch}/made")
    rows = spark.createDataFrame([(1, "2020-05-01"), (1, "2020-05-01"), (2, "2020-06-01")], "n int, month string").select("n", F.col("month").cast("date").alias("month_start"))
    assert table.commit(rows.limit(0)) == 0 and table.read().count() == 0
    assert table.commit(rows) == 1
    assert table.commit(rows.where("n = 1"), rows.select("month_start")) == 2
    assert _rows(table.read()) == _rows(rows.where("n = 1")) and _rows(table.read(1)) == _rows(rows)
