"""Large tables are moved between machines only as far as a result needs it."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.functions.schemas import RAW_LISTING_SCHEMA
from lodgeflow.operators import history
from lodgeflow.operators.history import attach_many
from lodgeflow.operators.kpi import listing_kpis
from lodgeflow.plans import raw
from lodgeflow.plans.warehouse import ListingWarehouse
from lodgeflow.sources.tables import read_table
from lodgeflow.sources.versioned import VersionedTable


def test_only_repeated_rows_are_grouped(spark, monkeypatch):
    names = RAW_LISTING_SCHEMA.names
    made = [{"listing_id": 1, "price": float("nan")}] * 3 + [{"listing_id": 2}] * 2 + [{"listing_id": i} for i in range(3, 9)] + [{}]
    rows = spark.createDataFrame([tuple(m.get(n) for n in names) for m in made], RAW_LISTING_SCHEMA)
    expected = {1: 3, 2: 2, None: 1} | {i: 1 for i in range(3, 9)}
    for most in (raw.MOST_REPEATED_SENT, 1):
        monkeypatch.setattr(raw, "MOST_REPEATED_SENT", most)
        found = raw.distinct_current_rows(rows)
        assert found.columns == [*names, "copies"]
        assert sorted((str(r["listing_id"]), r["copies"]) for r in found.collect()) == sorted((str(k), n) for k, n in expected.items())


def test_unused_versions_are_not_joined(spark):
    fact = spark.sql("SELECT id AS host_id, add_months(DATE'2020-05-01', CAST(id % 2 AS int)) AS month_start, id * 2 AS price FROM range(5)")
    hosts = spark.sql("SELECT id AS host_id, concat('k', id) AS host_sk, DATE'2020-01-01' AS valid_from, DATE'9999-12-31' AS valid_to FROM range(3)")
    spec = dict(versions=hosts, fact_key=F.col("host_id"), version_key=F.col("host_id"), sk="host_sk", types={"_pk": "bigint", "host_sk": "string"})
    for most in (0, 100):
        joined = attach_many(fact, [spec], "month_start", most)
        assert {r["host_id"]: r["host_sk"] for r in joined.collect()} == {0: "k0", 1: "k1", 2: "k2", 3: None, 4: None}
        prices = joined.groupBy("month_start").agg(F.sum("price").alias("total"))
        assert "Join" not in prices._jdf.queryExecution().optimizedPlan().toString() and sorted(r["total"] for r in prices.collect()) == [8, 12]


def test_growing_dimensions_are_resolved_only_where_read(spark, monkeypatch):
    monkeypatch.setattr(history, "stage_table", lambda *_: 1 / 0)
    fact = spark.sql("SELECT id AS host_id, add_months(DATE'2020-05-01', CAST(id % 2 AS int)) AS month_start, id * 2 AS price FROM range(5)")
    hosts = spark.sql("SELECT id AS host_id, concat('k', id) AS host_sk, DATE'2020-01-01' AS valid_from, DATE'9999-12-31' AS valid_to FROM range(3)")
    spec = dict(versions=hosts, fact_key=F.col("host_id"), version_key=F.col("host_id"), sk="host_sk", non_overlapping=True,
                types={"_pk": "bigint", "host_sk": "string"})
    joined = attach_many(fact, [spec], "month_start")
    assert {r["host_id"]: r["host_sk"] for r in joined.collect()} == {0: "k0", 1: "k1", 2: "k2", 3: None, 4: None}
    prices = joined.groupBy("month_start").agg(F.sum("price").alias("total"))
    plan = prices._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan and sorted(r["total"] for r in prices.collect()) == [8, 12]


def test_only_columns_that_layers_read_are_staged(spark, small):
    wh = ListingWarehouse.from_folder(spark, small, as_of="2021-08-01", stage_clean=True)
    files = {f for f in wh.fact.inputFiles()}
    assert files and all("/listings-clean-" in f for f in files)
    staged = spark.read.parquet(*files)
    assert not {"source_file", "scrape_id", "number_of_reviews", "review_scores_value"} & set(staged.columns)
    assert staged.count() == wh.clean.count()


def test_hosts_are_counted_without_repeating_rows(spark):
    rows = [("a", 1, True), ("a", 1, True), ("a", 2, False), ("a", None, None), (None, 2, None), (None, 3, True)]
    fact = spark.createDataFrame(rows, "area string, host_id long, host_is_superhost boolean").selectExpr(
        "*", "DATE'2020-05-01' AS month_start", "true AS has_availability", "CAST(10 AS decimal(18,2)) AS price",
        "CAST(90 AS decimal(18,2)) AS review_scores_rating", "3 AS stays_in_month", "CAST(30 AS decimal(18,2)) AS est_revenue")
    kpis = listing_kpis(fact, ["area"])
    assert "Expand" not in kpis._jdf.queryExecution().optimizedPlan().toString()
    found = {r["area"]: (r["total_listings"], r["distinct_hosts"], float(r["superhost_rate"])) for r in kpis.collect()}
    assert found == {"a": (4, 2, 50.0), None: (2, 2, 50.0)}


def test_a_report_parses_the_raw_rows_once(spark, small):
    report = jobs.reporting_window_pack(spark, small, as_of="2021-08-04")
    files = report.inputFiles()
    assert files and not [f for f in files if "listing_scrapes" in f]


def test_a_partitioned_table_is_written_where_its_rows_are(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table")
    table.commit(spark.range(0, 400, 1, 4).withColumn("part", F.col("id") % 2), partition="part")
    assert table.rows() == 400 and len(glob.glob(f"{scratch}/table/version=1/part=0/*.parquet")) == 4


def test_reading_a_table_keeps_generated_methods_small(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/numbers.parquet")
    session, name = spark.newSession(), "spark.sql.codegen.hugeMethodLimit"
    assert read_table(session, scratch, "numbers").count() == 3 and session.conf.get(name) == "8000"
    session.conf.set(name, "30000")
    read_table(session, scratch, "numbers")
    assert session.conf.get(name) == "30000"
