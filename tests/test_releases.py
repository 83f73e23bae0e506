"""Broken loads are held back; later runs judge new loads only. Analyses as one report."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.functions.schemas import RAW_LISTING_SCHEMA
from lodgeflow.plans import releases


def _load(spark, file: str, day: int, rows: int, **values):
    """Made-up rows of one load; columns that are not given are empty."""
    made = spark.range(rows).select(F.lit(file).alias("source_file"), F.lit(dt.datetime(2021, 1, day)).cast("timestamp_ntz").alias("loaded_at"),
                                    F.col("id").alias("listing_id"), *[F.lit(v).alias(c) for c, v in values.items()])
    return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_LISTING_SCHEMA.fields])


def _verdicts(df) -> dict:
    return {(r["source_file"], r["loaded_at"].day): (r["n_rows"], r["baseline_rows"], r["lost_columns"], r["released"]) for r in df.collect()}


def test_loads_are_held_against_the_last_good_one(spark, scratch):
    first = [_load(spark, "f/1.csv", 1, 10, price=5.0, host_name="Ann"), _load(spark, "f/2.csv", 2, 4, price=5.0, host_name="Ann"),
             _load(spark, "f/2.csv", 3, 5, price=5.0, host_name="Ann"), _load(spark, "f/3.csv", 4, 9, price=float("nan"), host_name="N/A"),
             _load(spark, "top.csv", 4, 1)]
    rows = first[0]
    for more in first[1:]:
        rows = rows.unionByName(more)
    assert _verdicts(releases.release_new_loads(rows, scratch)) == {
        ("f/1.csv", 1): (10, None, "", True), ("f/2.csv", 2): (4, 10, "", False), ("f/2.csv", 3): (5, 10, "", True),
        ("f/3.csv", 4): (9, 5, "host_name,price", False), ("top.csv", 4): (1, None, "", True)}

    rows = rows.unionByName(_load(spark, "f/1.csv", 5, 3, price=1.0, host_name="Bo", room_type="Room")).unionByName(_load(spark, "f/3.csv", 6, 3, price=1.0, host_name="Bo"))
    assert _verdicts(releases.release_new_loads(rows, scratch)) == {("f/1.csv", 5): (3, 5, "", True), ("f/3.csv", 6): (3, 3, "room_type", False)}
    assert releases.release_new_loads(rows, scratch).count() == 0

    def stored(name: str) -> set:
        return {(r["source_file"], r["loaded_at"].day, r["count"]) for r in spark.read.parquet(f"{scratch}/{name}").groupBy("source_file", "loaded_at").count().collect()}

    assert stored("released") == {("f/1.csv", 5, 3), ("f/2.csv", 3, 5), ("top.csv", 4, 1)}
    assert stored("quarantine") == {("f/2.csv", 2, 4), ("f/3.csv", 4, 9), ("f/3.csv", 6, 3)}


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_the_report_holds_the_values_of_each_analysis(spark, data_root, tables):
    folder, date = os.path.join(data_root, tables), "2021-09-30"
    report = jobs.reporting_window_pack(spark, folder, as_of=date, start="2020-05-01", end="2021-04-30", k=3).collect()
    found = {(r["analysis"], r["item"], r["measure"]): r["value"] for r in report}
    assert len(found) == len(report)
    areas = jobs.lga_top_bottom_demographics(spark, folder, as_of=date, k=3).collect()
    for row in areas:
        item = "|".join("_null_" if row[k] is None else row[k] for k in ("lga_name", "lga_code"))
        for measure in set(areas[0].asDict()) - {"lga_name", "lga_code"}:
            assert found["lga_top_bottom_demographics", item, measure] == (None if row[measure] is None else str(row[measure]))
    hosts = jobs.top_hosts_by_revenue(spark, folder, as_of=date, k=3).collect()
    assert [found["top_hosts_by_revenue", str(r["position"]), "revenue"] for r in hosts] == [str(r["revenue"]) for r in hosts]
    assert found["single_listing_host_count", "", "single_listing_hosts"] == str(jobs.single_listing_host_count(spark, folder, as_of=date).first()[0])
    assert {k[0] for k in found} >= {"best_listing_type", "mortgage_coverage"}
