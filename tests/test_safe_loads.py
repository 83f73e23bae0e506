"""Files are loaded whole or the load fails; means, rates and changes keep their decimals."""

from __future__ import annotations

import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import columns as C
from lodgeflow.operators.graph import bipartite_components
from lodgeflow.operators.kpi import _whole_div
from lodgeflow.plans.raw import latest_file_loads
from lodgeflow.session import checkpoint_root
from lodgeflow.sources.versioned import VersionedTable


def _file(root: str, name: str, listing: int, age_days: int = 0) -> None:
    os.makedirs(root, exist_ok=True)
    path = os.path.join(root, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(f"listing_id,price\n{listing},10\n")
    then = time.time() - 86_400 * age_days
    os.utime(path, (then, then))


def test_only_an_absent_log_means_no_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table")
    assert table.current_version() is None
    table.commit(spark.range(1))
    log = f"{scratch}/table/_log"
    for name in os.listdir(log):
        if name.endswith(".parquet"):
            with open(f"{log}/{name}", "wb") as fh:
                fh.write(b"damaged")
    with pytest.raises(Exception):
        table.current_version()


def test_long_chains_are_one_component(spark):
    chain = spark.range(300).select((F.col("id") / 2).cast("long").alias("listing"), ((F.col("id") + 1) / 2).cast("long").alias("host"))
    assert [r["component"] for r in bipartite_components(chain, "listing", "host").select("component").distinct().collect()] == [0]


def test_raw_rows_are_not_shuffled(spark, scratch):
    rows = spark.range(1000).select("id", (F.col("id") % 3).cast("string").alias("source_file"), (F.col("id") % 2).alias("loaded_at"))
    rows.write.parquet(f"{scratch}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = latest_file_loads(spark.read.parquet(f"{scratch}/rows"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rounding_sees_all_digits(spark):
    many = spark.range(20_000).select(F.when(F.col("id") < 99, 3.0).otherwise(2.0).cast("decimal(18,2)").alias("v"))
    assert many.agg(C.round_to(C.exact_mean("v"), 2, 10)).first()[0] == Decimal("2.00")
    one = spark.createDataFrame([(100.4, 100.0, 2_999_999, 3_000_000, 1001, 2003)], "a double, b double, c long, d long, e long, f long")
    change, whole, none = one.select(C.pct_change(F.col("a"), F.col("b")), _whole_div(F.col("c"), F.col("d")), _whole_div(F.col("c"), F.lit(0))).first()
    assert (change, whole, none) == (Decimal("0.40"), 0, None)


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(type("Session", (), {"sparkContext": Context()})())
