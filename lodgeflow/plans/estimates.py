"""Fast approximate views for dashboards, and host-account clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.graph import bipartite_components
from lodgeflow.operators.sketches import approx_distinct, approx_median, heavy_hitters


def approx_distinct_hosts_by_neighbourhood(fact: DataFrame) -> DataFrame:
    """Approximate distinct hosts per listing neighbourhood and month (about 1% error)."""
    return approx_distinct(fact, ["listing_neighbourhood", "month_start"], "host_id") \
        .withColumnRenamed("approx", "approx_hosts")


def approx_median_price_by_neighbourhood(fact: DataFrame) -> DataFrame:
    """Approximate median active price per listing neighbourhood and month."""
    active = fact.where(F.coalesce(F.col("has_availability"), F.lit(False)) & F.col("price").isNotNull())
    return approx_median(active, ["listing_neighbourhood", "month_start"], "price") \
        .select("listing_neighbourhood", "month_start", "approx_median", F.col("n").alias("n_prices"))


def approx_heavy_hosts(clean: DataFrame) -> DataFrame:
    """Hosts holding about 1% or more of all listing rows, with estimated shares."""
    return heavy_hitters(clean.where(F.col("host_id").isNotNull()), "host_id")


def host_account_clusters(clean: DataFrame) -> DataFrame:
    """Host accounts linked through listings that passed between them, transitively.

    Only listings seen with two or more hosts create links, so the graph holds a small
    fraction of the listings; hosts never sharing a listing are left out.
    """
    pairs = clean.where(F.col("listing_id").isNotNull() & F.col("host_id").isNotNull()) \
        .select("listing_id", "host_id").distinct()
    shared = pairs.groupBy("listing_id").agg(F.count(F.lit(1)).alias("_hosts")).where(F.col("_hosts") >= 2)
    edges = pairs.join(shared.select("listing_id"), "listing_id", "left_semi")
    comps = bipartite_components(edges, "listing_id", "host_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        "host_id", F.col("component").alias("cluster_id"), "cluster_size").where(F.col("cluster_size") >= 2)
