"""Approximate jobs against exact answers, and host clusters against a brute-force search."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from lodgeflow.operators.graph import bipartite_components
from lodgeflow.operators.sketches import heavy_hitters
from lodgeflow.plans import estimates
from lodgeflow.plans.warehouse import ListingWarehouse


def test_heavy_hitters_bounds(spark):
    # Made-up keys: one key with 30% of rows, one with 2%, one with 0.4%, many singletons.
    rows = [(1,)] * 3000 + [(2,)] * 200 + [(3,)] * 40 + [(i,) for i in range(100, 6860)]
    df = spark.createDataFrame(rows, "k long").repartition(7)
    got = {r.k: r.est_share for r in heavy_hitters(df, "k").collect()}
    n = len(rows)
    assert set(got) == {1, 2}
    assert abs(got[1] - 3000 / n) <= 0.0025 and abs(got[2] - 200 / n) <= 0.0025


def test_heavy_hosts_on_listings(spark, small):
    clean = ListingWarehouse.from_folder(spark, small).clean.where(F.col("host_id").isNotNull())
    n = clean.count()
    exact = {r.host_id: r["count"] / n for r in clean.groupBy("host_id").count().collect()}
    got = {r.host_id: r.est_share for r in estimates.approx_heavy_hosts(clean).collect()}
    assert {h for h, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[h] >= 0.005 and abs(got[h] - exact[h]) <= 0.0025 for h in got)


def test_approx_distinct_hosts_within_bounds(spark, odd):
    fact = ListingWarehouse.from_folder(spark, odd).fact
    exact = {(r[0], r[1]): r[2] for r in fact.groupBy("listing_neighbourhood", "month_start")
             .agg(F.count_distinct("host_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_hosts_by_neighbourhood(fact).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / v if v else got[k] for k, v in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_median_rank(spark, small):
    fact = ListingWarehouse.from_folder(spark, small).fact
    active = fact.where(F.col("has_availability") & F.col("price").isNotNull())
    prices = defaultdict(list)
    for r in active.select("listing_neighbourhood", "month_start", "price").collect():
        prices[(r[0], r[1])].append(r[2])
    for r in estimates.approx_median_price_by_neighbourhood(fact).collect():
        ps = sorted(prices[(r[0], r[1])])
        n = len(ps)
        assert r.n_prices == n
        ranks = [i + 1 for i, p in enumerate(ps) if p == r.approx_median]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_left = defaultdict(set)
    for left, right in edges:
        by_left[left].add(right)
    for rights in by_left.values():
        rights = sorted(rights)
        for r in rights[1:]:
            a, b = find(rights[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for rights in by_left.values():
        for r in rights:
            groups[find(r)].add(r)
    return {r: (min(g), len(g)) for g in groups.values() for r in g if len(g) >= 2}


def test_components_match_union_find(spark):
    # Made-up listing-to-host links: a chain 1-2-3 through two listings, a pair, and a loner.
    edges = [(10, 1), (10, 2), (11, 2), (11, 3), (12, 7), (12, 5), (13, 9)]
    df = spark.createDataFrame(edges, "listing_id long, host_id long")
    got = {r.host_id: r.component for r in bipartite_components(df, "listing_id", "host_id").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 7: 5, 9: 9}


def test_host_clusters_match_brute_force(spark, odd):
    clean = ListingWarehouse.from_folder(spark, odd).clean
    edges = {(r[0], r[1]) for r in clean.where(F.col("listing_id").isNotNull() & F.col("host_id").isNotNull())
             .select("listing_id", "host_id").distinct().collect()}
    got = {r.host_id: (r.cluster_id, r.cluster_size) for r in estimates.host_account_clusters(clean).collect()}
    assert got == _brute_components(edges)
