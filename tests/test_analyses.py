"""Ranking and line-fit edge cases of the analyses."""

from __future__ import annotations

from lodgeflow.operators.ranking import top_bottom
from lodgeflow.plans.analyses import line_fit


def _labels(spark, values):
    df = spark.createDataFrame([(f"a{i}", float(v)) for i, v in enumerate(values)], "area string, m double")
    return sorted(((r.performance_group, r.m) for r in top_bottom(df, "m", 3).collect()), key=lambda x: (x[0], -x[1]))


def test_top_and_bottom_keep_ties(spark):
    got = _labels(spark, [70, 60, 50, 50, 30, 20, 10])
    assert got == [("Bottom 3", 30.0), ("Bottom 3", 20.0), ("Bottom 3", 10.0),
                   ("Top 3", 70.0), ("Top 3", 60.0), ("Top 3", 50.0), ("Top 3", 50.0)]


def test_top_wins_an_overlap(spark):
    got = _labels(spark, [40, 30, 20, 10])
    assert got == [("Bottom 3", 10.0), ("Top 3", 40.0), ("Top 3", 30.0), ("Top 3", 20.0)]


def test_null_metrics_rank_first_when_ranked(spark):
    df = spark.createDataFrame([("a", None), ("b", 5.0), ("c", 4.0), ("d", 3.0), ("e", 2.0)], "area string, m double")
    got = {r.area: r.performance_group for r in top_bottom(df, "m", 3, rank_nulls=True).collect()}
    assert got == {"a": "Top 3", "b": "Top 3", "c": "Top 3", "e": "Bottom 3", "d": "Bottom 3"}


def test_line_fit_exact_line(spark):
    df = spark.createDataFrame([(30.0, 100.0), (35.0, 200.0), (40.0, 300.0)], "x double, y double")
    r = line_fit(df, "x", "y").first()
    assert r.n_points == 3 and abs(r.correlation - 1) < 1e-12
    assert abs(r.slope - 20) < 1e-9 and abs(r.intercept + 500) < 1e-6


def test_line_fit_constant_x_gives_nulls(spark):
    df = spark.createDataFrame([(30.0, 100.0), (30.0, 200.0)], "x double, y double")
    r = line_fit(df, "x", "y").first()
    assert (r.n_points, r.correlation, r.slope, r.intercept) == (2, None, None, None)
