"""Ranking helpers: best and worst groups, top-k, best rows per partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_bottom(df: DataFrame, metric: str, k: int, rank_nulls: bool = False) -> DataFrame:
    """Label groups ``Top k`` (descending rank <= k) or ``Bottom k`` (ascending rank <= k).

    Ranks leave gaps after ties and ties are kept; ``Top`` wins an overlap. NULL metrics
    are left out, unless ``rank_nulls``, where they tie first from the top and last from
    the bottom. Runs on an already aggregated frame, one row per group; the global
    window sorts that small frame in one task.
    """
    if not rank_nulls:
        df = df.where(F.col(metric).isNotNull())
    desc = F.rank().over(Window.orderBy(F.col(metric).desc_nulls_first()))
    asc = F.rank().over(Window.orderBy(F.col(metric).asc_nulls_last()))
    label = (F.when(F.col("_desc") <= k, F.lit(f"Top {k}"))
             .when(F.col("_asc") <= k, F.lit(f"Bottom {k}")))
    return (df.withColumn("_desc", desc).withColumn("_asc", asc)
              .withColumn("performance_group", label)
              .where(F.col("performance_group").isNotNull())
              .drop("_desc", "_asc"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; Spark runs it as a per-task top-k then a merge."""
    return df.orderBy(*order).limit(k)


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows ranked first within each group by ``order``; ties are all kept."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")
