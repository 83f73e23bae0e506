"""Approximate aggregates: distinct counts, medians and heavy hitters in one pass."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.session import ship_by_value

ship_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, lg_k: int = 14) -> DataFrame:
    """Distinct count of non-NULL ``col`` per group from an HLL sketch with 2^lg_k slots.

    The sketch keeps exact 32-bit coupons while a group is small, so small groups are
    counted almost exactly, and switches to fixed-size registers for large ones
    (relative standard error about 1.04 / 2^(lg_k/2), under 1% at the default).
    Sketches merge map-side, so the shuffle carries one bounded sketch per group and
    task whatever the group's size.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))
    return df.groupBy(*keys).agg(F.coalesce(est, F.lit(0)).cast("bigint").alias("approx"))


def approx_median(df: DataFrame, keys: Sequence[str], col: str, accuracy: int = 10000) -> DataFrame:
    """A value of ``col`` ranked within ``n / accuracy`` of the middle, and the exact count."""
    return df.where(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(col, 0.5, accuracy).alias("approx_median"),
        F.count(col).alias("n"))


_SKETCH_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("is_total", T.BooleanType()),
])


def _partition_heavy(epsilon: float):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        total = 0
        for b in batches:
            keys = b["key"].dropna()
            total += len(keys)
            vc = keys.astype("int64").value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        out = [pd.DataFrame({"key": [None], "n": [total], "is_total": [True]})]
        if counts is not None and total:
            heavy = counts[counts >= epsilon * total]
            out.append(pd.DataFrame({"key": heavy.index.astype("int64"), "n": heavy.values.astype("int64"),
                                     "is_total": False}))
        yield pd.concat(out, ignore_index=True)
    return sketch


def heavy_hitters(df: DataFrame, col: str, epsilon: float = 0.0025, threshold: float = 0.0075) -> DataFrame:
    """Keys holding at least about ``threshold`` of all non-NULL rows, with their share.

    Each task counts its own rows and keeps only keys with at least ``epsilon`` of them
    (at most ``1 / epsilon`` keys), plus its row total; the kept counts are summed per
    key. A share is underestimated by less than ``epsilon``, so every key with at least
    ``threshold + epsilon`` of the rows is reported and none below ``threshold``. The
    shuffle carries at most ``1 / epsilon + 1`` rows per task, however skewed the data.
    """
    sketch = (df.select(F.col(col).cast("long").alias("key"))
              .mapInPandas(_partition_heavy(epsilon), _SKETCH_SCHEMA)
              .persist())
    total = sketch.where(F.col("is_total")).agg(F.sum("n")).first()[0] or 0
    counts = sketch.where(~F.col("is_total")).groupBy("key").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select(F.col("key").alias(col), share.alias("est_share")).where(F.col("est_share") >= threshold)
