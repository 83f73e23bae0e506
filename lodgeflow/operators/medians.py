"""Order statistics around the middle of each group, from counts of distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def middle_values(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: ``n`` values and those ranked n/2 (rounded down), one later and two later,
    as ``lower``, ``middle`` and ``upper`` (NULL where there is no such rank).

    Equal values are counted before they are ranked, so a group costs as many rows as it has
    distinct values, however often they occur.
    """
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_times"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("_last", F.sum("_times").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("n", F.sum("_times").over(group))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_last") - F.col("_times") < rank) & (rank <= F.col("_last")), F.col(value)))

    half = F.expr("n div 2")
    return ranked.groupBy(*keys, "n").agg(at(half).alias("lower"), at(half + 1).alias("middle"), at(half + 2).alias("upper"))


def median(n: str = "n") -> Column:
    """The median of a group of :func:`middle_values`; the mean of the middle two of an even number."""
    return F.when(F.col(n) % 2 == 1, F.col("middle")).otherwise((F.col("lower") + F.col("middle")) / 2)


def median_of_others(own: str, n: str = "n") -> Column:
    """The median of a group without one value equal to ``own``, which is in the group; NULL if it was alone.

    Taking out a value moves every later one down a rank.
    """
    first = F.when(F.col(own) > F.col("lower"), F.col("lower")).otherwise(F.col("middle"))
    second = F.when(F.col(own) > F.col("middle"), F.col("middle")).otherwise(F.col("upper"))
    return F.when(F.col(n) % 2 == 0, first).when(F.col(n) > 1, (first + second) / 2)
