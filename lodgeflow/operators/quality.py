"""Data assertions: not-null and uniqueness checks with failing rows on request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
              .where(F.col("count") > 1))


def check_summary(df: DataFrame, model: str, column: str, check: str) -> DataFrame:
    """One row (model, column_name, check, failures, passed) for one assertion."""
    if check == "not_null":
        failing = df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
    elif check == "unique":
        failing = unique_failures(df, column).agg(F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown check {check!r}")
    return failing.select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check"),
        F.col("failures").cast("bigint").alias("failures"), (F.col("failures") == 0).alias("passed"))
