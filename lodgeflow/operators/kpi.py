"""Monthly listing KPIs shared by the neighbourhood and property-type marts.

One grouped aggregation computes the measures of listings and another those of hosts, which
alone need the rows of a host together; the month-on-month changes come from
one ``lag`` window over the (small) aggregated result. Prices and revenue are averaged
as exact decimal quotients before rounding, so rounding never sees a binary fraction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import columns as C
from lodgeflow.operators.history import day_number

KPI_COLUMNS = [
    "total_listings", "active_listings", "active_listings_rate", "min_price", "max_price",
    "median_price", "avg_price", "distinct_hosts", "superhost_rate", "avg_review_score",
    "total_stays", "avg_est_revenue_active", "pct_change_active", "pct_change_inactive",
]

HOST_COUNTS = ["distinct_hosts", "_super_hosts", "_super_rows"]


def _whole_div(num, den):
    """Integer division with the fraction discarded; NULL when ``den`` is 0 or NULL."""
    den = F.nullif(den.cast("bigint"), F.lit(0).cast("bigint"))
    return ((num - num % den) / den).cast("bigint")


def _host_counts(fact: DataFrame, keys: list[str], flagged: Column) -> DataFrame:
    """Per ``keys`` and ``month_start``: distinct hosts, those with a flagged row, and flagged rows.

    The rows of one host and month lie together once their host version is joined. Grouping by
    what that join compares, day number included, counts them there instead of moving them again.
    """
    month = "month_start"
    per_host = fact.groupBy(*keys, month, day_number(month).alias("_day"), "host_id").agg(F.count_if(flagged).alias("_flagged"))
    return per_host.groupBy(*keys, month).agg(
        F.count("host_id").alias("distinct_hosts"),
        F.count(F.when(F.col("_flagged") > 0, F.col("host_id"))).alias("_super_hosts"),
        F.sum("_flagged").alias("_super_rows"))


def listing_kpis(fact: DataFrame, keys: Sequence[str], stays_active_only: bool = True,
                 literal: str | None = None) -> DataFrame:
    """KPIs per ``keys`` and ``month_start``.

    ``fact`` needs ``month_start``, ``has_availability``, ``price``, ``host_id``,
    ``host_is_superhost`` (the row's matched host version flag), ``review_scores_rating``,
    ``stays_in_month`` and ``est_revenue``. ``stays_active_only`` chooses whether
    ``total_stays`` covers active rows or all rows.

    ``literal`` reproduces the whole-number rates of the original reports:
    ``"neighbourhood"`` gives (active div total) * 100 and (superhost rows div hosts) * 100;
    ``"property"`` gives the same active rate and superhost rows div (hosts * 100).
    """
    keys = list(keys)
    active = F.coalesce(F.col("has_availability"), F.lit(False))
    flagged = F.coalesce(F.col("host_is_superhost"), F.lit(False))
    active_price = F.when(active, F.col("price"))
    stays = F.when(active, F.col("stays_in_month")) if stays_active_only else F.col("stays_in_month")

    agg = fact.groupBy(*keys, "month_start").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_if(active).alias("active_listings"),
        F.min(active_price).alias("min_price"),
        F.max(active_price).alias("max_price"),
        F.percentile(active_price.cast("double"), F.lit(0.5)).alias("median_price"),
        C.exact_mean(active_price).cast("double").alias("avg_price"),
        C.round_to(C.exact_mean(F.when(active, F.col("review_scores_rating"))), 2, 5).alias("avg_review_score"),
        F.sum(stays).cast("bigint").alias("total_stays"),
        C.round_to(C.exact_mean(F.when(active, F.col("est_revenue"))), 2, 20).alias("avg_est_revenue_active"),
    )
    hosts = _host_counts(fact, keys, flagged)
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"h.{k}")) for k in [*keys, "month_start"]]
    agg = agg.alias("l").join(hosts.alias("h"), reduce(Column.__and__, same)).select("l.*", *[f"h.{c}" for c in HOST_COUNTS])
    total, act, hosts = F.col("total_listings"), F.col("active_listings"), F.col("distinct_hosts")
    if literal is None:
        rate = C.percent(act, total)
        superhost = C.percent(F.col("_super_hosts"), hosts)
    else:
        rate = (_whole_div(act, total) * 100).cast(T.DecimalType(5, 2))
        if literal == "neighbourhood":
            superhost = (_whole_div(F.col("_super_rows"), hosts) * 100).cast(T.DecimalType(22, 2))
        else:
            superhost = _whole_div(F.col("_super_rows"), hosts * 100).cast(T.DecimalType(22, 2))

    w = Window.partitionBy(*keys).orderBy("month_start")
    inactive = total - act
    out = (agg.withColumn("active_listings_rate", rate)
              .withColumn("superhost_rate", superhost)
              .withColumn("pct_change_active", C.pct_change(act, F.lag(act).over(w)))
              .withColumn("pct_change_inactive", C.pct_change(inactive, F.lag(inactive).over(w))))
    return out.select(*keys, "month_start", *KPI_COLUMNS)
