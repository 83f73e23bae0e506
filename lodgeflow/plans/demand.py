"""Booked nights: a forecast per area, and the effect of superhost status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months forecast, and months before the last known one from which forecasts are tried.
HORIZON, TRIALS = 3, 6
#: Weight of a month against the one after it; 0 only knows the latest month.
DECAYS = (0.0, 0.3, 0.5, 0.7, 0.85)
#: Calendar months compared on each side of a change.
SIDE = 3


def _month_number(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def area_nights(clean: DataFrame) -> DataFrame:
    """Booked nights of active listings per area (trimmed, in capitals) and month."""
    area = F.upper(F.trim("listing_neighbourhood")).alias("area")
    nights = F.sum(F.lit(30) - F.coalesce("availability_30", F.lit(0))).alias("nights")
    return clean.where("has_availability AND listing_neighbourhood IS NOT NULL AND valid_from IS NOT NULL").groupBy(area, "month_start").agg(nights)


def _levels(known: DataFrame, last: int) -> DataFrame:
    """(area, origin, latest, levels): per trial month, the weighted mean of all nights up to it for each decay."""
    seen = known.select("area", "month", "nights", F.explode(F.sequence(F.greatest("month", F.lit(last - TRIALS)), F.lit(last))).alias("origin"))
    latest = F.max_by("nights", "month")
    means = []
    for decay in DECAYS:
        weight = F.pow(F.lit(decay), F.col("origin") - F.col("month"))
        means.append(F.coalesce(F.try_divide(F.sum(weight * F.col("nights")), F.sum(weight)), latest.cast("double")))
    return seen.groupBy("area", "origin").agg(latest.alias("latest"), F.array(*means).alias("levels"))


def nights_forecast(nights: DataFrame, last_month: dt.date | str) -> DataFrame:
    """Each area's nights in the three months after ``last_month``, from its months up to then.

    The forecast is an exponentially weighted mean of the area's past months. How fast the
    weights decay is decided by a back-test: every decay forecasts known months from the
    months before them, and the one with the least absolute error over all areas is used.
    Months after ``last_month`` only serve as ``actual_nights``.
    """
    last = int(str(last_month)[:4]) * 12 + int(str(last_month)[5:7])
    numbered = nights.withColumn("month", _month_number("month_start"))
    levels = _levels(numbered.where(F.col("month") <= last), last)
    ahead = levels.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(HORIZON)))).withColumn("month", F.col("origin") + F.col("step"))
    actual = numbered.select("area", "month", F.col("nights").alias("actual_nights"))

    tried = ahead.where(F.col("month") <= last).join(actual, ["area", "month"])
    errors = tried.agg(*[F.sum(F.abs(F.col("levels")[i] - F.col("actual_nights"))).alias(str(i)) for i in range(len(DECAYS))]).first()
    best = min(range(len(DECAYS)), key=lambda i: errors[i] or 0.0)

    month_start = F.make_date(F.expr("(month - 1) div 12").cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1))
    return ahead.where(F.col("origin") == last).join(actual, ["area", "month"], "left") \
        .select("area", month_start.alias("month_start"), "actual_nights", F.col("latest").alias("naive_nights"),
                F.greatest(F.col("levels")[best], F.lit(0.0)).alias("forecast_nights"))


def superhost_effect(transitions: DataFrame, fact: DataFrame) -> DataFrame:
    """Booked nights before and after superhost changes, each against all listings of its month.

    Hosts are reduced to one row a month first. Each change then looks up the months around
    it by their own keys, so no range join is needed.
    """
    active = fact.where("has_availability")
    market = active.groupBy("month_start").agg(F.avg("stays_in_month").alias("usual"))
    hosts = active.where("host_id IS NOT NULL").groupBy("host_id", "month_start").agg(F.count(F.lit(1)).alias("rows"), F.sum("stays_in_month").alias("nights"))
    excess = hosts.join(market, "month_start").select("host_id", _month_number("month_start").alias("month"), "rows",
                                                      (F.col("nights") - F.col("rows") * F.col("usual")).alias("excess"))
    steps = F.explode(F.array(*[F.lit(i) for i in range(-SIDE, SIDE + 1) if i])).alias("step")
    around = transitions.select("host_id", "changed_on", "from_flag", "to_flag", steps).withColumn("month", _month_number("changed_on") + F.col("step"))

    def mean(side: Column) -> Column:
        return F.try_divide(F.sum(F.when(side, F.col("excess"))), F.sum(F.when(side, F.col("rows"))))

    each = around.join(excess, ["host_id", "month"]).groupBy("host_id", "changed_on", "from_flag", "to_flag") \
        .agg(mean(F.col("step") < 0).alias("before"), mean(F.col("step") > 0).alias("after")).dropna()
    change = F.col("after") - F.col("before")
    return each.groupBy("from_flag", "to_flag").agg(
        F.count(F.lit(1)).alias("transitions"), F.avg("before").alias("avg_before"), F.avg("after").alias("avg_after"),
        F.avg(change).alias("avg_change"), (F.stddev_samp(change) / F.sqrt(F.count(F.lit(1)))).alias("se_change"))
