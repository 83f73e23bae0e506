"""Nightly prices against comparable listings, and against a listing's own usual price."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import columns as C
from lodgeflow.operators.medians import median, median_of_others, middle_values

#: A price this many times above or below the usual one is an outlier.
OUTLIER_FACTOR = 10
#: Months with a price that a usual price needs.
LEAST_PRICES = 3


def listing_price_benchmark(clean: DataFrame) -> DataFrame:
    """Each active listing's price in a month and the median price of comparable ones.

    Comparable are the other listings of the same month, area, room type and capacity. One
    row of a listing counts per month, the latest. The medians come from counts of distinct
    prices per group, so no listing is ever paired with another.
    """
    kinds = ["month_start", "area", "room", "accommodates"]
    active = clean.where(F.col("has_availability") & F.col("listing_id").isNotNull() & F.col("price").isNotNull())
    latest = F.max(F.struct("scraped_date", "price", C.norm_key("listing_neighbourhood").alias("area"), C.norm_key("room_type").alias("room"), "accommodates"))
    listings = active.groupBy("listing_id", C.month_start("scraped_date").alias("month_start")).agg(latest.alias("latest")) \
        .select("listing_id", "month_start", "latest.*")
    groups = middle_values(listings, kinds, "price").withColumnsRenamed({k: f"group_{k}" for k in kinds})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"group_{k}")) for k in kinds])
    others = median_of_others("price").cast("decimal(20,3)")
    return listings.join(groups, same) \
        .select("listing_id", "month_start", "price", (F.col("n") - 1).alias("comparable"), others.alias("median_price")) \
        .withColumn("gap_pct", C.percent(F.col("price") - F.col("median_price"), F.col("median_price"), 2, 20))


def typical_prices(fact: DataFrame) -> DataFrame:
    """(listing_id, typical_price): the median of a listing's prices above 0, each counted once a month."""
    prices = fact.where(F.col("listing_id").isNotNull() & (F.col("price") > 0)).select("listing_id", "month_start", "price").distinct()
    return middle_values(prices, ["listing_id"], "price").where(F.col("n") >= LEAST_PRICES) \
        .select("listing_id", median().cast("decimal(20,3)").alias("typical_price"))


def with_price_outliers(fact: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """``fact`` with each listing's ``typical_price`` and whether the row's price is an ``outlier``.

    Outliers are prices of 0 or less and those at least ``factor`` times above or below the
    typical price. Rows without a listing or a price are none.
    """
    price, typical = F.col("price"), F.col("typical_price")
    far = (price >= typical * factor) | (price * factor <= typical)
    outlier = F.col("listing_id").isNotNull() & price.isNotNull() & ((price <= 0) | F.coalesce(far, F.lit(False)))
    return fact.join(typical_prices(fact), "listing_id", "left").select(*[fact[c] for c in fact.columns], "typical_price", outlier.alias("outlier"))


def quarantine_price_outliers(fact: DataFrame, target: str, factor: int = OUTLIER_FACTOR) -> tuple[DataFrame, DataFrame]:
    """Write the monthly fact without its price outliers, and these to a quarantine table; return both.

    One write splits the rows between the folders ``table=fact`` and ``table=quarantine`` of
    ``target``, so no row can be lost or land in both, even if the job stops and runs again.
    """
    table = F.when(F.col("outlier"), "quarantine").otherwise("fact")
    with_price_outliers(fact, factor).withColumn("table", table).drop("outlier").hint("rebalance", "table", "month_start") \
        .write.mode("overwrite").partitionBy("table", "month_start").parquet(target)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fact.schema) + ", typical_price decimal(20,3), table string"
    stored = fact.sparkSession.read.schema(schema).parquet(target)
    return stored.where("table = 'fact'").select(*fact.columns), stored.where("table = 'quarantine'").drop("table")
