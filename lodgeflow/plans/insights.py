"""Further monthly views of the listings: occupancy, churn, prices, hosts and areas.

Each one aggregates the fact or the clean rows once by its own grain; windows run only
over those aggregates, where a partition holds at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import columns as C
from lodgeflow.functions.schemas import SCORE_COLUMNS
from lodgeflow.operators.lookups import bounded_broadcast, distinct_codes
from lodgeflow.plans import silver
from lodgeflow.plans.analyses import REPORT_END, REPORT_START, census_figures, in_window


def _active():
    return F.coalesce(F.col("has_availability"), F.lit(False))


def neighbourhood_occupancy_monthly(fact: DataFrame) -> DataFrame:
    """Booked nights of active listings over their available 30-night months."""
    agg = fact.groupBy("listing_neighbourhood", "month_start").agg(
        F.count_if(_active()).alias("active_rows"),
        F.sum(F.when(_active(), F.col("stays_in_month"))).cast("bigint").alias("booked_nights"))
    return agg.withColumn("occupancy_rate", F.when(
        F.col("active_rows") > 0, F.col("booked_nights") / (F.col("active_rows") * 30.0)))


def listing_price_changes(clean: DataFrame) -> DataFrame:
    """Months in which a listing's price differs from its previous scraped month."""
    per_month = (clean.where(F.col("listing_id").isNotNull() & F.col("price").isNotNull())
                 .groupBy("listing_id", C.month_start("scraped_date").alias("month_start"))
                 .agg(F.max(F.struct("scraped_date", "price")).alias("_last"))
                 .select("listing_id", "month_start", F.col("_last.price").alias("price")))
    w = Window.partitionBy("listing_id").orderBy("month_start")
    prev = (per_month.withColumn("prev_month_start", F.lag("month_start").over(w))
                     .withColumn("prev_price", F.lag("price").over(w)))
    return (prev.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("listing_id", "month_start", "prev_month_start", "prev_price", "price",
                    C.pct_change(F.col("price"), F.col("prev_price")).alias("pct_change")))


def neighbourhood_listing_churn(fact: DataFrame) -> DataFrame:
    """Per neighbourhood and month: listings seen, seen first, and seen last."""
    seen = (fact.where(F.col("listing_id").isNotNull())
            .select("listing_id", "listing_neighbourhood", "month_start").distinct())
    w = Window.partitionBy("listing_id")
    span = (seen.withColumn("_first", F.min("month_start").over(w))
                .withColumn("_last", F.max("month_start").over(w)))
    return span.groupBy("listing_neighbourhood", "month_start").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("month_start") == F.col("_first")).alias("new_listings"),
        F.count_if(F.col("month_start") == F.col("_last")).alias("last_listings"))


def host_portfolio_monthly(fact: DataFrame) -> DataFrame:
    """Per host and month: listings, active listings, areas and estimated revenue."""
    return fact.where(F.col("host_id").isNotNull()).groupBy("host_id", "month_start").agg(
        F.count_distinct("listing_id").alias("n_listings"),
        F.count_distinct(F.when(_active(), F.col("listing_id"))).alias("n_active"),
        F.count_distinct(F.upper("listing_neighbourhood")).alias("n_areas"),
        F.sum("est_revenue").cast(T.DecimalType(28, 2)).alias("revenue"))


def area_revenue_per_resident(fact: DataFrame, codes: DataFrame, g01: DataFrame,
                              start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Per listing area in the window: listings, revenue and revenue per census resident."""
    per_area = (in_window(fact, start, end).groupBy(F.upper("listing_neighbourhood").alias("lga_name"))
                .agg(F.count_distinct("listing_id").alias("listings"),
                     F.sum("est_revenue").cast(T.DecimalType(28, 2)).alias("revenue")))
    code = bounded_broadcast(distinct_codes(codes).select(F.upper("lga_name").alias("_a"), "lga_code").distinct())
    people = bounded_broadcast(census_figures(g01, {"residents": "Tot_P_P"}, 20, 0))
    j = (per_area.join(code, F.col("lga_name") == F.col("_a"))
                 .join(people, F.col("lga_code") == F.col("_code"), "left"))
    return j.select("lga_name", "lga_code", "listings", "revenue",
                    F.col("residents").cast("bigint").alias("residents"),
                    F.when(F.col("residents") != 0, F.col("revenue").cast("double") / F.col("residents").cast("double"))
                    .alias("revenue_per_resident"))


def host_tenure_cohort_revenue(clean: DataFrame) -> DataFrame:
    """Monthly hosts and mean revenue per active listing by the year hosts started."""
    rows = clean.select("host_id", "price", "has_availability",
                        F.year("host_since").alias("cohort_year"),
                        C.month_start("scraped_date").alias("month_start"),
                        silver.est_revenue().alias("_rev"))
    return rows.groupBy("cohort_year", "month_start").agg(
        F.count_distinct("host_id").alias("hosts"),
        F.count_if(_active()).alias("active_rows"),
        C.round_to(C.exact_mean(F.when(_active() & F.col("price").isNotNull(), F.col("_rev"))), 2, 20)
        .alias("avg_revenue_active"))


def room_type_mix_by_area(fact_scd: DataFrame) -> DataFrame:
    """Share of each room type among listing rows, per upper-cased area and month."""
    counts = fact_scd.groupBy(F.upper("listing_neighbourhood").alias("area"), "month_start", "room_type") \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("area", "month_start")
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(w))


def review_subscores_by_property(clean: DataFrame, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Mean rating and five sub-scores of active listings per property type in the window."""
    rows = in_window(clean.where(_active()).withColumn("_m", C.month_start("scraped_date")), start, end, "_m")
    names = ["avg_rating", "avg_accuracy", "avg_cleanliness", "avg_checkin", "avg_communication", "avg_value"]
    return rows.groupBy(C.norm_key("property_type").alias("property_type")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[C.round_to(C.exact_mean(s), 2, 5).alias(n) for s, n in zip(SCORE_COLUMNS, names)])


def top_hosts_by_revenue(fact: DataFrame, start=REPORT_START, end=REPORT_END, k: int = 10) -> DataFrame:
    """The k hosts with the highest estimated revenue in the window."""
    per_host = (in_window(fact, start, end).where(F.col("host_id").isNotNull()).groupBy("host_id")
                .agg(F.sum("est_revenue").cast(T.DecimalType(28, 2)).alias("revenue"),
                     F.count_distinct("listing_id").alias("n_listings"))
                .where(F.col("revenue").isNotNull()))
    order = [F.col("revenue").desc(), F.col("host_id").asc()]
    top = per_host.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "host_id", "revenue", "n_listings")


def area_trailing_12m_revenue(fact: DataFrame) -> DataFrame:
    """Per upper-cased area and month: the month's revenue and its trailing 12-month total."""
    monthly = fact.groupBy(F.upper("listing_neighbourhood").alias("area"), "month_start").agg(
        F.sum("est_revenue").cast(T.DecimalType(28, 2)).alias("revenue_month"))
    idx = F.year("month_start") * 12 + F.month("month_start")
    w = Window.partitionBy("area").orderBy(idx).rangeBetween(-11, 0)
    return monthly.select("area", "month_start", "revenue_month",
                          F.sum("revenue_month").over(w).cast(T.DecimalType(28, 2)).alias("revenue_12m"),
                          F.count(F.lit(1)).over(w).cast("int").alias("months_12m"))


def listing_survival_by_cohort(fact: DataFrame, horizons: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Per month in which listings first appear: how many of them appear again exactly
    3, 6 and 12 months later, and that as a share of the cohort.

    Each listing is reduced to its first month and the set of months it appears in
    (bounded by the time span), so the check needs no join back to the fact.
    """
    per_listing = (fact.where(F.col("listing_id").isNotNull()).groupBy("listing_id")
                   .agg(F.min("month_start").alias("cohort_month"), F.collect_set("month_start").alias("_months")))
    seen = [F.array_contains("_months", F.add_months("cohort_month", h)).alias(f"_in_{h}") for h in horizons]
    flagged = per_listing.select("cohort_month", *seen)
    aggs = [F.count(F.lit(1)).alias("listings")]
    for h in horizons:
        aggs.append(F.count_if(F.col(f"_in_{h}")).alias(f"retained_{h}m"))
    out = flagged.groupBy("cohort_month").agg(*aggs)
    return out.select("cohort_month", "listings",
                      *[c for h in horizons for c in (F.col(f"retained_{h}m"),
                                                      (F.col(f"retained_{h}m") / F.col("listings")).alias(f"share_{h}m"))])


def host_revenue_concentration(fact: DataFrame) -> DataFrame:
    """Per month, the share of revenue that the top 1% and top 10% of hosts earn.

    Hosts of equal revenue become one row with a count. Rows are ranked within narrow bins
    of revenue, and the bins among each other, so no task sorts all hosts of a month.
    """
    hosts = (fact.where(F.col("host_id").isNotNull() & F.col("est_revenue").isNotNull())
             .groupBy("month_start", "host_id").agg(F.sum("est_revenue").cast(T.DecimalType(28, 2)).alias("revenue")))
    size = F.signum("revenue") * F.floor(F.log2(F.abs("revenue") + 1) * 16)
    values = hosts.groupBy("month_start", "revenue").agg(F.count(F.lit(1)).alias("n")).withColumn("_bin", size)
    month = Window.partitionBy("month_start")
    bins = values.groupBy("month_start", "_bin").agg(F.sum("n").alias("_n")).select(
        "month_start", "_bin", F.sum("_n").over(month).alias("hosts"),
        (F.sum("_n").over(month.orderBy(F.desc("_bin"))) - F.col("_n")).alias("_before"))
    within = Window.partitionBy("month_start", "_bin").orderBy(F.desc("revenue"))
    ranked = (values.join(bins, ["month_start", "_bin"])
              .withColumn("_before", F.col("_before") + F.sum("n").over(within) - F.col("n")))

    def earned_by(part: int):
        top = F.ceil(F.col("hosts") / part)
        return F.sum(F.col("revenue") * F.greatest(F.lit(0), F.least("n", top - F.col("_before")))).cast("double")

    total = F.sum(F.col("revenue") * F.col("n")).cast(T.DecimalType(28, 2))
    return (ranked.groupBy("month_start", "hosts")
            .agg(total.alias("total_revenue"), earned_by(100).alias("_1"), earned_by(10).alias("_10"))
            .select("month_start", "hosts", "total_revenue",
                    *[F.try_divide(c, F.col("total_revenue").cast("double")).alias(f"top{c}pct_share") for c in ("_1", "_10")]))


def price_band_occupancy(fact: DataFrame) -> DataFrame:
    """Occupancy of active listings by price decile within each area and month.

    A row's decile follows from how many rows of its area and month are cheaper. The window
    runs over distinct prices, however many rows share one.
    """
    prices = (fact.where(F.col("has_availability") & F.col("price").isNotNull())
              .groupBy(F.upper(F.trim("listing_neighbourhood")).alias("area"), "month_start", "price")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("stays_in_month").alias("nights")))
    group = Window.partitionBy("area", "month_start")
    cheaper = F.sum("n").over(group.orderBy("price")) - F.col("n")
    decile = (F.floor(cheaper * 10 / F.sum("n").over(group)) + 1).cast("int")
    return (prices.withColumn("price_decile", decile).groupBy("area", "month_start", "price_decile")
            .agg(F.sum("n").alias("n_rows"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.sum("nights").cast("bigint").alias("booked_nights"))
            .withColumn("occupancy_rate", F.col("booked_nights") / (F.col("n_rows") * 30.0)))


def host_name_changes(history: DataFrame) -> DataFrame:
    """Changes of a host's name between its versions; versions without a name are passed over."""
    named = history.where(F.col("host_name").isNotNull())
    before = F.lag("host_name").over(Window.partitionBy("host_id").orderBy("valid_from"))
    return (named.withColumn("old_name", before).where(F.col("old_name") != F.col("host_name"))
            .select("host_id", F.col("valid_from").alias("changed_on"), "old_name", F.col("host_name").alias("new_name")))
