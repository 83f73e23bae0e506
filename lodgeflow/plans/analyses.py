"""Census-enriched analyses over the marts and the monthly fact.

The reporting window and the k of each ranking are arguments. Every analysis first
aggregates the large fact or mart down to one row per area, neighbourhood or host;
only those small frames meet the bounded census and area lookups, by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import columns as C
from lodgeflow.operators.lookups import bounded_broadcast, distinct_codes, distinct_suburbs
from lodgeflow.operators.ranking import best_per_group, top_bottom, top_k
from lodgeflow.sources.lookups import payload_number

# The reporting window of the original analyses: May 2020 to April 2021, inclusive.
REPORT_START = dt.date(2020, 5, 1)
REPORT_END = dt.date(2021, 4, 30)


def in_window(df: DataFrame, start=REPORT_START, end=REPORT_END, col: str = "month_start") -> DataFrame:
    """Rows whose ``col`` lies in the inclusive window."""
    return df.where(F.col(col).between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))


def census_figures(census: DataFrame, keys: dict[str, str], precision: int = 18, scale: int = 4) -> DataFrame:
    """Census rows as ``_code`` (code without its L, G, A prefix) plus named figures
    read from the payload: ``keys`` maps output name to payload key."""
    return census.select(C.census_code("lga_code").alias("_code"),
                         *[payload_number("payload", k, precision, scale).alias(n) for n, k in keys.items()])


def area_revenue(host_mart: DataFrame, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Per host area: mean of the monthly revenue per active listing in the window."""
    return (in_window(host_mart, start, end).groupBy("host_neighbourhood_lga")
            .agg(C.exact_mean("avg_est_revenue_active").alias("avg_revenue_per_active"))
            .withColumnRenamed("host_neighbourhood_lga", "lga_name"))


def lga_top_bottom_demographics(host_mart: DataFrame, codes: DataFrame, g01: DataFrame, g02: DataFrame,
                                start=REPORT_START, end=REPORT_END, k: int = 3,
                                rank_nulls: bool = False) -> DataFrame:
    """The k best and k worst host areas by mean revenue per active listing in the
    window, with median age, the 25-34 age count and household size.

    ``rank_nulls`` ranks areas without a revenue figure too, first from the top.
    """
    ranked = top_bottom(area_revenue(host_mart, start, end), "avg_revenue_per_active", k, rank_nulls)
    code = bounded_broadcast(distinct_codes(codes))
    with_code = ranked.join(code.select(C.fold("lga_name").alias("_n"), "lga_code").distinct(),
                            C.fold(ranked["lga_name"]) == F.col("_n"), "left")
    age = bounded_broadcast(census_figures(g01, {"age_25_34": "Age_25_34_yr_P"}, 20, 1))
    med = bounded_broadcast(census_figures(g02, {"median_age": "Median_age_persons",
                                                 "avg_household_size": "Average_household_size"}))
    g1 = with_code.join(age, with_code["lga_code"] == age["_code"], "left").drop("_code")
    g2 = g1.join(med, g1["lga_code"] == med["_code"], "left")
    return g2.select(
        "performance_group", "lga_name", "lga_code",
        C.round_to(F.col("avg_revenue_per_active"), 2, 20).alias("avg_revenue_per_active"),
        C.round_to(F.col("median_age"), 1, 10).alias("median_age"),
        C.round_to(F.col("age_25_34"), 1, 20).alias("age_25_34"),
        C.round_to(F.col("avg_household_size"), 2, 10).alias("avg_household_size"))


def neighbourhood_revenue(nb_mart: DataFrame) -> DataFrame:
    """Per listing neighbourhood: mean monthly revenue per active listing, all months."""
    return nb_mart.groupBy("listing_neighbourhood").agg(
        C.exact_mean("avg_est_revenue_active").alias("avg_rev_active"))


def age_revenue_points(nb_mart: DataFrame, suburbs: DataFrame, codes: DataFrame, g02: DataFrame) -> DataFrame:
    """Neighbourhoods read as suburbs, resolved suburb -> area -> code -> census median
    age, with their mean revenue per active listing. Incomplete pairs are dropped."""
    rev = neighbourhood_revenue(nb_mart)
    sub = bounded_broadcast(distinct_suburbs(suburbs).select(C.fold("suburb_name").alias("_s"),
                                                              F.upper("lga_name").alias("_a")).distinct())
    code = bounded_broadcast(distinct_codes(codes).select(F.upper("lga_name").alias("_a2"), "lga_code").distinct())
    age = bounded_broadcast(census_figures(g02, {"median_age": "Median_age_persons"}).distinct())
    j = (rev.join(sub, C.fold(rev["listing_neighbourhood"]) == sub["_s"])
            .join(code, F.col("_a") == F.col("_a2"))
            .join(age, F.col("lga_code") == F.col("_code")))
    return (j.where(F.col("median_age").isNotNull() & F.col("avg_rev_active").isNotNull())
             .select("listing_neighbourhood", "lga_code", "median_age",
                     F.col("avg_rev_active").cast("double").alias("avg_rev_active"))
             .distinct())


def line_fit(points: DataFrame, x: str, y: str) -> DataFrame:
    """Point count, Pearson correlation and least-squares slope and intercept of y on x.

    Built from population moments, so a constant x or y, or fewer than two points,
    gives NULL for the undefined values instead of an error.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    m = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.count(F.lit(1)).alias("n_points"), F.covar_pop(xs, ys).alias("_cxy"),
        F.var_pop(xs).alias("_vx"), F.var_pop(ys).alias("_vy"),
        F.avg(xs).alias("_mx"), F.avg(ys).alias("_my"))
    ok_x = (F.col("n_points") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok_x, F.col("_cxy") / F.col("_vx"))
    return m.select(
        F.col("n_points").cast("bigint").alias("n_points"),
        F.when(ok_x & (F.col("_vy") > 0), F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation"),
        slope.alias("slope"),
        F.when(ok_x, F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def age_revenue_regression(points: DataFrame) -> DataFrame:
    """How neighbourhood revenue per active listing follows the census median age."""
    return line_fit(points, "median_age", "avg_rev_active")


def best_listing_type(nb_mart: DataFrame, fact_scd: DataFrame, start=REPORT_START, end=REPORT_END,
                      k: int = 5) -> DataFrame:
    """In the k neighbourhoods with the highest mean revenue per active listing, the
    (property, room, capacity) mix with most mean active stays in the window, revenue
    breaking ties; ties are all kept."""
    rev = neighbourhood_revenue(nb_mart).where(F.col("avg_rev_active").isNotNull())
    top = top_k(rev, [F.col("avg_rev_active").desc(), F.col("listing_neighbourhood").asc()], k)
    # At most k rows: a proven bound, so the broadcast is safe at any data size.
    keys = F.broadcast(top.select(F.upper("listing_neighbourhood").alias("_top")).distinct())
    rows = (in_window(fact_scd, start, end)
            .withColumn("_nb", F.upper("listing_neighbourhood"))
            .join(keys, F.col("_nb") == F.col("_top"), "left_semi"))
    active = F.coalesce(F.col("has_availability"), F.lit(False))
    groups = rows.groupBy(F.col("_nb").alias("listing_neighbourhood"), "property_type", "room_type",
                          "accommodates").agg(
        C.exact_mean(F.when(active, F.col("stays_in_month"))).alias("_stays"),
        C.exact_mean(F.when(active, F.col("price") * F.col("stays_in_month"))).alias("_rev"))
    best = best_per_group(groups.where(F.col("_stays").isNotNull()), ["listing_neighbourhood"],
                          [F.col("_stays").desc_nulls_last(), F.col("_rev").desc_nulls_last()])
    return best.select("listing_neighbourhood", "property_type", "room_type", "accommodates",
                       C.round_to(F.col("_stays"), 2, 10).alias("avg_stays_active"),
                       C.round_to(F.col("_rev"), 2, 20).alias("avg_revenue_active"))


def multi_listing_hosts(fact: DataFrame) -> DataFrame:
    """Hosts with two or more listings over all months, with listing and area counts."""
    return (fact.where(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("n_listings"),
        F.count_distinct(F.upper("listing_neighbourhood")).alias("n_lgas"))
        .where(F.col("n_listings") >= 2))


def host_concentration(multi_hosts: DataFrame) -> DataFrame:
    """How many multi-listing hosts keep to one area, and how many do not."""
    return multi_hosts.agg(F.count_if(F.col("n_lgas") == 1).alias("hosts_single_lga"),
                           F.count_if(F.col("n_lgas") != 1).alias("hosts_multiple_lga"))


def single_listing_hosts(fact: DataFrame, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Hosts with exactly one distinct listing in the window (one row per host)."""
    return (in_window(fact, start, end).where(F.col("host_id").isNotNull())
            .groupBy("host_id").agg(F.count_distinct("listing_id").alias("_n"))
            .where(F.col("_n") == 1).select("host_id"))


def single_listing_host_count(fact: DataFrame, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Number of hosts with exactly one listing in the window."""
    return single_listing_hosts(fact, start, end).agg(F.count(F.lit(1)).alias("single_listing_hosts"))


def mortgage_coverage(fact: DataFrame, codes: DataFrame, g02: DataFrame, start=REPORT_START,
                      end=REPORT_END, per_area: bool = False) -> DataFrame:
    """Per area: single-listing hosts whose window revenue reaches twelve census median
    monthly mortgage repayments.

    By default a host qualifies with one listing overall in the window; ``per_area``
    tests one listing per host within each area instead.
    """
    rows = in_window(fact, start, end).where(F.col("host_id").isNotNull()) \
        .withColumn("_area", F.upper("listing_neighbourhood"))
    pairs = rows.groupBy("host_id", "_area").agg(
        F.sum("est_revenue").alias("total_revenue_12m"),
        F.count_distinct("listing_id").alias("_n"))
    if per_area:
        pairs = pairs.where(F.col("_n") == 1)
    else:
        pairs = pairs.join(single_listing_hosts(fact, start, end), "host_id", "left_semi")
    code = bounded_broadcast(distinct_codes(codes).select(F.upper("lga_name").alias("_a"), "lga_code").distinct())
    mort = bounded_broadcast(census_figures(g02, {"_mortgage": "Median_mortgage_repay_monthly"}))
    j = (pairs.join(code, F.col("_area") == F.col("_a"))
              .join(mort, F.col("lga_code") == F.col("_code"))
              .withColumn("annual_mortgage", F.col("_mortgage") * 12)
              .where(F.col("annual_mortgage").isNotNull()))
    covers = F.coalesce(F.col("total_revenue_12m") >= F.col("annual_mortgage"), F.lit(False))
    out = j.groupBy(F.col("_area").alias("lga_name")).agg(
        F.count_distinct("host_id").alias("total_hosts"),
        F.count_distinct(F.when(covers, F.col("host_id"))).alias("hosts_covering_mortgage"),
        C.exact_mean("total_revenue_12m").alias("_rev"),
        C.exact_mean("annual_mortgage").alias("_mort"))
    return out.select("lga_name", "total_hosts", "hosts_covering_mortgage",
                      C.percent(F.col("hosts_covering_mortgage"), F.col("total_hosts")).alias("pct_hosts_covering"),
                      C.round_to(F.col("_rev"), 0, 20).alias("avg_host_revenue"),
                      C.round_to(F.col("_mort"), 0, 20).alias("avg_annual_mortgage"))


def census_lga_profile(codes: DataFrame, g01: DataFrame, g02: DataFrame) -> DataFrame:
    """One row per distinct area of the code lookup with its main census figures."""
    lookup = codes.select("lga_code", "lga_name").distinct()
    a = bounded_broadcast(census_figures(g01, {"total_persons": "Tot_P_P", "age_25_34": "Age_25_34_yr_P"}))
    b = bounded_broadcast(census_figures(g02, {"median_age": "Median_age_persons",
                                               "avg_household_size": "Average_household_size",
                                               "median_mortgage_monthly": "Median_mortgage_repay_monthly"}))
    j = lookup.join(a, lookup["lga_code"] == a["_code"], "left").drop("_code")
    j = j.join(b, j["lga_code"] == b["_code"], "left").drop("_code")
    return j.select("lga_code", "lga_name",
                    *[F.col(c).cast(T.DecimalType(18, 4)).alias(c) for c in
                      ("total_persons", "age_25_34", "median_age", "avg_household_size", "median_mortgage_monthly")])
