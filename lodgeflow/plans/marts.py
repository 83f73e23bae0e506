"""KPI marts by listing neighbourhood, by listing type, and by the host's area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions import columns as C
from lodgeflow.operators.kpi import listing_kpis

PROPERTY_KEYS = ["property_type", "room_type", "accommodates"]


def listing_neighbourhood_mart(enriched: DataFrame, literal: bool = False) -> DataFrame:
    """Monthly KPIs per listing neighbourhood text; stays count active rows only."""
    return listing_kpis(enriched, ["listing_neighbourhood"], stays_active_only=True,
                        literal="neighbourhood" if literal else None)


def property_type_mart(enriched: DataFrame, literal: bool = False) -> DataFrame:
    """Monthly KPIs per (property type, room type, capacity); stays count every row."""
    return listing_kpis(enriched, PROPERTY_KEYS, stays_active_only=False,
                        literal="property" if literal else None)


def _host_area_measures(rows: DataFrame) -> DataFrame:
    active_rev = F.when(F.col("has_availability"), F.col("est_revenue"))
    return rows.groupBy("host_neighbourhood_lga", "month_start").agg(
        F.count_distinct("host_id").alias("distinct_hosts"),
        C.round_to(C.exact_mean(active_rev), 2, 20).alias("avg_est_revenue_active"),
        C.round_to(F.try_divide(F.sum("est_revenue").cast("decimal(38,6)"),
                                F.when(F.count_distinct("host_id") > 0, F.count_distinct("host_id"))
                                .cast("decimal(20,0)")), 2, 20).alias("est_revenue_per_host"))


def host_neighbourhood_mart(enriched: DataFrame) -> DataFrame:
    """Per host area (the matched location version's area name) and month: distinct
    hosts, mean revenue per active listing and revenue per host. Rows whose version is
    missing or has no area name are dropped."""
    rows = (enriched.where(F.col("host_neighbourhood").isNotNull() & F.col("location_lga_name").isNotNull())
            .select(F.col("location_lga_name").alias("host_neighbourhood_lga"), "month_start", "host_id",
                    "has_availability", "est_revenue"))
    return _host_area_measures(rows)


def host_neighbourhood_mart_every_version(fact_scd: DataFrame, locations: DataFrame) -> DataFrame:
    """The host-area mart pairing each fact row with every location version of its
    neighbourhood name, whatever the dates, so a row counts once per version.

    Fact rows are first reduced per (neighbourhood, month, host); only those partial
    sums meet the version list, so the repetition never materializes row by row.
    """
    active = F.coalesce(F.col("has_availability"), F.lit(False))
    part = (fact_scd.where(F.col("host_neighbourhood").isNotNull())
            .groupBy("host_neighbourhood", "month_start", "host_id")
            .agg(F.sum("est_revenue").alias("_rev"), F.count("est_revenue").alias("_n_rev"),
                 F.sum(F.when(active, F.col("est_revenue"))).alias("_act_rev"),
                 F.count(F.when(active, F.col("est_revenue"))).alias("_n_act")))
    versions = (locations.where(F.col("lga_name").isNotNull())
                .select(F.lower("host_neighbourhood").alias("_nb"), F.col("lga_name").alias("host_neighbourhood_lga")))
    pairs = part.join(versions, part["host_neighbourhood"] == versions["_nb"])
    hosts = F.count_distinct("host_id")
    return pairs.groupBy("host_neighbourhood_lga", "month_start").agg(
        hosts.alias("distinct_hosts"),
        C.round_to(F.try_divide(F.sum("_act_rev").cast("decimal(38,6)"),
                                F.when(F.sum("_n_act") > 0, F.sum("_n_act")).cast("decimal(20,0)")), 2, 20)
        .alias("avg_est_revenue_active"),
        C.round_to(F.try_divide(F.sum("_rev").cast("decimal(38,6)"),
                                F.when(hosts > 0, hosts).cast("decimal(20,0)")), 2, 20)
        .alias("est_revenue_per_host"))


def publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Expose a mart to SQL as a temporary view named ``name``; nothing is stored."""
    df.createOrReplaceTempView(name)
    return spark.table(name)
