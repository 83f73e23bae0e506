"""Data-quality audits of the silver tables, lookups and histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import columns as C
from lodgeflow.operators.lookups import bounded_broadcast
from lodgeflow.operators.quality import check_summary, not_null_failures, unique_failures

# The six silver assertions: (model, column, check).
SILVER_CHECKS = [
    ("listings_clean", "listing_id", "not_null"),
    ("dim_hosts", "host_id", "not_null"),
    ("dim_hosts", "host_id", "unique"),
    ("dim_location", "host_neighbourhood", "not_null"),
    ("dim_property", "property_type", "not_null"),
    ("dim_roomtype", "room_type", "not_null"),
]


def _silver_tables(wh) -> dict[str, DataFrame]:
    return {"listings_clean": wh.clean, "dim_hosts": wh.dim_hosts, "dim_location": wh.dim_location,
            "dim_property": wh.dim_property, "dim_roomtype": wh.dim_roomtype}


def silver_quality_checks(wh) -> DataFrame:
    """One row per silver assertion with its failing count and verdict."""
    tables = _silver_tables(wh)
    rows = [check_summary(tables[m], m, c, k) for m, c, k in SILVER_CHECKS]
    return reduce(DataFrame.unionByName, rows)


def failing_rows(wh, model: str, column: str, check: str) -> DataFrame:
    """The rows behind one assertion's failures: NULL rows, or repeated key values."""
    df = _silver_tables(wh)[model]
    return not_null_failures(df, column) if check == "not_null" else unique_failures(df, column)


def listing_month_grain_violations(clean: DataFrame) -> DataFrame:
    """Listings with more than one clean row in a month of the monthly fact."""
    return (clean.where(F.col("listing_id").isNotNull())
            .groupBy("listing_id", C.month_start("scraped_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("scraped_date").alias("n_scrape_dates"))
            .where(F.col("n_rows") > 1))


def host_attribute_conflicts(hosts: DataFrame) -> DataFrame:
    """Hosts with several attribute combinations in the host dimension."""
    return (hosts.where(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("host_name").alias("n_names"),
        F.count_distinct("host_since").alias("n_since"),
        F.count_distinct("host_is_superhost").alias("n_flags"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen")).where(F.col("n_rows") > 1))


def unmapped_neighbourhoods(clean: DataFrame, suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """Neighbourhood names that no lookup row matches ignoring case, with row counts.

    Names are counted first (one row per distinct text), then anti-joined against the
    broadcast lookup names, so the listing rows never meet the lookups directly.
    """
    sub = bounded_broadcast(suburbs.where(F.col("suburb_name").isNotNull())
                            .select(C.fold("suburb_name").alias("_k")).distinct())
    lga = bounded_broadcast(codes.where(F.col("lga_name").isNotNull())
                            .select(C.fold("lga_name").alias("_k")).distinct())
    host = (clean.where(F.col("host_neighbourhood").isNotNull()).groupBy("host_neighbourhood").count()
            .join(sub, C.fold("host_neighbourhood") == F.col("_k"), "left_anti")
            .select(F.lit("host_neighbourhood").alias("kind"), F.col("host_neighbourhood").alias("value"),
                    F.col("count").alias("n_rows")))
    area = (clean.where(F.col("listing_neighbourhood").isNotNull()).groupBy("listing_neighbourhood").count()
            .join(lga, C.fold("listing_neighbourhood") == F.col("_k"), "left_anti")
            .select(F.lit("listing_neighbourhood").alias("kind"), F.col("listing_neighbourhood").alias("value"),
                    F.col("count").alias("n_rows")))
    return host.unionByName(area)


def ambiguous_suburbs(suburbs: DataFrame) -> DataFrame:
    """Suburbs (ignoring case) that the lookup places in more than one area."""
    pairs = (suburbs.where(F.col("suburb_name").isNotNull() & F.col("lga_name").isNotNull())
             .select(F.upper("suburb_name").alias("suburb_name"), F.upper("lga_name").alias("lga_name")).distinct())
    return (pairs.groupBy("suburb_name").agg(F.count(F.lit(1)).alias("n_lgas"),
                                             F.sort_array(F.collect_list("lga_name")).alias("lga_names"))
            .where(F.col("n_lgas") > 1))


def _overlapping_pairs(history: DataFrame, key: str) -> DataFrame:
    """Per key, the number of version pairs whose half-open intervals intersect.

    Counted with one sorted sweep per key instead of pairing versions: all pairs minus
    the disjoint ones, where a pair is disjoint when one version ends at or before the
    other starts. Ends and starts are merged in one ordered stream; at each start, the
    running count of ends seen so far is the number of versions wholly before it. A
    version that ends when it starts covers no time and overlaps nothing.
    """
    covers_time = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    v = history.where(F.col(key).isNotNull() & covers_time).select(key, "valid_from", "valid_to")
    far = C.open_end()
    events = v.select(key, F.col("valid_from").alias("_at"), F.lit(1).alias("_kind")).unionByName(
        v.select(key, F.coalesce("valid_to", far).alias("_at"), F.lit(0).alias("_kind"))
        .where(F.col("valid_to").isNotNull()))
    w = (Window.partitionBy(key).orderBy("_at", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ended = events.withColumn("_ends", F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(w))
    disjoint = ended.where(F.col("_kind") == 1).groupBy(key).agg(F.sum("_ends").alias("_disjoint"))
    counts = v.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(disjoint, key, "left").select(
        key, (F.col("_n") * (F.col("_n") - 1) / 2 - F.coalesce("_disjoint", F.lit(0))).cast("bigint").alias("_overlaps"))


def history_integrity(history: DataFrame, key: str, name: str) -> DataFrame:
    """One row: versions, keys, keys without exactly one open version, overlapping pairs."""
    per_key = history.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"), F.count_if(F.col("valid_to").isNull()).alias("_open"))
    overlaps = _overlapping_pairs(history, key)
    j = per_key.join(overlaps, key, "left")
    return j.agg(
        F.sum("_versions").cast("bigint").alias("versions"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count_if(F.col("_open") != 1).cast("bigint").alias("bad_open"),
        F.coalesce(F.sum("_overlaps"), F.lit(0)).cast("bigint").alias("overlaps"),
    ).select(F.lit(name).alias("history"), "versions", "keys", "bad_open", "overlaps",
             ((F.col("bad_open") == 0) & (F.col("overlaps") == 0)).alias("passed"))


def history_integrity_checks(histories: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Integrity rows of several histories: ``{name: (history, key)}``."""
    return reduce(DataFrame.unionByName, [history_integrity(h, k, n) for n, (h, k) in histories.items()])


def superhost_transitions(host_history: DataFrame) -> DataFrame:
    """Each change of a host's superhost flag between consecutive flagged versions."""
    flagged = host_history.where(F.col("host_id").isNotNull() & F.col("host_is_superhost").isNotNull())
    w = Window.partitionBy("host_id").orderBy("valid_from")
    prev = flagged.withColumn("from_flag", F.lag("host_is_superhost").over(w))
    return (prev.where(F.col("from_flag").isNotNull() & (F.col("from_flag") != F.col("host_is_superhost")))
            .select("host_id", F.col("valid_from").alias("changed_on"), "from_flag",
                    F.col("host_is_superhost").alias("to_flag")))
