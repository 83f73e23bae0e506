"""Gold layer: versioned dimensions with surrogate keys and the point-in-time fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import columns as C
from lodgeflow.operators import history as H

FACT_SCD_COLUMNS = [
    "listing_month_sk", "month_start", "host_sk", "location_sk", "property_sk", "roomtype_sk",
    "host_id", "listing_neighbourhood", "host_neighbourhood", "property_type", "room_type",
    "has_availability", "availability_30", "price", "review_scores_rating", "stays_in_month",
    "est_revenue", "accommodates",
]


def dim_host_scd(host_history: DataFrame) -> DataFrame:
    """Host versions with ``host_sk`` and an open end closed at 9999-12-31."""
    return host_history.select(
        C.surrogate_key("host_id", "valid_from").alias("host_sk"), "host_id", "host_name",
        "host_since", "host_is_superhost", "valid_from",
        F.coalesce("valid_to", C.open_end()).alias("valid_to"))


def dim_location_scd(location_history: DataFrame) -> DataFrame:
    """Neighbourhood versions with ``location_sk``, area name and code."""
    return location_history.select(
        C.surrogate_key("host_neighbourhood", "valid_from").alias("location_sk"),
        "host_neighbourhood", "lga_name", "lga_code", "valid_from",
        F.coalesce("valid_to", C.open_end()).alias("valid_to"))


def _type_scd(history: DataFrame, key: str, sk: str) -> DataFrame:
    closed = H.close_intervals(history.select(key, "first_seen_ts", "snapshot_ts"), key, "snapshot_ts",
                               C.open_end())
    return closed.select(C.surrogate_key(key, "valid_from").alias(sk), key, "first_seen_ts",
                         "valid_from", "valid_to")


def dim_property_scd(property_history: DataFrame) -> DataFrame:
    """Property-type versions; validity recomputed from consecutive snapshot dates."""
    return _type_scd(property_history, "property_type", "property_sk")


def dim_roomtype_scd(roomtype_history: DataFrame) -> DataFrame:
    """Room-type versions; validity recomputed from consecutive snapshot dates."""
    return _type_scd(roomtype_history, "room_type", "roomtype_sk")


def fact_with_versions(fact: DataFrame, hosts: DataFrame, locations: DataFrame,
                       properties: DataFrame, rooms: DataFrame, latest_prior: bool = True) -> DataFrame:
    """The monthly fact with its four versions resolved at ``month_start``.

    Besides the gold fact's columns it carries ``host_is_superhost`` of the chosen host
    version and ``location_lga_name`` of the chosen location version, so the marts need
    no second join against the dimensions.

    Each version choice is resolved once per distinct (key, month) probe; the probes
    read only the key and date columns. Host versions never overlap (each ends where
    the next begins), so hosts, the dimension that grows with the data, resolve by one
    sort per host rather than by pairing probes with versions, and only for results that
    read their columns. ``host_sk`` is worked out from the chosen version's start, as keys don't
    compress. Resolved probe tables with a checked small size are broadcast, so those joins never
    shuffle the fact.
    """
    f = fact.select(
        "listing_id", "month_start", "host_id", "listing_neighbourhood",
        C.norm_key("host_neighbourhood").alias("host_neighbourhood"),
        C.norm_key("property_type").alias("property_type"),
        C.norm_key("room_type").alias("room_type"),
        "has_availability", "availability_30", "price", "review_scores_rating",
        "stays_in_month", "est_revenue", "accommodates")
    specs = [
        dict(versions=hosts.withColumn("_host_from", F.col("valid_from")), fact_key=F.col("host_id"), version_key=F.col("host_id"), sk="_host_from",
             carry=["host_is_superhost"], non_overlapping=True, types={"_pk": "bigint", "_host_from": "date", "host_is_superhost": "boolean"}),
        dict(versions=locations.withColumnRenamed("lga_name", "location_lga_name"),
             fact_key=F.col("host_neighbourhood"), version_key=C.norm_key("host_neighbourhood"), sk="location_sk",
             carry=["location_lga_name"],
             types={"_pk": "string", "location_sk": "string", "location_lga_name": "string"}),
        dict(versions=properties, fact_key=F.col("property_type"), version_key=C.norm_key("property_type"),
             sk="property_sk", types={"_pk": "string", "property_sk": "string"}),
        dict(versions=rooms, fact_key=F.col("room_type"), version_key=C.norm_key("room_type"),
             sk="roomtype_sk", types={"_pk": "string", "roomtype_sk": "string"}),
    ]
    for spec in specs:
        spec["latest_prior"] = latest_prior
    host_sk = F.when(F.col("_host_from").isNotNull(), C.surrogate_key("host_id", "_host_from"))
    return with_listing_key(H.attach_many(f, specs, "month_start").withColumn("host_sk", host_sk).drop("_host_from"))


def with_listing_key(fact: DataFrame) -> DataFrame:
    """The fact with ``listing_month_sk``, its key of listing and month."""
    return fact.withColumn("listing_month_sk", C.surrogate_key("listing_id", "month_start"))


def fact_listings_monthly_scd(enriched: DataFrame) -> DataFrame:
    """The gold fact's columns of :func:`fact_with_versions`."""
    return enriched.select(*FACT_SCD_COLUMNS)
