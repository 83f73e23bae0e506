"""Type-2 histories of the four silver dimensions.

Two routes build the same history. ``*_history`` backfills it from the clean rows in one
aggregation, as if a snapshot had been merged after every month of data; the merge
route (``merge_*``) applies one batch to a stored history, the way a scheduled run does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators import history as H
from lodgeflow.operators.lookups import bounded_broadcast
from lodgeflow.plans import silver

HOST_ATTRS = ["host_name", "host_since", "host_is_superhost"]
LOCATION_ATTRS = ["lga_name", "suburb_name", "lga_code"]

HISTORY_COLUMNS = {
    "host": ["host_id", *HOST_ATTRS, "snapshot_ts", "valid_from", "valid_to"],
    "location": ["host_neighbourhood", *LOCATION_ATTRS, "snapshot_ts", "valid_from", "valid_to"],
    "property": ["property_type", "first_seen_ts", "snapshot_ts", "valid_from", "valid_to"],
    "roomtype": ["room_type", "first_seen_ts", "snapshot_ts", "valid_from", "valid_to"],
}
HISTORY_KEYS = {"host": "host_id", "location": "host_neighbourhood",
                "property": "property_type", "roomtype": "room_type"}


def host_history(clean: DataFrame) -> DataFrame:
    """Host versions: per host and month seen, its latest attributes of that month."""
    rows = clean.select("host_id", *HOST_ATTRS, "valid_from")
    return H.monthly_versions(rows, "host_id", "valid_from", HOST_ATTRS).select(*HISTORY_COLUMNS["host"])


def best_location_match(suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """Per lower-cased suburb, the greatest (lga_name, suburb_name, lga_code) match."""
    m = silver.location_matches(suburbs, codes)
    best = F.max(F.struct(*[F.col(a) for a in LOCATION_ATTRS])).alias("_m")
    return m.groupBy("_suburb_key").agg(best).select(
        "_suburb_key", *[F.col(f"_m.{a}").alias(a) for a in LOCATION_ATTRS])


def location_history(clean: DataFrame, suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """Neighbourhood versions; a suburb lying in two areas keeps the greater area name."""
    rows = clean.select("host_neighbourhood", "valid_from")
    versions = H.monthly_versions(rows, "host_neighbourhood", "valid_from")
    match = bounded_broadcast(best_location_match(suburbs, codes))
    joined = versions.join(match, F.lower(versions["host_neighbourhood"]) == match["_suburb_key"], "left")
    return joined.select(*HISTORY_COLUMNS["location"])


def _type_history(clean: DataFrame, key: str) -> DataFrame:
    rows = clean.select(key, "valid_from")
    firsts = (rows.where(F.col(key).isNotNull() & F.col("valid_from").isNotNull())
              .groupBy(key, F.trunc("valid_from", "month").alias("_month"))
              .agg(F.min("valid_from").alias("_first"), F.max("valid_from").alias("snapshot_ts")))
    w = Window.partitionBy(key).orderBy("snapshot_ts")
    running = Window.partitionBy(key).orderBy("snapshot_ts").rowsBetween(Window.unboundedPreceding, 0)
    return (firsts.withColumn("first_seen_ts", F.min("_first").over(running))
                  .withColumn("valid_from", F.col("snapshot_ts"))
                  .withColumn("valid_to", F.lead("snapshot_ts").over(w))
                  .select(key, "first_seen_ts", "snapshot_ts", "valid_from", "valid_to"))


def property_history(clean: DataFrame) -> DataFrame:
    """Property-type versions, one per month the type was seen."""
    return _type_history(clean, "property_type")


def roomtype_history(clean: DataFrame) -> DataFrame:
    """Room-type versions, one per month the type was seen."""
    return _type_history(clean, "room_type")


def empty_history(spark, kind: str, like: DataFrame) -> DataFrame:
    """An empty history with the columns of ``like`` (a history of the same kind)."""
    return spark.createDataFrame([], like.select(*HISTORY_COLUMNS[kind]).schema)


def merge_hosts(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a ``dim_hosts`` batch into a host history by the timestamp rule."""
    return H.scd2_merge(history, batch, "host_id", HOST_ATTRS).select(*HISTORY_COLUMNS["host"])


def merge_hosts_in_turn(open_versions: DataFrame, clean: DataFrame, turn: str) -> DataFrame:
    """Merge the hosts of many batches of clean rows, told apart and ordered by ``turn``, into open host versions."""
    rows = clean.select("host_id", *HOST_ATTRS, F.col("valid_from").alias("snapshot_ts"), turn)
    return H.scd2_merge_in_turn(open_versions, rows, "host_id", HOST_ATTRS, turn).select(*HISTORY_COLUMNS["host"])


def merge_locations(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a ``dim_location`` batch into a location history."""
    return H.scd2_merge(history, batch, "host_neighbourhood", LOCATION_ATTRS).select(*HISTORY_COLUMNS["location"])


def merge_types(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Merge a ``dim_property``/``dim_roomtype`` batch; ``first_seen_ts`` rides along."""
    kind = "property" if key == "property_type" else "roomtype"
    return H.scd2_merge(history, batch, key, ["first_seen_ts"]).select(*HISTORY_COLUMNS[kind])
