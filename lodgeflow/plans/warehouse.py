"""The warehouse as one lazily built graph of DataFrames, and its full refresh job.

:class:`ListingWarehouse` wires every layer to the one below it: raw rows, current
rows, bronze, silver, histories, gold and marts. Each attribute is a lazy plan built on
first use, so a job that needs only one mart plans only its inputs, and Catalyst prunes
the columns and pushes filters through the whole chain down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.plans import bronze, gold, marts, raw, silver, snapshots
from lodgeflow.sources import lookups
from lodgeflow.session import stage_table
from lodgeflow.sources.tables import SourceTables


class ListingWarehouse:
    """Lazy layers of the listings warehouse over one folder of source tables.

    ``as_of`` is the run date used for listings without a readable scrape date
    (today when unset). ``latest_prior=False`` resolves a fact month that falls in a
    gap between versions to the oldest earlier version instead of the latest.
    ``stage_clean`` writes what the layers above read of the clean rows once as a Parquet table
    under the checkpoint folder, for jobs that read them in many branches (the gold fact reads them
    for the fact, four histories and four probe sets); each branch then scans only its columns
    instead of re-reading and re-parsing the raw rows.
    """

    def __init__(self, sources: SourceTables, as_of: dt.date | str | None = None,
                 latest_prior: bool = True, stage_clean: bool = False):
        self.stage_clean = stage_clean
        self.sources = sources
        self.spark: SparkSession = sources.spark
        self.as_of = as_of
        self.latest_prior = latest_prior

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "ListingWarehouse":
        return cls(SourceTables(spark, folder), **kwargs)

    # Raw and bronze -------------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return self.sources.listing_scrapes

    @cached_property
    def current(self) -> DataFrame:
        return raw.latest_file_loads(self.raw)

    @cached_property
    def typed(self) -> DataFrame:
        return bronze.typed_listings(self.current)

    @cached_property
    def codes(self) -> DataFrame:
        return lookups.ingest_lga_codes(self.sources.lga_codes, "lga_codes")

    @cached_property
    def suburbs(self) -> DataFrame:
        return lookups.ingest_lga_suburbs(self.sources.lga_suburbs, "lga_suburbs")

    @cached_property
    def census_g01(self) -> DataFrame:
        return lookups.ingest_census(self.sources.census_g01, "census_g01")

    @cached_property
    def census_g02(self) -> DataFrame:
        return lookups.ingest_census(self.sources.census_g02, "census_g02")

    # Silver -----------------------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return silver.listings_clean(self.typed, self.as_of)

    @cached_property
    def _clean_used(self) -> DataFrame:
        """The clean rows as fact, dimensions and histories read them."""
        return stage_table(self.clean.select(*silver.COLUMNS_USED), "listings-clean") if self.stage_clean else self.clean

    @cached_property
    def fact(self) -> DataFrame:
        return silver.fact_listings_monthly(self._clean_used)

    @cached_property
    def dim_hosts(self) -> DataFrame:
        return silver.dim_hosts(self._clean_used)

    @cached_property
    def dim_location(self) -> DataFrame:
        return silver.dim_location(self._clean_used, self.suburbs, self.codes)

    @cached_property
    def dim_property(self) -> DataFrame:
        return silver.dim_property(self._clean_used)

    @cached_property
    def dim_roomtype(self) -> DataFrame:
        return silver.dim_roomtype(self._clean_used)

    # Histories --------------------------------------------------------------------
    @cached_property
    def host_history(self) -> DataFrame:
        return snapshots.host_history(self._clean_used)

    @cached_property
    def location_history(self) -> DataFrame:
        return snapshots.location_history(self._clean_used, self.suburbs, self.codes)

    @cached_property
    def property_history(self) -> DataFrame:
        return snapshots.property_history(self._clean_used)

    @cached_property
    def roomtype_history(self) -> DataFrame:
        return snapshots.roomtype_history(self._clean_used)

    # Gold -------------------------------------------------------------------------
    @cached_property
    def dim_host_scd(self) -> DataFrame:
        return gold.dim_host_scd(self.host_history)

    @cached_property
    def dim_location_scd(self) -> DataFrame:
        return gold.dim_location_scd(self.location_history)

    @cached_property
    def dim_property_scd(self) -> DataFrame:
        return gold.dim_property_scd(self.property_history)

    @cached_property
    def dim_roomtype_scd(self) -> DataFrame:
        return gold.dim_roomtype_scd(self.roomtype_history)

    @cached_property
    def fact_enriched(self) -> DataFrame:
        return gold.fact_with_versions(self.fact, self.dim_host_scd, self.dim_location_scd,
                                       self.dim_property_scd, self.dim_roomtype_scd, self.latest_prior)

    @cached_property
    def fact_scd(self) -> DataFrame:
        return gold.fact_listings_monthly_scd(self.fact_enriched)

    # Marts ------------------------------------------------------------------------
    @cached_property
    def listing_neighbourhood_mart(self) -> DataFrame:
        return marts.listing_neighbourhood_mart(self.fact_enriched)

    @cached_property
    def property_type_mart(self) -> DataFrame:
        return marts.property_type_mart(self.fact_enriched)

    @cached_property
    def host_neighbourhood_mart(self) -> DataFrame:
        return marts.host_neighbourhood_mart(self.fact_enriched)


# Built tables in dependency order; bronze copies carry the loaded lookup names.
REFRESH_ORDER = [
    "bronze_listings", "bronze_lga_suburb", "bronze_census_g01", "bronze_census_g02", "bronze_lga_codes",
    "listings_clean", "dim_hosts", "dim_location", "dim_property", "dim_roomtype", "fact_listings_monthly",
    "snapshot_host", "snapshot_location", "snapshot_property", "snapshot_roomtype",
    "dim_host_scd", "dim_location_scd", "dim_property_scd", "dim_roomtype_scd", "fact_listings_monthly_scd",
    "dm_listing_neighbourhood", "dm_property_type", "dm_host_neighbourhood",
]


def refresh_warehouse(wh: ListingWarehouse, target: str) -> DataFrame:
    """Rebuild every layer under ``target`` in dependency order; report row counts.

    Each layer is written as a new version and read back before the next layer is planned,
    so every step starts from stored Parquet: lineage stays short and a lost executor
    recomputes one layer at most. A table switches to its new version only once that is
    complete, so a refresh that stops leaves every table readable, and a rerun goes on from
    there. ``VersionedTable(spark, f"{target}/{name}").read()`` reads a table; versions before
    the last are no longer needed once no query reads them, and are left for their owner to delete.
    Histories are merged, not rebuilt: the first run backfills them, later runs merge
    the months that arrived since, one after the other, into the open versions and
    append only the versions that closed, which leaves them unchanged when the input
    is unchanged.
    """
    from lodgeflow.operators.quality import check_summary
    from lodgeflow.plans.audits import SILVER_CHECKS
    from lodgeflow.sources.versioned import VersionedTable, merge_history

    spark = wh.spark
    target = target.rstrip("/")
    counts: dict[str, int] = {}

    def store(name: str, df: DataFrame, partition: str | None = None) -> DataFrame:
        table = VersionedTable(spark, f"{target}/{name}")
        table.commit(df, partition=partition)
        counts[name] = table.rows()
        return table.read().select(*df.columns)

    b_listings = store("bronze_listings", bronze.bronze_listings(wh.current))
    suburbs = store("bronze_lga_suburb", bronze.bronze_lga_suburb(wh.suburbs)).drop("suburb_sk")
    g01 = store("bronze_census_g01", bronze.bronze_copy(wh.census_g01))
    g02 = store("bronze_census_g02", bronze.bronze_copy(wh.census_g02))
    codes = store("bronze_lga_codes", bronze.bronze_copy(wh.codes))

    clean = store("listings_clean", silver.listings_clean(b_listings.drop("listing_sk"), wh.as_of))
    dims = {
        "dim_hosts": store("dim_hosts", silver.dim_hosts(clean)),
        "dim_location": store("dim_location", silver.dim_location(clean, suburbs, codes)),
        "dim_property": store("dim_property", silver.dim_property(clean)),
        "dim_roomtype": store("dim_roomtype", silver.dim_roomtype(clean)),
    }
    failing = [(m, c, k) for m, c, k in SILVER_CHECKS
               if check_summary(dims.get(m, clean), m, c, k).first()["failures"] > 0]
    if failing:
        logging.getLogger(__name__).warning("silver checks failing: %s", failing)
    fact = store("fact_listings_monthly", silver.fact_listings_monthly(clean), "month_start")

    monthly = {
        "snapshot_host": ("host_id", snapshots.host_history(clean)),
        "snapshot_location": ("host_neighbourhood", snapshots.location_history(clean, suburbs, codes)),
        "snapshot_property": ("property_type", snapshots.property_history(clean)),
        "snapshot_roomtype": ("room_type", snapshots.roomtype_history(clean)),
    }
    histories = {}
    for name, (key, versions) in monthly.items():
        histories[name] = merge_history(versions, key, f"{target}/history/{name}")
        counts[name] = histories[name].count()

    hosts = store("dim_host_scd", gold.dim_host_scd(histories["snapshot_host"]))
    locations = store("dim_location_scd", gold.dim_location_scd(histories["snapshot_location"]))
    properties = store("dim_property_scd", gold.dim_property_scd(histories["snapshot_property"]))
    rooms = store("dim_roomtype_scd", gold.dim_roomtype_scd(histories["snapshot_roomtype"]))
    enriched = gold.fact_with_versions(fact, hosts, locations, properties, rooms, wh.latest_prior)
    stored = store("fact_scd_enriched", enriched.drop("listing_month_sk"), "month_start")  # worked out again from two columns, as it doesn't compress
    counts.pop("fact_scd_enriched")
    fact_scd = store("fact_listings_monthly_scd", gold.fact_listings_monthly_scd(gold.with_listing_key(stored)), "month_start")
    del fact_scd
    for name, df in (("dm_listing_neighbourhood", marts.listing_neighbourhood_mart(stored)),
                     ("dm_property_type", marts.property_type_mart(stored)),
                     ("dm_host_neighbourhood", marts.host_neighbourhood_mart(stored))):
        marts.publish(spark, store(name, df), name)
    schema = "table_name string, row_count bigint"
    return spark.createDataFrame([(n, counts[n]) for n in REFRESH_ORDER], schema)
