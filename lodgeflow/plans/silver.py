"""Silver layer: clean listings, the monthly fact and the four current dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import columns as C
from lodgeflow.functions.schemas import LISTING_COLUMNS, MONEY
from lodgeflow.operators.lookups import bounded_broadcast, distinct_codes, distinct_suburbs

#: Columns of the clean rows from which the monthly fact, the dimensions and their histories are built.
COLUMNS_USED = [
    "listing_id", "scraped_date", "host_id", "host_name", "host_since", "host_is_superhost", "host_neighbourhood",
    "listing_neighbourhood", "property_type", "room_type", "accommodates", "price", "has_availability",
    "availability_30", "review_scores_rating", "valid_from",
]


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def listings_clean(typed: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Typed current rows with the scrape date defaulted to ``as_of`` (today if unset).

    ``valid_from`` keeps the parsed scrape date (NULL when unreadable) and
    ``month_start`` is its month; ``loaded_at`` is dropped. One ``select``, no shuffle.
    """
    cols = [F.coalesce(F.col("scraped_date"), _as_of(as_of)).alias("scraped_date")
            if n == "scraped_date" else F.col(n) for n in LISTING_COLUMNS]
    return typed.select(*cols, "source_file",
                        F.col("scraped_date").alias("valid_from"),
                        C.month_start("scraped_date").alias("month_start"))


def stays_in_month(availability_30: str = "availability_30") -> Column:
    """Booked nights of a 30-night month: 30 minus free nights, NULL free nights as 0."""
    return (F.lit(30) - F.coalesce(F.col(availability_30), F.lit(0))).cast("int")


def est_revenue(price: str = "price", active: str = "has_availability") -> Column:
    """Price times booked nights for an active listing, else 0; NULL price gives NULL."""
    return F.when(F.col(active), (F.col(price) * stays_in_month()).try_cast(MONEY)) \
        .otherwise(F.lit(0).cast(MONEY))


def fact_listings_monthly(clean: DataFrame) -> DataFrame:
    """One row per clean row with its month, booked nights and estimated revenue."""
    return clean.select(
        "listing_id", C.month_start("scraped_date").alias("month_start"), "host_id",
        "listing_neighbourhood", "host_neighbourhood", "property_type", "room_type",
        "has_availability", "availability_30", "price", "review_scores_rating", "accommodates",
        stays_in_month().alias("stays_in_month"), est_revenue().alias("est_revenue"))


def dim_hosts(clean: DataFrame) -> DataFrame:
    """Each distinct host attribute combination with the last date it was seen."""
    return (clean.where(F.col("host_id").isNotNull())
            .groupBy("host_id", "host_name", "host_since", "host_is_superhost")
            .agg(F.max("valid_from").alias("snapshot_ts")))


def location_matches(suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """Suburb lookup rows with their area code, matched on area name ignoring case.

    Returns ``_suburb_key`` (lower-cased suburb), ``lga_name``, ``suburb_name`` and
    ``lga_code``. Both lookups are bounded and broadcast after a size check.
    """
    sub = distinct_suburbs(suburbs)
    code = bounded_broadcast(distinct_codes(codes).select(
        C.fold("lga_name").alias("_lga_key"), "lga_code"))
    return (sub.join(code, C.fold(sub["lga_name"]) == code["_lga_key"], "left")
               .select(C.fold("suburb_name").alias("_suburb_key"), "lga_name", "suburb_name", "lga_code"))


def dim_location(clean: DataFrame, suburbs: DataFrame, codes: DataFrame) -> DataFrame:
    """Each host neighbourhood with every suburb and area it matches, ignoring case.

    The listing rows are first reduced to one row per neighbourhood text (its last
    date seen), so the lookup joins touch a few thousand rows instead of every listing.
    """
    seen = (clean.where(F.col("host_neighbourhood").isNotNull())
            .groupBy("host_neighbourhood").agg(F.max("valid_from").alias("snapshot_ts")))
    matches = bounded_broadcast(location_matches(suburbs, codes))
    joined = seen.join(matches, C.fold(seen["host_neighbourhood"]) == matches["_suburb_key"], "left")
    return (joined.groupBy("host_neighbourhood", "lga_name", "suburb_name", "lga_code")
            .agg(F.max("snapshot_ts").alias("snapshot_ts")))


def seen_range(clean: DataFrame, key: str) -> DataFrame:
    """Each distinct non-NULL ``key`` with its first and last ``valid_from``."""
    return (clean.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min("valid_from").alias("first_seen_ts"), F.max("valid_from").alias("snapshot_ts")))


def dim_property(clean: DataFrame) -> DataFrame:
    return seen_range(clean, "property_type")


def dim_roomtype(clean: DataFrame) -> DataFrame:
    return seen_range(clean, "room_type")
