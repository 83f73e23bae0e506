"""Bronze layer: typed raw rows with surrogate keys, and unchanged lookup copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import columns as C
from lodgeflow.functions.conform import typed_listing_columns


def typed_listings(current: DataFrame) -> DataFrame:
    """Current raw rows with the 22 listing columns parsed and typed, lineage kept."""
    return current.select(*typed_listing_columns(current), "source_file", "loaded_at")


def bronze_listings(current: DataFrame) -> DataFrame:
    """Typed current rows plus ``listing_sk`` over listing id and scrape date."""
    typed = typed_listings(current)
    return typed.select(C.surrogate_key("listing_id", "scraped_date").alias("listing_sk"), *typed.columns)


def bronze_lga_suburb(suburbs: DataFrame) -> DataFrame:
    """Loaded suburb rows plus ``suburb_sk`` over area name and suburb name, as stored."""
    return suburbs.select(C.surrogate_key("lga_name", "suburb_name").alias("suburb_sk"), *suburbs.columns)


def bronze_copy(df: DataFrame) -> DataFrame:
    """A loaded census or lookup table, unchanged."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns])
