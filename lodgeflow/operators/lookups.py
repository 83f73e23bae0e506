"""Lookup joins against the bounded census and area tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task; beyond it they are joined
# with a shuffle. The area and census lookups hold a few hundred rows.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast after checking it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows; a larger side is returned unmarked
    and joins by shuffle, so a lookup that grows never overwhelms executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def distinct_codes(codes: DataFrame) -> DataFrame:
    """Distinct (lga_code, lga_name) rows of the area code lookup with a name."""
    return codes.where(F.col("lga_name").isNotNull()).select("lga_code", "lga_name").distinct()


def distinct_suburbs(suburbs: DataFrame) -> DataFrame:
    """Distinct (suburb_name, lga_name) rows of the suburb lookup with a suburb."""
    return suburbs.where(F.col("suburb_name").isNotNull()).select("suburb_name", "lga_name").distinct()
