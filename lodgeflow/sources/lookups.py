"""Loaders for the census tables and the area lookups.

Exports of these tables carry their key columns under varying names, so columns are
found by name pattern rather than position. Census rows are stored as the area code
plus one JSON object of all non-empty figures, which keeps a wide, drifting layout in a
fixed two-column table; figures are read back one key at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import columns as C


def _load_time(loaded_at) -> Column:
    if loaded_at is None:
        return F.localtimestamp()
    return F.lit(loaded_at).cast(T.TimestampNTZType())


def find_column(df: DataFrame, prefix: str | None = None, contains: tuple[str, ...] = ()) -> str:
    """First column whose lower-cased name starts with ``prefix`` and contains every
    substring of ``contains``. Raises ``ValueError`` naming the pattern when none does."""
    for name in df.columns:
        low = name.strip().lower()
        if prefix is not None and not low.startswith(prefix):
            continue
        if all(part in low for part in contains):
            return name
    wanted = prefix if prefix is not None else " and ".join(contains)
    raise ValueError(f"no column matching {wanted!r} among {df.columns}")


def _is_unnamed(name: str) -> bool:
    low = name.strip().lower()
    return low == "" or low.startswith("unnamed") or re.fullmatch(r"_c\d+", low) is not None


def ingest_census(df: DataFrame, source_file: str, loaded_at=None) -> DataFrame:
    """One row per census row: its code text unchanged and a JSON object of the other
    non-NULL columns, keys in their original case.

    Fails with ``ValueError`` when no column name starts with ``lga_code``.
    """
    code = find_column(df, prefix="lga_code")
    figures = []
    for field in df.schema.fields:
        if field.name == code:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = C.nan_to_null(c)
        figures.append(c.alias(field.name))
    return df.select(
        F.col(code).cast("string").alias("lga_code"),
        F.to_json(F.struct(*figures)).alias("payload"),
        F.lit(source_file).alias("source_file"),
        _load_time(loaded_at).alias("loaded_at"),
    )


def payload_number(payload: str | Column, key: str, precision: int = 18, scale: int = 4) -> Column:
    """A payload figure by exact, case-sensitive key as a decimal; NULL when absent."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.get_json_object(p, f"$.{key}").try_cast(T.DecimalType(precision, scale))


def ingest_lga_codes(df: DataFrame, source_file: str, loaded_at=None) -> DataFrame:
    """Area code lookup: the first ``lga_code*`` and ``lga_name*`` columns as text."""
    code = find_column(df, prefix="lga_code")
    name = find_column(df, prefix="lga_name")
    return df.select(
        F.col(code).cast("string").alias("lga_code"),
        F.col(name).cast("string").alias("lga_name"),
        F.lit(source_file).alias("source_file"),
        _load_time(loaded_at).alias("loaded_at"),
    )


def ingest_lga_suburbs(df: DataFrame, source_file: str, loaded_at=None) -> DataFrame:
    """Suburb to area lookup: unnamed columns ignored, the area name column is the one
    naming both ``lga`` and ``name``, the suburb column the one naming ``suburb``."""
    named = df.select(*[F.col(f"`{c}`") for c in df.columns if not _is_unnamed(c)])
    lga = find_column(named, contains=("lga", "name"))
    suburb = find_column(named, contains=("suburb",))
    return named.select(
        F.col(lga).cast("string").alias("lga_name"),
        F.col(suburb).cast("string").alias("suburb_name"),
        F.lit(source_file).alias("source_file"),
        _load_time(loaded_at).alias("loaded_at"),
    )
