"""Named Parquet tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import keep_methods_compilable


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    keep_methods_compilable(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class SourceTables:
    """The six input tables of the warehouse, read lazily from one folder.

    ``listing_scrapes`` is the append-only raw listings table; ``landing_files`` the
    object listing of the landing area; the census and lookup tables are wide exports.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def state(self, *names: str) -> tuple:
        """Changes whenever a file of these tables is added, replaced or removed; no file is opened."""
        found = []
        for name in names:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.folder.rstrip('/')}/{name}.parquet")
            marks = F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)")
            found.append(tuple(files.agg(F.count(F.lit(1)), F.sum(marks)).first()))
        return tuple(found)

    @property
    def listing_scrapes(self) -> DataFrame:
        return self.table("listing_scrapes")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def census_g01(self) -> DataFrame:
        return self.table("census_g01")

    @property
    def census_g02(self) -> DataFrame:
        return self.table("census_g02")

    @property
    def lga_codes(self) -> DataFrame:
        return self.table("lga_codes")

    @property
    def lga_suburbs(self) -> DataFrame:
        return self.table("lga_suburbs")
