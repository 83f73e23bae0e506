"""A Parquet table stored in parts, such as months, where an update rewrites only the parts that changed.

Every commit writes its parts to a new ``version=N`` folder. A log then names, for each part
whose rows really differ from the stored ones, the version that holds it. Reading a version
takes each part from its latest folder up to then, so earlier versions stay readable and the
files of unchanged parts are never touched. A commit that stops before its log entry leaves
a folder that the next one replaces.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class PartitionedTable:
    """A table at ``path`` with one part for each value of ``column``, whose SQL type is ``kind``."""

    def __init__(self, spark: SparkSession, path: str, column: str, kind: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column
        self.log_schema = f"version long, {column} {kind}, rows long, content decimal(38,0)"

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.log_schema).parquet(f"{self.path}/_log")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], self.log_schema)
            raise

    def parts(self, version: int | None = None) -> DataFrame:
        """(``column``, version, rows, content) of each part, as of a version (the latest by default)."""
        log = self._log()
        log = log if version is None else log.where(F.col("version") <= version)
        latest = log.groupBy(self.column).agg(F.max(F.struct("version", "rows", "content")).alias("latest"))
        return latest.select(self.column, "latest.*").where("rows > 0")

    def current_version(self) -> int:
        """The number of the latest commit that changed anything; 0 without any."""
        return self._log().agg(F.max("version")).first()[0] or 0

    def changed_since(self, version: int) -> list:
        """Parts that later commits rewrote, added or removed."""
        return [r[0] for r in self._log().where(F.col("version") > version).select(self.column).distinct().collect()]

    def _read(self, folders: list[str]) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.path}/_columns").schema
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(schema.names)

    def read(self, version: int | None = None, parts: list | None = None) -> DataFrame:
        """The rows of a version (the latest by default), of all parts or the given ones."""
        live = [r for r in self.parts(version).collect() if parts is None or r[self.column] in parts]
        return self._read([f"{self.path}/version={r['version']}/{self.column}={r[self.column]}" for r in live])

    def commit(self, rows: DataFrame, parts: DataFrame | None = None, always: bool = False) -> int:
        """Replace ``parts`` (a column named ``column``) by ``rows``; all parts when unset. Returns the current version.

        Parts whose new rows equal the stored ones, in any order, keep their files, and without any
        other part the version stays the same; unless ``always`` asks for a new one.
        """
        version, column = self.current_version() + 1, self.column
        if version == 1:
            rows.limit(0).write.mode("overwrite").parquet(f"{self.path}/_columns")
        rows.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(f"{self.path}/version={version}")
        columns = self.spark.read.parquet(f"{self.path}/_columns").schema
        written = self.spark.read.schema(columns).parquet(f"{self.path}/version={version}")
        content = F.sum(F.xxhash64(*columns.names).cast("decimal(20,0)")).cast("decimal(38,0)")
        new = written.groupBy(column).agg(F.count(F.lit(1)).alias("rows"), content.alias("content"))
        old = self.parts().select(column, F.col("rows").alias("old_rows"), F.col("content").alias("old_content"))
        if parts is not None:
            old = old.join(parts.distinct(), column, "left_semi")
        both = new.join(old, column, "full").where(F.lit(always) | ~(F.col("rows").eqNullSafe(F.col("old_rows")) & F.col("content").eqNullSafe(F.col("old_content"))))
        entries = both.select(F.lit(version).cast("long").alias("version"), column, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "content").collect()
        if entries:
            self.spark.createDataFrame(entries, self.log_schema).coalesce(1).write.mode("append").parquet(f"{self.path}/_log")
        return self.current_version()


class MonthlyTable(PartitionedTable):
    """A table stored by its date column ``month_start``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "month_start", "date")
