"""Parquet tables kept as numbered versions, for histories and upserted results.

Plain Parquet cannot be updated in place, and a job must not overwrite a table it is
reading. Each write therefore goes to a new ``version=N`` folder, and a small commit log
(``_log``, one row per committed version) names the current one. A run that stops after
writing data but before logging leaves an uncommitted folder that the next write
replaces, so a rerun never sees half a version. Old versions stay readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.operators.history import extend_history, newer_versions
from lodgeflow.session import checkpoint_root
from lodgeflow.sources.partitioned import PartitionedTable

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


class VersionedTable:
    """A table at ``path`` made of committed ``version=N`` folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_log")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None  # nothing committed yet; any other failure must not look like that
            raise

    def current_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def rows(self) -> int:
        """Rows of the current version, as logged."""
        return self._log().agg(F.max_by("rows", "version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        """A committed version (the latest by default), or None when nothing is committed."""
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/version={v}")

    def commit(self, df: DataFrame, checkpoint: bool = False, partition: str | None = None) -> int:
        """Write ``df`` as the next version and log it; returns the version number.

        With a ``partition`` column, each of its values gets a folder of its own.

        ``df`` may be computed from the current version, which stays untouched: the
        write goes to a new folder. ``checkpoint`` cuts a long lineage first with a
        reliable checkpoint in the session's checkpoint folder.
        """
        checkpoint_root(self.spark)
        current = self.current_version()
        nxt = 1 if current is None else current + 1
        data = df.checkpoint(eager=True) if checkpoint else df
        # Tasks write their share of each partition where it is: moving whole tables between machines costs more than some more files.
        writer = data.write.mode("overwrite").option("compression", "zstd")
        (writer.partitionBy(partition) if partition else writer).parquet(f"{self.path}/version={nxt}")
        rows = self.spark.read.parquet(f"{self.path}/version={nxt}").count()
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(nxt, rows, stamp)], LOG_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/_log")
        return nxt


def replace_table(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return it as stored."""
    table = VersionedTable(df.sparkSession, path)
    table.commit(df, partition=partition)
    return table.read().select(*df.columns)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Add ``df`` to the plain Parquet table at ``path`` and return the whole table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def upsert(table: VersionedTable, updates: DataFrame, keys: list[str]) -> int:
    """Replace rows of the current version whose keys appear in ``updates`` (NULL keys
    match NULL keys) and add the new ones, as a new version."""
    current = table.read()
    if current is None:
        return table.commit(updates)
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    kept = current.join(updates, cond, "left_anti")
    return table.commit(kept.unionByName(updates.select(*current.columns)))


#: Parts that the open versions of a history are stored in. It belongs to the format of stored histories.
BUCKETS = 32


class HistoryStore:
    """A type-2 history kept as open versions plus append-only closed versions.

    The key is the first column. Open versions (one per key) lie in buckets by a hash of the key,
    and a merge rewrites only the buckets whose rows changed. It closes some versions, which it writes
    to a folder numbered like the merge. A merge replayed after a stop overwrites that
    same folder, so it never duplicates rows; closed versions of uncommitted merges are
    ignored on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.open = PartitionedTable(spark, f"{self.path}/open", "bucket", "int")

    @staticmethod
    def _bucket(rows: DataFrame) -> Column:
        return F.pmod(F.xxhash64(rows.columns[0]), F.lit(BUCKETS)).cast("int").alias("bucket")

    def buckets(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the keys in the first column of ``keys``."""
        return [r[0] for r in keys.select(self._bucket(keys)).distinct().collect()]

    def within(self, rows: DataFrame, buckets: list[int]) -> DataFrame:
        """Those of ``rows``, which have the key first, whose key lies in ``buckets``."""
        return rows.where(self._bucket(rows).isin(buckets))

    def open_versions(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The open versions, of all buckets or the given ones; None before the first commit."""
        try:
            return self.open.read(parts=buckets).drop("bucket")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _numbered(self, name: str) -> DataFrame | None:
        """Rows that committed merges wrote to the folder ``name``; None if there is none."""
        try:
            return self.spark.read.parquet(f"{self.path}/{name}").where(F.col("version") <= self.open.current_version())
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def read(self) -> DataFrame | None:
        """All versions, open and closed; None before the first commit."""
        current = self.open_versions()
        if current is None:
            return None
        closed, repaired, key = self._numbered("closed"), self._numbered("repaired"), current.columns[0]
        if repaired is not None:
            since = repaired.groupBy(key).agg(F.max("version").alias("since"))
            closed = closed.join(since, key, "left").where("since IS NULL OR version >= since")
        return closed.select(current.columns).unionByName(current)

    def _store(self, versions: DataFrame, buckets: list[int] | None, kept: DataFrame | None = None) -> int:
        checkpoint_root(self.spark)
        folder = f"version={self.open.current_version() + 1}"
        versions.where(F.col("valid_to").isNotNull()).write.mode("overwrite").parquet(f"{self.path}/closed/{folder}")
        rows = versions.where(F.col("valid_to").isNull())
        rows = rows if kept is None else rows.unionByName(kept)
        parts = None if buckets is None else self.spark.createDataFrame([(b,) for b in buckets], "bucket int")
        return self.open.commit(rows.withColumn("bucket", self._bucket(rows)), parts, always=kept is not None)

    def commit(self, merged_open: DataFrame, buckets: list[int] | None = None) -> int:
        """Store the merge of the open versions of all buckets, or the given ones, with a batch: the
        versions it closed are appended, its open versions replace those in the buckets."""
        return self._store(merged_open, buckets)

    def repair(self, versions: DataFrame, keys: DataFrame) -> int:
        """Make ``versions`` the whole history of ``keys`` (one column), whatever was stored of them.

        Versions of other keys stay as they are. Replaced closed versions are passed over on read.
        """
        buckets = self.buckets(keys)
        if buckets:
            key = keys.columns[0]
            keys.distinct().write.mode("overwrite").parquet(f"{self.path}/repaired/version={self.open.current_version() + 1}")
            self._store(versions.join(keys.distinct(), key, "left_semi"), buckets,
                        self.open_versions(buckets).join(keys, key, "left_anti"))
        return self.open.current_version()


def merge_history(versions: DataFrame, key: str, path: str) -> DataFrame:
    """Bring the history stored at ``path`` up to date with ``versions``, the history of all months so far.

    The first run stores all of it. Later runs merge the months that arrived since into the open
    versions of the keys seen in them, so running again over the same months changes nothing.
    Returns the whole history.
    """
    store = HistoryStore(versions.sparkSession, path)
    current = store.open_versions()
    if current is None:
        store.commit(versions)
    else:
        buckets = store.buckets(newer_versions(current, versions, key))
        if buckets:
            store.commit(extend_history(store.open_versions(buckets), store.within(versions, buckets), key), buckets)
    return store.read()
