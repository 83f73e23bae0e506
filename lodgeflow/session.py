"""Spark session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


#: The largest method, in bytes of bytecode, that the JVM compiles.
LARGEST_METHOD = "8000"


def keep_methods_compilable(spark: SparkSession) -> None:
    """Let Spark split the code of wide rows into methods that the JVM compiles, unless the session says otherwise.

    By default Spark puts all columns of a stage into one method. With some twenty parsed
    columns that method gets too large for the JVM, which then interprets it for every row.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(name) == "65535":
        spark.conf.set(name, LARGEST_METHOD)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark lists many paths by a few tasks a core, not by a task for every path."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def build_session(app_name: str = "lodgeflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC timestamps.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data
    (roughly input bytes / 128 MB); adaptive execution coalesces small partitions and
    splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; jobs keep checkpoints, history
    versions and stream progress there. Only when the setting is absent, as in a local
    test session, a private temporary folder is created and registered.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="lodgeflow-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/lodgeflow/{label}-{uuid.uuid4().hex[:12]}"


def ship_by_value(*modules) -> None:
    """Pickle functions of these modules by value when sending them to Python workers.

    Pandas UDFs defined in this package then run on executors that do not have the
    package installed; only pyspark, pandas and pyarrow are needed there.
    """
    from pyspark import cloudpickle

    for module in modules:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass


#: Folders that this process staged and has not removed yet.
_STAGED: list[str] = []


def stage_table(df, label: str):
    """Write ``df`` as Parquet to a new folder under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, but in one job (a checkpointed
    RDD is computed twice unless cached) and as a columnar table, so later readers
    load only the columns they use. The folder stays until :func:`remove_staged`.
    """
    path = fresh_folder(df.sparkSession, label)
    _STAGED.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _stored(spark: SparkSession, path: str):
    """A path with the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def staged_intact(spark: SparkSession) -> bool:
    """Whether all folders that this process staged are still there; forgets those that are gone."""
    gone = [path for path, (at, system) in ((p, _stored(spark, p)) for p in _STAGED) if not system.exists(at)]
    for path in gone:
        _STAGED.remove(path)
    return not gone


def remove_staged(spark: SparkSession) -> None:
    """Delete all folders that this process staged, once no result that reads them is needed."""
    while _STAGED:
        path, system = _stored(spark, _STAGED.pop())
        system.delete(path, True)
