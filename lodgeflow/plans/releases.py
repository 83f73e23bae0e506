"""Release of newly loaded listing files: only those that hold up against their feed's last good file.

A broken export, one that lost a column or half its rows, goes to a quarantine table, so that
the released table only ever holds good loads. Verdicts are kept, and a later run judges
only loads that have none yet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.schemas import LISTING_COLUMNS
from lodgeflow.operators.lookups import bounded_broadcast
from lodgeflow.plans.raw import MOST_FILES_SENT, missing_value
from lodgeflow.session import stage_table

LOAD = ["source_file", "loaded_at"]
BASELINE = "struct<n_rows:bigint,filled:array<string>>"
VERDICT = "struct<source_file:string,loaded_at:timestamp_ntz,n_rows:bigint,baseline_rows:bigint,lost_columns:string,released:boolean,filled:array<string>>"


def feed_of(source_file: str = "source_file") -> Column:
    """The folder of a file, empty without one."""
    return F.regexp_extract(source_file, "(?s)^(.*)/", 1)


def load_profiles(scrapes: DataFrame) -> DataFrame:
    """Per load of a file: its rows, and the listing columns that hold any value, in table order."""
    types = {f.name: f.dataType for f in scrapes.schema.fields}
    filled = [F.when(F.bool_or(~missing_value(c, types[c])), F.lit(c)) for c in LISTING_COLUMNS]
    return scrapes.groupBy(*LOAD).agg(F.count(F.lit(1)).alias("n_rows"), F.array_compact(F.array(*filled)).alias("filled"))


def _judge(state: Column, load: Column) -> Column:
    baseline = state["baseline"]
    lost = F.array_except(F.coalesce(baseline["filled"], F.array().cast("array<string>")), load["filled"])
    released = (F.size(lost) == 0) & F.coalesce(2 * load["n_rows"] >= baseline["n_rows"], F.lit(True))
    verdict = F.struct(load["source_file"], load["loaded_at"], load["n_rows"], baseline["n_rows"], F.array_join(lost, ","), released, load["filled"])
    return F.struct(F.when(released, F.struct(load["n_rows"], load["filled"]).cast(BASELINE)).otherwise(baseline).alias("baseline"),
                    F.concat(state["verdicts"], F.array(verdict.cast(VERDICT))).alias("verdicts"))


def judge_loads(profiles: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """A verdict on each load, taken feed by feed in order of load time, then file.

    A load is held if a column that its baseline fills is empty in it, or if it has fewer than half
    the baseline's rows. The baseline is the feed's last released load, of whatever file;
    ``judged`` holds earlier verdicts. A feed's loads meet in one row: a few numbers for each.
    """
    feeds = profiles.groupBy(feed_of().alias("feed")).agg(F.array_sort(F.collect_list(F.struct("loaded_at", "source_file", "n_rows", "filled"))).alias("loads"))
    if judged is None:
        feeds = feeds.withColumn("baseline", F.lit(None).cast(BASELINE))
    else:
        last = F.max_by(F.struct("n_rows", "filled"), F.struct("loaded_at", "source_file")).cast(BASELINE)
        feeds = feeds.join(judged.where("released").groupBy(feed_of().alias("feed")).agg(last.alias("baseline")), "feed", "left")
    start = F.struct("baseline", F.array().cast(f"array<{VERDICT}>").alias("verdicts"))
    return feeds.select(F.inline(F.aggregate("loads", start, _judge)["verdicts"]))


def release_new_loads(scrapes: DataFrame, target: str) -> DataFrame:
    """Judge the loads that are new since the last run and return their verdicts.

    In ``target``, ``released`` holds for each file the rows of its last released load, ``quarantine``
    those of held loads, and ``verdicts`` all verdicts. These are written last, so a run that
    stops is repeated by the next one, which replaces what it wrote.
    """
    spark = scrapes.sparkSession
    try:
        earlier = spark.read.parquet(f"{target}/verdicts")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        earlier = None
    new = scrapes if earlier is None else scrapes.join(bounded_broadcast(earlier.select(*LOAD), MOST_FILES_SENT), LOAD, "left_anti")
    verdicts = stage_table(judge_loads(load_profiles(new), earlier), "verdicts")

    good = verdicts if earlier is None else verdicts.unionByName(earlier)
    latest = good.where("released").groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    held = verdicts.where("NOT released").select(*LOAD)
    for name, loads, parts in (("released", latest, ["source_file"]), ("quarantine", held, ["source_file", "load"])):
        rows = new.join(bounded_broadcast(loads, MOST_FILES_SENT), LOAD, "left_semi").withColumn("load", F.date_format("loaded_at", "yyyyMMdd'T'HHmmss.SSSSSS"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{target}/{name}")
    verdicts.write.mode("append").parquet(f"{target}/verdicts")
    return verdicts.drop("filled")
