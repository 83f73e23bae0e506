"""Jobs over the append-only raw listings table: current rows, repeats and load audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.functions import columns as C
from lodgeflow.functions.schemas import LISTING_COLUMNS, RAW_COLUMNS
from lodgeflow.operators.lookups import bounded_broadcast
from lodgeflow.session import stage_table


#: Files whose latest load times are sent to every task; more are joined by a shuffle.
MOST_FILES_SENT = 500_000
#: Hashes of repeated rows that are sent to every task.
MOST_REPEATED_SENT = 4_000_000


def latest_file_loads(raw: DataFrame) -> DataFrame:
    """For every source file, only the rows of its latest load (greatest ``loaded_at``).

    Rows repeating within that load stay. The latest times are one row per file; they are
    broadcast once a count has shown that they are few, so the raw rows are never shuffled.
    """
    latest = raw.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    return raw.join(bounded_broadcast(latest, MOST_FILES_SENT), ["source_file", "loaded_at"], "left_semi").select(*raw.columns)


def distinct_current_rows(current: DataFrame) -> DataFrame:
    """Each distinct row once with ``copies``, the number of equal input rows.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; text compares exactly.
    Equal rows have equal hashes, so rows whose hash occurs once stay where they are and only
    the others are grouped. If too many hashes repeat to be sent to every task, all rows are grouped.
    """
    code = F.xxhash64(*RAW_COLUMNS)
    repeated = stage_table(current.groupBy(code.alias("_code")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_code"), "repeated-rows")
    few = repeated.count() <= MOST_REPEATED_SENT
    sent = F.broadcast(repeated)
    grouped = (current.join(sent, code == F.col("_code"), "left_semi") if few else current) \
        .groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    if not few:
        return grouped
    single = current.join(sent, code == F.col("_code"), "left_anti")
    return single.select(*RAW_COLUMNS, F.lit(1).cast("bigint").alias("copies")).unionByName(grouped)


def file_load_history(raw: DataFrame) -> DataFrame:
    """Per source file: number of loads, first and last load time and their row counts."""
    loads = raw.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    return loads.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("n", "loaded_at").alias("rows_first_load"),
        F.max_by("n", "loaded_at").alias("rows_last_load"),
    )


def missing_value(name: str, dtype: T.DataType) -> Column:
    """Whether a raw column holds no value, in any spelling."""
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return C.is_missing_text(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def raw_missing_profile(current: DataFrame) -> DataFrame:
    """Per source file and listing column: the file's row count and missing values.

    One aggregation counts all 22 columns at once; the narrow result is then unpivoted.
    A column absent from a file's header shows as missing in every row.
    """
    types = {f.name: f.dataType for f in current.schema.fields}
    wide = current.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(missing_value(n, types[n])).alias(n) for n in LISTING_COLUMNS])
    return wide.unpivot(["source_file", "row_count"], LISTING_COLUMNS, "column_name", "missing_count") \
        .select("source_file", "column_name", "row_count", F.col("missing_count").cast("bigint"))


def date_parse_quarantine(current: DataFrame) -> DataFrame:
    """Date text that is present but unreadable, one row per bad value.

    Present means not NULL, not blank and not a missing spelling; unreadable means
    neither ISO nor a real day-first date. The cleaned rows carry NULL for these values.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("raw_value"))
                      for n in ("scraped_date", "host_since")])
    exploded = current.select("source_file", "listing_id", F.inline(pairs))
    bad = ~C.is_missing_text("raw_value") & C.parse_date("raw_value").isNull()
    return exploded.where(bad).select("source_file", "listing_id", "column_name", "raw_value")


def file_period_start(source_file: str | Column) -> Column:
    """First day of the month named by the ``MM_YYYY`` part of a file path, else NULL."""
    p = F.col(source_file) if isinstance(source_file, str) else source_file
    m = F.regexp_extract(p, r"(\d{2})_(\d{4})\.[cC][sS][vV]$", 1)
    y = F.regexp_extract(p, r"(\d{2})_(\d{4})\.[cC][sS][vV]$", 2)
    return F.when(m != "", F.try_to_date(F.concat(y, F.lit("-"), m, F.lit("-01")), "yyyy-MM-dd"))


def late_rows_per_load(raw: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Per load: rows, rows scraped before the file's own month, and unparsed dates."""
    parsed = C.parse_date("scraped_date")
    period = file_period_start("source_file")
    return raw.groupBy("source_file", "loaded_at", *extra_keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(parsed < period).alias("late_rows"),
        F.count_if(parsed.isNull()).alias("unparsed_rows"),
    )
