"""Upkeep of the stored monthly fact and host history when late and corrected files arrive, and what it changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import columns as C
from lodgeflow.operators.lookups import bounded_broadcast
from lodgeflow.plans import bronze, raw, silver, snapshots
from lodgeflow.session import stage_table
from lodgeflow.sources.partitioned import MonthlyTable
from lodgeflow.sources.versioned import HistoryStore

#: Files loaded since the last update whose names are sent to every task; more are joined by a shuffle.
MOST_FILES_SENT = 500_000


def _clean(scrapes: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    return silver.listings_clean(bronze.typed_listings(raw.latest_file_loads(scrapes)), as_of)


def monthly_fact(scrapes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The monthly fact of the latest load of each file."""
    return silver.fact_listings_monthly(_clean(scrapes, as_of))


def affected_months(scrapes: DataFrame, closed_at: dt.datetime | str, as_of: dt.date | str) -> DataFrame:
    """Months (month_start) that have or had rows of a file loaded after ``closed_at``."""
    later = scrapes.where(F.col("loaded_at") > F.lit(str(closed_at)).cast("timestamp_ntz")).select("source_file").distinct()
    rows = scrapes.join(bounded_broadcast(later, MOST_FILES_SENT), "source_file", "left_semi")
    return rows.select(C.month_start(F.coalesce(C.parse_date("scraped_date"), F.lit(str(as_of)).cast("date"))).alias("month_start")).distinct()


def update_fact(table: MonthlyTable, scrapes: DataFrame, closed_at: dt.datetime | str, as_of: dt.date | str) -> int:
    """Bring a stored fact, complete up to ``closed_at``, up to date; returns its current version.

    Only months with rows of newly loaded files are built again, and only those whose rows
    then differ are stored anew. The result equals a full rebuild with the same ``as_of``.
    """
    months = affected_months(scrapes, closed_at, as_of)
    return table.commit(monthly_fact(scrapes, as_of).join(bounded_broadcast(months), "month_start", "left_semi"), months)


def restated_areas(published: DataFrame, current: DataFrame) -> DataFrame:
    """Areas and months whose row count or revenue differs between two versions of the fact."""
    columns = ("listing_neighbourhood", "month_start", "est_revenue")
    rows = published.select(*columns, F.lit(True).alias("old")).unionByName(current.select(*columns, F.lit(False).alias("old")))
    sides = []
    for name, side in (("published", F.col("old")), ("current", ~F.col("old"))):
        sides += [F.nullif(F.count_if(side), F.lit(0)).alias(f"{name}_rows"), F.sum(F.when(side, F.col("est_revenue"))).alias(f"{name}_revenue")]
    change = F.when(F.col("published_rows").isNull(), "new").when(F.col("current_rows").isNull(), "removed").otherwise("revised")
    return rows.groupBy("listing_neighbourhood", "month_start").agg(*sides) \
        .where("NOT (published_rows <=> current_rows AND published_revenue <=> current_revenue)") \
        .select("listing_neighbourhood", "month_start", change.alias("change"), "published_rows", "current_rows", "published_revenue", "current_revenue")


def restate_published_months(scrapes: DataFrame, target: str, closed_at: dt.datetime | str, as_of: dt.date | str) -> DataFrame:
    """Update the monthly fact stored at ``target`` and list the areas whose published figures changed.

    Without a stored fact, the one published at ``closed_at`` is stored first. It stays
    readable as the version before the update. Only rewritten months are compared.
    """
    table = MonthlyTable(scrapes.sparkSession, target)
    published = table.current_version()
    if not published:
        published = table.commit(monthly_fact(scrapes.where(F.col("loaded_at") <= F.lit(str(closed_at)).cast("timestamp_ntz")), as_of))
    update_fact(table, scrapes, closed_at, as_of)
    changed = table.changed_since(published)
    return restated_areas(table.read(published, changed), table.read(None, changed))


def host_versions(scrapes: DataFrame, last_day: dt.date | str) -> DataFrame:
    """The host history of the latest load of each file, up to and including ``last_day``."""
    return snapshots.host_history(_clean(scrapes).where(F.col("valid_from") <= F.lit(str(last_day)).cast("date")))


def changed_versions(stored: DataFrame, repaired: DataFrame) -> DataFrame:
    """Host versions (host_id, valid_from) that only one of two histories has, or that differ, with both sides' values."""
    values = [*snapshots.HOST_ATTRS, "valid_to"]
    old, new = (side.select("host_id", "valid_from", F.struct(*values).alias(name)) for side, name in ((stored, "old"), (repaired, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("revised")
    return old.join(new, ["host_id", "valid_from"], "full").where(~F.col("old").eqNullSafe(F.col("new"))) \
        .select("host_id", "valid_from", change.alias("change"), *[F.col(f"{side}.{v}").alias(f"{side}_{v}") for v in values for side in ("old", "new")])


def repair_host_history(scrapes: DataFrame, target: str, closed_at: dt.datetime | str, last_day: dt.date | str) -> DataFrame:
    """Bring the host history stored at ``target`` in line with all files and list the versions that changed.

    A merge passes over rows older than a host's open version, so late and corrected files leave
    the stored history behind. Here the hosts whose versions differ from the history of all rows get
    theirs stored anew; other hosts stay untouched. Without a stored history, the one
    known at ``closed_at`` is stored first.
    """
    store = HistoryStore(scrapes.sparkSession, target)
    if store.read() is None:
        store.commit(host_versions(scrapes.where(F.col("loaded_at") <= F.lit(str(closed_at)).cast("timestamp_ntz")), last_day))
    right = host_versions(scrapes, last_day)
    changes = stage_table(changed_versions(store.read(), right), "host-repairs")
    store.repair(right, changes.select("host_id").distinct())
    return changes
