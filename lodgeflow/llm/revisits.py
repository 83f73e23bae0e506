"""Resolving not-modified captures of a web archive.

A revisit record holds no content of its own: the server said that the page had not
changed. Its content is that of the latest earlier full response for the same URL, if the
validators agree; headers that a not-modified answer may renew replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import stage_table

#: Headers that a not-modified answer may change; all others stay those of the full response.
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
#: Query parameters that name where a visitor came from, not what the page shows.
IGNORED_PARAMETERS = ["utm_[a-z]+", "fbclid", "gclid"]
RESPONSE, REVISIT = "response", "revisit"


def canonical_url(url: Column) -> Column:
    """One spelling for URLs of one page: no scheme, ``www.``, fragment, tracking parameters,
    default port or final slash; host in lower case. NULL if nothing is left."""
    text = F.regexp_replace(F.trim(url), "#.*$", "")
    text = F.regexp_replace(text, f"(?i)(?<=[?&])({'|'.join(IGNORED_PARAMETERS)})=[^&]*(&|$)", "")
    text = F.regexp_replace(F.regexp_replace(text, "[?&]+$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(text, "^[^/?]*", 0)), r"^www\d*\.|:(80|443)$", "")
    return F.nullif(F.concat(host, F.regexp_replace(F.regexp_replace(text, "^[^/?]*", ""), r"/+(?=\?|$)", "")), F.lit(""))


def resolve(records: DataFrame) -> DataFrame:
    """Each revisit of ``records`` with the response it repeats.

    ``records`` has record_id, kind (``response``, or ``revisit`` or NULL; others are left out), url, captured_at (timestamp),
    status, headers (map with lower-case names) and digest. Returns record_id, url,
    captured_at, outcome, response_id, status, headers and digest. The outcome is ``resolved``;
    ``changed`` if a validator (etag, last-modified or digest) present on both sides differs (weak and
    strong etags compare as equal), where the response is named but not merged; or ``missing`` without an earlier full
    response (status 200), a URL or a time. Of responses at one time the largest record_id
    counts as the latest; a response at the revisit's own time is not earlier.

    Captures of one URL are taken a day at a time: each day starts from the last response of
    the days before, so no task needs all captures of a busy URL.
    """
    is_full = F.coalesce((F.col("kind") == RESPONSE) & (F.col("status") == 200), F.lit(False))
    response = F.struct("captured_at", "record_id", "status", "headers", "digest")
    known = records.select("record_id", "kind", "url", "captured_at", "status", "headers", "digest", canonical_url(F.col("url")).alias("page"),
                           F.to_date("captured_at").alias("day"), F.when(is_full, response).alias("full"))
    known = stage_table(known.where(is_full | F.col("kind").isNull() | (F.col("kind") == REVISIT)), "captures")
    placed = known.where("page IS NOT NULL AND day IS NOT NULL")

    latest = F.max_by("full", F.when(F.col("full").isNotNull(), F.struct("full.captured_at", "full.record_id")))
    days = placed.groupBy("page", "day").agg(latest.alias("last"))
    before = F.last("last", ignorenulls=True).over(Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select("page", "day", before.alias("full")).where("full IS NOT NULL")
    # A carried response stands just before its day begins.
    moment = F.coalesce(F.unix_micros("captured_at"), F.unix_micros(F.col("day").cast("timestamp")) - 1)
    earlier = Window.partitionBy("page", "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("revisit", F.lit(True)).unionByName(carried, allowMissingColumns=True) \
        .withColumn("moment", moment).withColumn("found", latest.over(earlier)).where("revisit AND full IS NULL").drop("revisit", "moment")
    nowhere = known.where("full IS NULL AND (page IS NULL OR day IS NULL)").withColumn("found", F.col("full"))
    return _merged(found.unionByName(nowhere))


def _merged(found: DataFrame) -> DataFrame:
    old, new = F.col("found.headers"), F.col("headers")
    strong = [F.regexp_replace(headers["etag"], "^W/", "") for headers in (old, new)]
    differs = [F.coalesce(a != b, F.lit(False)) for a, b in (strong, (old["last-modified"], new["last-modified"]))]
    changed = differs[0] | differs[1] | F.coalesce(F.col("found.digest") != F.col("digest"), F.lit(False))
    outcome = F.when(F.col("found").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    renewed = F.map_filter(F.coalesce(new, F.create_map().cast("map<string,string>")), lambda name, value: name.isin(RENEWED) & value.isNotNull())
    kept = F.map_filter(F.coalesce(old, F.create_map().cast("map<string,string>")), lambda name, _: ~F.map_contains_key(renewed, name))
    resolved = outcome == "resolved"
    return found.select("record_id", "url", "captured_at", outcome.alias("outcome"), F.col("found.record_id").alias("response_id"),
                        F.when(resolved, F.col("found.status")).otherwise(F.col("status")).alias("status"),
                        F.when(resolved, F.map_concat(kept, renewed)).otherwise(new).alias("headers"),
                        F.when(resolved, F.col("found.digest")).otherwise(F.col("digest")).alias("digest"))
