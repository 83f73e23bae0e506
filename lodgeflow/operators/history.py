"""Type-2 history: batch merges, monthly backfill, interval closing, point-in-time joins.

A history holds one row per key version with ``snapshot_ts``, ``valid_from`` and
``valid_to`` (NULL while open). The timestamp rule decides merges: a later snapshot time
closes the open version and opens a new one, even when no attribute changed; an equal or
earlier time is ignored; keys missing from a batch stay open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions import columns as C
from lodgeflow.session import checkpoint_root, stage_table


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def reduce_batch(batch: DataFrame, keys: str | Sequence[str], ts: str,
                 attrs: Sequence[str]) -> DataFrame:
    """One row per key: the latest ``ts``, ties to the greatest attribute tuple (NULL lowest).

    A single grouped ``max`` over a struct; partial aggregation runs before the shuffle,
    so a key holding a large share of rows costs one partial row per task.
    """
    keys = _keys(keys)
    best = F.max(F.struct(F.col(ts).alias("_ts"), *[F.col(a) for a in attrs])).alias("_best")
    reduced = (batch.where(_all_present(keys) & F.col(ts).isNotNull())
               .groupBy(*keys).agg(best))
    return reduced.select(*keys, *[F.col(f"_best.{a}").alias(a) for a in attrs],
                          F.col("_best._ts").alias(ts))


def scd2_merge(history: DataFrame, batch: DataFrame, keys: str | Sequence[str],
               attrs: Sequence[str], ts: str = "snapshot_ts") -> DataFrame:
    """Merge a batch of current dimension rows into a history by the timestamp rule.

    ``history`` has ``keys``, ``attrs``, ``ts``, ``valid_from`` and ``valid_to``; the batch
    has ``keys``, ``attrs`` and ``ts`` and is first reduced to one row per key. Closed
    versions pass through untouched; only open versions meet the batch in one full outer
    join on the key, so merging the same batch twice is a no-op.
    """
    keys = _keys(keys)
    cols = [*keys, *attrs, ts, "valid_from", "valid_to"]
    reduced = reduce_batch(batch, keys, ts, attrs)
    closed = history.where(F.col("valid_to").isNotNull()).select(*cols)
    open_ = history.where(F.col("valid_to").isNull()).select(*cols)

    h = open_.select(*keys, F.struct(*[F.col(c) for c in cols if c not in keys]).alias("h"))
    b = reduced.select(*keys, F.struct(*[F.col(c) for c in [*attrs, ts]]).alias("b"))
    j = h.join(b, keys, "full_outer")

    h_ts, b_ts = F.col(f"h.{ts}"), F.col(f"b.{ts}")
    advances = F.col("h").isNotNull() & F.col("b").isNotNull() & (b_ts > h_ts)
    keep_h = F.when(F.col("h").isNotNull(), F.struct(
        *[F.col(f"h.{a}").alias(a) for a in attrs],
        h_ts.alias(ts), F.col("h.valid_from").alias("valid_from"),
        F.when(advances, b_ts).otherwise(F.col("h.valid_to")).alias("valid_to")))
    new_b = F.when(F.col("b").isNotNull() & (F.col("h").isNull() | advances), F.struct(
        *[F.col(f"b.{a}").alias(a) for a in attrs],
        b_ts.alias(ts), b_ts.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    rows = j.select(*keys, F.explode(F.filter(F.array(keep_h, new_b), lambda x: x.isNotNull())).alias("v"))
    merged = rows.select(*keys, *[F.col(f"v.{c}").alias(c) for c in [*attrs, ts, "valid_from", "valid_to"]])
    return closed.unionByName(merged)


def scd2_merge_in_turn(open_versions: DataFrame, batches: DataFrame, keys: str | Sequence[str],
                       attrs: Sequence[str], turn: str, ts: str = "snapshot_ts") -> DataFrame:
    """Many batches merged in one pass, with the same result as :func:`scd2_merge` of each in its turn.

    ``batches`` has the rows of all batches, whose order is that of the column ``turn``. A batch
    adds a version to a key if its latest time is later than the open version and every earlier
    batch; that version closes the one before. Returns the open versions and those they followed.
    """
    keys = _keys(keys)
    cols = [*keys, *attrs, ts, "valid_from"]
    reduced = reduce_batch(batches, [*keys, turn], ts, attrs).withColumn("valid_from", F.col(ts))
    stored = open_versions.select(*cols).withColumn(turn, F.lit(None).cast(batches.schema[turn].dataType))
    in_turn = Window.partitionBy(*keys).orderBy(F.col(turn).asc_nulls_first())
    before = F.max(ts).over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    newer = (stored.unionByName(reduced.select(*cols, turn)).withColumn("_before", before)
             .where(F.col("_before").isNull() | (F.col(ts) > F.col("_before"))))
    return newer.withColumn("valid_to", F.lead(ts).over(in_turn)).select(*cols, "valid_to")


def monthly_versions(rows: DataFrame, keys: str | Sequence[str], ts: str,
                     attrs: Sequence[str] = ()) -> DataFrame:
    """History as if a snapshot were merged after every month, built without a loop.

    A month's snapshot of a key carries the latest ``ts`` seen up to that month, so the
    key gains a version exactly in the months where it was seen, starting at its latest
    ``ts`` of that month, with the greatest attribute tuple among rows at that time.
    ``valid_to`` is the next version's start, NULL for the last.
    Returns ``keys``, ``attrs``, ``snapshot_ts``, ``valid_from``, ``valid_to``.
    """
    keys = _keys(keys)
    best = F.max(F.struct(F.col(ts).alias("_ts"), *[F.col(a) for a in attrs])).alias("_best")
    per_month = (rows.where(_all_present(keys) & F.col(ts).isNotNull())
                 .groupBy(*keys, C.month_start(ts).alias("_month")).agg(best))
    w = Window.partitionBy(*keys).orderBy("valid_from")
    return (per_month.select(*keys, *[F.col(f"_best.{a}").alias(a) for a in attrs],
                             F.col("_best._ts").alias("snapshot_ts"))
            .withColumn("valid_from", F.col("snapshot_ts"))
            .withColumn("valid_to", F.lead("valid_from").over(w)))


def newer_versions(open_versions: DataFrame, versions: DataFrame, keys: str | Sequence[str],
                   ts: str = "snapshot_ts") -> DataFrame:
    """Those of ``versions`` that are later than their key's open version, or whose key has none."""
    keys = _keys(keys)
    known = open_versions.select(*keys, F.col(ts).alias("_known"))
    return versions.join(known, keys, "left").where(F.col("_known").isNull() | (F.col(ts) > F.col("_known")))


def extend_history(open_versions: DataFrame, versions: DataFrame, keys: str | Sequence[str],
                   ts: str = "snapshot_ts") -> DataFrame:
    """Merge every month that arrived since the last merge, each as its own batch.

    ``versions`` is the monthly history of all rows at hand (:func:`monthly_versions`); of
    these, the ones later than a key's open version follow it, each closing the one
    before. Months that arrive together thus keep their own versions. Earlier or equal
    ones are ignored, so a repeated merge changes nothing.
    """
    keys = _keys(keys)
    newer = newer_versions(open_versions, versions, keys, ts)
    following = Window.partitionBy(*keys).orderBy("valid_from")
    return (open_versions.unionByName(newer.select(*open_versions.columns))
            .withColumn("valid_to", F.lead("valid_from").over(following)))


def close_intervals(df: DataFrame, keys: str | Sequence[str], ts: str,
                    end: Column | None = None) -> DataFrame:
    """``valid_from`` = ``ts``; ``valid_to`` = the key's next ``ts``, or ``end`` for the last."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(ts)
    nxt = F.lead(ts).over(w)
    return (df.withColumn("valid_from", F.col(ts))
              .withColumn("valid_to", nxt if end is None else F.coalesce(nxt, end)))


# Resolved probe tables up to this many rows are broadcast to the fact's tasks.
PICK_BROADCAST_ROWS = 500_000


def resolve_versions(fact: DataFrame, versions: DataFrame, fact_key: Column, version_key: Column,
                     at: str, sk: str, carry: Sequence[str] = (), latest_prior: bool = True) -> DataFrame:
    """For every distinct (key, at) of the fact, the version valid then.

    Preference: a version with ``valid_from <= at < valid_to`` (earliest start first);
    else one that started on or before ``at`` (the latest when ``latest_prior``, the
    oldest otherwise); else the earliest version; remaining ties to the smallest ``sk``.
    Returns ``_pk``, ``_pat``, ``sk`` and the ``carry`` columns; unknown keys are absent.

    The choice is made once per distinct probe rather than per fact row: keys with many
    fact rows and few versions would otherwise be a skewed, multiplying join. A key's
    candidates are its versions only, so the work per key is probes times versions.
    """
    probes = (fact.select(fact_key.alias("_pk"), F.col(at).alias("_pat"))
              .where(F.col("_pk").isNotNull()).distinct())
    v = versions.select(version_key.alias("_pk"), F.col("valid_from").alias("_vf"),
                        F.col("valid_to").alias("_vt"), F.col(sk), *[F.col(c) for c in carry])
    cand = probes.join(v, "_pk")
    vf, vt, at_c = F.unix_date("_vf"), F.unix_date("_vt"), F.unix_date("_pat")
    tier = (F.when(at_c.isNull(), F.lit(2))
            .when((vf <= at_c) & (at_c < vt), F.lit(0))
            .when(vf <= at_c, F.lit(1))
            .otherwise(F.lit(2)))
    order = F.when(tier == 1, -vf if latest_prior else vf).otherwise(vf)
    out_cols = [sk, *carry]
    return (cand.groupBy("_pk", "_pat")
            .agg(F.min(F.struct(tier.alias("_t"), order.alias("_o"), *[F.col(c) for c in out_cols])).alias("_p"))
            .select("_pk", "_pat", *[F.col(f"_p.{c}").alias(c) for c in out_cols]))


def resolve_versions_sorted(fact: DataFrame, versions: DataFrame, fact_key: Column, version_key: Column,
                            at: str, sk: str, carry: Sequence[str] = (), latest_prior: bool = True) -> DataFrame:
    """:func:`resolve_versions` for histories whose versions of a key never overlap.

    Probes and versions of a key are merged into one date-ordered stream; each probe
    carries forward the last version started on or before it. That version contains
    the probe when the probe falls before its end; otherwise it is the latest earlier
    version, and the earliest version (also a window aggregate) covers probes before
    every version and the oldest-prior choice. One sort per key replaces the pairing
    of every probe with every version, so the work grows with probes plus versions.
    """
    probes = (fact.select(fact_key.alias("_pk"), F.col(at).alias("_pat"))
              .where(F.col("_pk").isNotNull()).distinct())
    payload = F.struct(F.col("valid_to").alias("_vt"), F.col(sk).alias(sk), *[F.col(c).alias(c) for c in carry])
    v = versions.select(version_key.alias("_pk"), F.col("valid_from").alias("_d"), F.lit(0).alias("_kind"),
                        F.col(sk).alias("_sk"), payload.alias("_v"), F.lit(None).cast("date").alias("_pat"))
    p = probes.select("_pk", F.col("_pat").alias("_d"), F.lit(1).alias("_kind"),
                      F.lit(None).cast(v.schema["_sk"].dataType).alias("_sk"), F.lit(None).cast(v.schema["_v"].dataType).alias("_v"),
                      "_pat")
    events = v.unionByName(p)
    running = (Window.partitionBy("_pk").orderBy(F.col("_d").asc_nulls_first(), "_kind", F.col("_sk").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy("_pk")
    earliest = F.min(F.when(F.col("_kind") == 0, F.struct(F.col("_d"), F.col("_sk"), F.col("_v")))).over(whole)
    marked = (events.withColumn("_prior", F.last("_v", ignorenulls=True).over(running))
                    .withColumn("_first", earliest["_v"])
                    .where((F.col("_kind") == 1) & F.col("_first").isNotNull()))
    prior = F.col("_prior")
    inside = prior.isNotNull() & F.col("_pat").isNotNull() & (F.col("_pat") < prior["_vt"])
    chosen = (F.when(inside, prior)
              .when(prior.isNotNull() & F.col("_pat").isNotNull(), prior if latest_prior else F.col("_first"))
              .otherwise(F.col("_first")))
    out_cols = [sk, *carry]
    return marked.select("_pk", "_pat", *[chosen[c].alias(c) for c in out_cols])


def attach_versions(fact: DataFrame, picks: DataFrame, fact_key: Column, at: str) -> DataFrame:
    """Left-join resolved versions onto the fact by (key, at); every fact row is kept."""
    joined = fact.join(picks, (fact_key == F.col("_pk")) & F.col(at).eqNullSafe(F.col("_pat")), "left")
    return joined.drop("_pk", "_pat")


def point_in_time(fact: DataFrame, versions: DataFrame, fact_key: Column, version_key: Column,
                  at: str, sk: str, carry: Sequence[str] = (), latest_prior: bool = True) -> DataFrame:
    """Attach to every fact row the version of its key valid at ``fact[at]``.

    See :func:`resolve_versions` for the choice. Unknown or NULL keys get NULLs and the
    fact row is kept, so the row count is preserved. The resolved probes are a small
    aggregate that adaptive execution broadcasts when its measured size allows.
    """
    picks = resolve_versions(fact, versions, fact_key, version_key, at, sk, carry, latest_prior)
    return attach_versions(fact, picks, fact_key, at)


def attach_many(fact: DataFrame, specs: Sequence[dict], at: str,
                broadcast_rows: int = PICK_BROADCAST_ROWS) -> DataFrame:
    """Resolve several dimensions at once and attach them to the fact.

    ``specs`` hold ``versions``, ``fact_key``, ``version_key``, ``sk``, ``carry``,
    ``latest_prior`` and ``non_overlapping`` per dimension. The resolved probe tables are computed
    in one job and staged as one Parquet table in the shared checkpoint folder, then counted
    per dimension: tables of at most ``broadcast_rows`` rows are broadcast, so those
    joins run inside the fact's tasks without shuffling it; larger ones join by shuffle.

    ``non_overlapping`` dimensions (versions of a key never overlap, so the sort-based resolution
    applies) are those whose keys grow with the data, such as hosts. They are neither staged nor
    counted, but resolved within the result that reads them. Results that use no column of a
    dimension leave out its join, and for these also the work of resolving it.
    """
    checkpoint_root(fact.sparkSession)
    resolved = [(resolve_versions_sorted if spec.get("non_overlapping") else resolve_versions)(
        fact, spec["versions"], spec["fact_key"], spec["version_key"], at, spec["sk"], spec.get("carry", ()), spec.get("latest_prior", True))
        for spec in specs]
    staged = {i: spec for i, spec in enumerate(specs) if not spec.get("non_overlapping")}
    saved, sizes = _stage_resolved({i: resolved[i] for i in staged}, staged) if staged else (None, {})
    for i, spec in enumerate(specs):
        cols = [spec["sk"], *spec.get("carry", ())]
        types = spec["types"]
        picks = saved.where(F.col("_dim") == i) if i in staged else resolved[i]
        # Grouping changes no row, but tells Spark that a fact row finds one version at most.
        picks = (picks.select(F.col("_pk").cast(types["_pk"]).alias("_pk"), day_number("_pat").alias("_day"), *[F.col(c).cast(types[c]).alias(c) for c in cols])
                 .groupBy("_pk", "_day").agg(*[F.first(c).alias(c) for c in cols]))
        if i in staged and sizes.get(i, 0) <= broadcast_rows:
            picks = F.broadcast(picks)
        fact = fact.join(picks, (spec["fact_key"] == F.col("_pk")) & (day_number(at) == F.col("_day")), "left").drop("_pk", "_day")
    return fact


def _stage_resolved(resolved: dict[int, DataFrame], specs: dict[int, dict]) -> tuple[DataFrame, dict[int, int]]:
    """The resolved versions of several dimensions as one stored table, and how many each has."""
    extra = sorted({c for spec in specs.values() for c in [spec["sk"], *spec.get("carry", ())]})
    parts = []
    for i, picks in resolved.items():
        row = [F.lit(i).alias("_dim"), F.col("_pk").cast("string").alias("_pk"), "_pat"]
        row += [F.col(c).cast("string").alias(c) if c in picks.columns else F.lit(None).cast("string").alias(c)
                for c in extra]
        parts.append(picks.select(*row))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    saved = stage_table(union, "resolved-versions")
    return saved, {r["_dim"]: r["n"] for r in saved.groupBy("_dim").agg(F.count(F.lit(1)).alias("n")).collect()}


def day_number(date: str) -> Column:
    """A date as a number that is never NULL, so that missing dates equal each other in a plain join."""
    return F.coalesce(F.unix_date(date), F.lit(-(1 << 31)))
