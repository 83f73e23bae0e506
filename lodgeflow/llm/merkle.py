"""Merkle manifest of a table: one root hash that vouches for every record.

Records are the leaves of one tree per group (such as a source), in order of their keys;
runs of consecutive nodes are hashed together, level by level, until one node remains. The
groups' top nodes are joined to one root in the same way. Only every few levels are stored.
A proof names the siblings on the way from a leaf to the root: for each stored node, the
levels between it and the stored nodes below are hashed again from those, handed on as
siblings and dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import stage_table

#: Nodes hashed together, and levels from one stored level to the next.
RUN, STORED_EVERY = 16, 2
STEP = "array<struct<left: string, right: string>>"


def record_hash(*fields: str | Column) -> Column:
    """Hash of a record: of each field its UTF-8 length, a colon and its text; ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_hash(path: str | Column = "path") -> Column:
    """Hash of all siblings on a path, lowest level first and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, rank, node, record) with their place ``at`` in the tree and the tree's ``size``.

    Ranges of the order are numbered by themselves, then shifted by the sizes of the ranges
    before them, so that no tree has to fit in one task.
    """
    stored = stage_table(nodes, "merkle-leaves")
    ordered = stage_table(stored.repartitionByRange("tree", "rank", "node").sortWithinPartitions("tree", "rank", "node")
                          .withColumn("row", F.monotonically_increasing_id()), "merkle-ordered")
    part = F.shiftright("row", 33).alias("part")
    parts = ordered.groupBy("tree", part).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
                         F.sum("rows").over(tree).alias("size"))
    return ordered.withColumn("part", part).join(parts, ["tree", "part"]) \
        .select("tree", (F.col("row") + F.col("shift")).alias("at"), "size", "node", "record")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Stored nodes gathered under the next stored node above them, with the levels in between.

    ``level0`` holds the nodes' hashes, ``level1`` those of their runs, and so on; a tree
    that is down to one node keeps it on all further levels.
    """
    up = RUN ** STORED_EVERY
    found = nodes.groupBy("tree", F.expr(f"at div {up}").alias("above")) \
        .agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", "node", "record"))).alias("members")) \
        .withColumn("level0", F.col("members.node"))
    for level in range(STORED_EVERY):
        below = f"level{level}"
        runs = F.transform(F.sequence(F.lit(0), F.expr(f"(size({below}) - 1) div {RUN}")),
                           lambda i: F.sha2(F.array_join(F.slice(below, i * RUN + 1, F.lit(RUN)), ""), 256))
        found = found.withColumn(f"level{level + 1}", F.when(F.col("size") > RUN ** level, runs).otherwise(F.col(below)))
    return found


def _steps(place: Column) -> Column:
    """Siblings of the member at ``place`` of a subtree, on each level where its tree has several nodes."""
    steps = []
    for level in range(STORED_EVERY):
        at = F.floor(place / RUN ** level).cast("int")
        run, nodes = at % RUN, f"level{level}"
        step = F.struct(F.array_join(F.slice(nodes, at - run + 1, run), "").alias("left"),
                        F.array_join(F.slice(nodes, at + 2, RUN - 1 - run), "").alias("right"))
        steps.append(F.when(F.col("size") > RUN ** level, F.array(step)).otherwise(F.array().cast(STEP)))
    return F.concat(*steps)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels, leaves first. A tree's last node is on the last level it occurs in."""
    levels = [stage_table(leaves, "merkle-level")]
    up = RUN ** STORED_EVERY
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        above = _subtrees(levels[-1].where("size > 1").withColumn("record", F.lit(None).cast("int")))
        levels.append(stage_table(above.select("tree", F.col("above").alias("at"), F.expr(f"(size + {up - 1}) div {up}").alias("size"),
                                               F.col(f"level{STORED_EVERY}")[0].alias("node"), F.lit(None).cast("int").alias("record")), "merkle-level"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    tops = [level.where("size = 1").select("tree", "node") for level in levels]
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(tree, at, record, path, top) of every leaf, from the (tree, node, path) of each tree's top node."""
    known = None
    for level in reversed(levels):
        last = level.where("size = 1").join(tops.withColumnRenamed("node", "top"), "tree").select("tree", "at", "record", "path", "top")
        if known is not None:
            above = known.select("tree", F.col("at").alias("above"), F.col("path").alias("rest"), "top")
            member = F.transform("members", lambda m, i: F.struct(m["at"].alias("at"), m["record"].alias("record"),
                                                                  F.concat(_steps(i), F.col("rest")).alias("path")))
            below = _subtrees(level.where("size > 1")).join(above, ["tree", "above"]).select("tree", "top", F.inline(member))
            last = last.unionByName(below)
        known = last
    return known


def prove(records: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``records`` with the top node of their group (``subroot``), the ``root`` and their ``path`` to it.

    ``path`` holds, from the leaf up, the joined hashes of the siblings left and right on each
    level. Groups are ordered by their text, byte by byte, with null as a group of its own
    before all others. Records with equal keys are ordered by their hash, those without a key
    come first; repeated records are leaves of their own. Columns of ``records`` named like the
    three new ones are replaced. An empty table gives an empty result.
    """
    kept = [c for c in records.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    levels = _levels(_placed(records.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("node"), F.struct(*kept).alias("record"))))
    groups = _levels(_placed(_tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "node", F.struct("tree", "node").alias("record"))))
    root = _tops(groups).withColumn("path", F.array().cast(STEP))
    tops = stage_table(_paths(groups, root).select("record.tree", "record.node", "path"), "merkle-tops")
    value = root.first()
    return _paths(levels, tops).select("record.*", F.col("top").alias("subroot"), F.lit(value and value["node"]).cast("string").alias("root"), "path")
