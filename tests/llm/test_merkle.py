"""Merkle roots and proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm import merkle

SCHEMA = "doc_id long, source string, text string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top node, and for each leaf the hashes left and right of it on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 16
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 16])))
        nodes, at = [_hash("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def _proofs(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, _leaf(row)), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([key[2] for key, _ in sorted(groups[g])]) for g in names]
    root, tops = _tree([top for top, _ in trees])
    return sorted(((row[0], key[2], top, root, [*path, *above]) for g, (top, paths), above in zip(names, trees, tops)
                   for (key, row), path in zip(sorted(groups[g]), paths)), key=str)


def _prove(docs):
    return merkle.prove(docs.select("doc_id", "source", merkle.record_hash(*docs.columns).alias("leaf")), "source", "doc_id")


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1, 300], [1] * 20, [4500, 0, 256]])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 4999, f"s{g}é" if g else None, f"text {i % 50}") for g, n in enumerate(sizes) for i in range(n)]
    found = _prove(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found.collect()), key=str) == _proofs(rows)


def test_odd_records_are_leaves_of_their_own(spark):
    rows = [(None, None, None), (None, "a", ""), (1, "a", "x"), (1, "a", "x"), (1, "a", "y" * 200_000), (2, "", None), (-3, "a", "é")]
    found = _prove(spark.createDataFrame(rows, SCHEMA))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found.collect()), key=str) == _proofs(rows)


def test_only_unchanged_records_fold_to_the_root(spark):
    docs = spark.range(700).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"), F.lit("Text").alias("text"))
    changed = F.when(F.col("doc_id") % 10 == 0, F.lower("text")).otherwise(F.col("text"))
    records = docs.select("doc_id", "source", merkle.record_hash("doc_id", "text").alias("leaf"), merkle.record_hash("doc_id", changed).alias("received"))
    proven = merkle.prove(records, "source", "doc_id").select("doc_id", (merkle.folded("received") == F.col("root")).alias("verified"))
    assert {r.doc_id for r in proven.where("NOT verified").collect()} == set(range(0, 700, 10)) and proven.count() == 700


def test_clashing_columns_and_no_records(spark):
    docs = spark.range(40).select("id", F.lit("g").alias("tree"), F.lit(5).alias("at"), F.lit("old").alias("root"), F.md5(F.col("id").cast("string")).alias("leaf"))
    found = merkle.prove(docs, "tree", "id")
    assert found.columns == ["id", "tree", "at", "leaf", "subroot", "root", "path"]
    assert found.where(merkle.folded("leaf") == F.col("root")).count() == 40
    assert merkle.prove(docs.limit(0), "tree", "id").collect() == []
