"""Nearest vectors by balanced posting lists.

Centroids learnt from a sample split the vectors into lists of even size. A vector near
several centroids stands in each of their lists; they are found through a graph of
neighbouring centroids held in memory. How many lists a query reads is measured on the
table itself: enough to find nearly all true neighbours of some of its vectors. Vectors of
different dimensions have lists of their own. Equal vectors are searched as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.session import stage_table

#: Vectors that centroids are learnt from at most, wanted length of a list, and centroids at most.
MOST_LEARNT, LIST_LENGTH, MOST_CENTROIDS = 65_536, 64, 8_192
#: Vectors of one dimension that are still kept in a single list.
FEW = 512
#: Lists a vector stands in at most, and how much farther than the nearest their centroids may be.
COPIES, COPY_RATIO = 4, 1.15
#: Vectors whose true neighbours are searched for, and the share of these that must stand in the lists read.
PROBED, WANTED = 256, 0.95
#: Neighbours of a centroid in the graph, and how many of the best centroids a walk looks around.
NEIGHBOURS, AROUND = 24, 8
#: Vectors, and queries, that one task compares, and scores it holds at a time.
TOGETHER, MOST_SCORES = 20_000, 4_000_000
#: Shards in which equal vectors are first counted off.
SHARDS = 16


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


@dataclass
class CentroidGraph:
    """Unit centroids and, for each, its nearest other ones."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 12) -> CentroidGraph:
        """Spherical k-means that makes crowded centroids less attractive, so lists even out."""
        sample, draw = _unit(sample), np.random.default_rng(0)
        centroids = sample[draw.choice(len(sample), min(lists, len(sample)), replace=False)]
        weight = np.zeros(len(centroids), dtype=np.float32)
        for _ in range(rounds):
            own = np.concatenate([(part @ centroids.T - weight).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
            sizes = np.bincount(own, minlength=len(centroids))
            weight += 0.02 * (sizes / sizes.mean() - 1).astype(np.float32).clip(-1, 3)
            sums = np.zeros_like(centroids)
            np.add.at(sums, own, sample)
            centroids = np.where((sizes > 0)[:, None], sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12), centroids)
        near = np.stack([np.argsort(-(c @ centroids.T))[:NEIGHBOURS + 1] for c in centroids])
        return cls(centroids, near)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids that a walk over the graph finds, and their distances.

        All vectors walk together: each keeps its best centroids so far and looks at the
        neighbours of these until nothing changes. If more centroids are wanted than a walk
        looks around, all are compared.
        """
        width = min(width, len(self.centroids))
        if width > AROUND:
            score = vectors @ self.centroids.T
            best = np.argsort(-score, axis=1, kind="stable")[:, :width]
            return best, np.sqrt(np.maximum(2 - 2 * np.take_along_axis(score, best, axis=1), 0))
        rows = np.arange(len(vectors))[:, None]
        entries = np.linspace(0, len(self.centroids) - 1, min(len(self.centroids), max(4 * width, 64))).astype(np.int64)
        best = entries[np.argsort(-(vectors @ self.centroids[entries].T), axis=1)[:, :width]]
        while True:
            seen = np.sort(np.concatenate([best, self.neighbours[best[:, :AROUND]].reshape(len(vectors), -1)], axis=1), axis=1)
            score = np.einsum("nd,nkd->nk", vectors, self.centroids[seen])
            score[:, 1:][seen[:, 1:] == seen[:, :-1]] = -np.inf
            order = np.argsort(-score, axis=1, kind="stable")[:, :width]
            found = seen[rows, order]
            if (found == best).all():
                return best, np.sqrt(np.maximum(2 - 2 * score[rows, order], 0))
            best = found


@dataclass
class Lists:
    """The lists of all vectors of one dimension, numbered from ``first``; without a graph there is one."""

    first: int
    graph: CentroidGraph | None = None
    #: Lists that a query reads.
    width: int = 1

    def search(self, vectors: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the ``width`` nearest lists of each vector, and the distances of their centroids."""
        if self.graph is None:
            return np.full((len(vectors), 1), self.first), np.zeros((len(vectors), 1))
        found, far = self.graph.search(_unit(np.stack(vectors).astype(np.float64)), width)
        return found + self.first, far


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Small batches of vectors of one dimension each."""
    for whole in batches:
        sizes = whole.column("size").to_numpy(zero_copy_only=False)
        for size in np.unique(sizes).tolist():
            own = whole.take(pa.array(np.flatnonzero(sizes == size)))
            yield from ((size, own.slice(i, 256)) for i in range(0, len(own), 256))


def _posted(vectors: DataFrame, lists: dict[int, Lists]) -> DataFrame:
    """(list, size, id, embedding) for every list whose centroid is about as near as the nearest."""
    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            found, far = lists[size].search(batch.column("embedding").to_pylist(), COPIES)
            row, at = np.nonzero(far <= COPY_RATIO * far[:, :1] + 1e-6)
            part = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(found[row, at]), *(part.column(c) for c in ("size", "id", "embedding"))],
                                             names=["list", "size", "id", "embedding"])

    return vectors.select("size", "id", "embedding").mapInArrow(posted, "list long, size int, id long, embedding array<float>")


def _asking(queries: DataFrame, lists: dict[int, Lists], parts: np.ndarray, blocks: int) -> DataFrame:
    """(block, size, id, embedding, lists) for every block that holds a part of a list the query reads."""
    def asking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            found, _ = lists[size].search(batch.column("embedding").to_pylist(), lists[size].width)
            rows, block, read = [], [], []
            for row, own in enumerate(found):
                each = np.repeat(own, parts[own])
                shift = np.arange(len(each)) - np.repeat(np.cumsum(parts[own]) - parts[own], parts[own])
                at = (each + shift) % blocks
                order = np.argsort(at, kind="stable")
                kinds, starts = np.unique(at[order], return_index=True)
                rows += [row] * len(kinds)
                block += kinds.tolist()
                read += [np.unique(part) for part in np.split(each[order], starts[1:])]
            part = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), *(part.column(c) for c in ("size", "id", "embedding")),
                                              pa.array(read, pa.list_(pa.int64()))], names=["block", "size", "id", "embedding", "lists"])

    return queries.select("size", "id", "embedding").mapInArrow(asking, "block long, size int, id long, embedding array<float>, lists array<long>")


def _width(vectors: DataFrame, postings: DataFrame, lists: Lists, probes: pd.DataFrame, k: int) -> int:
    """Lists to read so that the share ``WANTED`` of the probes' true ``k`` nearest vectors stands in them.

    ``vectors`` and ``postings`` are those of one dimension; each probe is compared with every vector.
    """
    units, ids = _unit(np.stack(probes["embedding"]).astype(np.float64)), probes["id"].to_numpy()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, near = np.full((len(ids), k), -np.inf, dtype=np.float32), np.full((len(ids), k), -1)
        for whole in batches:
            for batch in (whole.slice(i, 4096) for i in range(0, len(whole), 4096)):
                own = batch.column("id").to_numpy(zero_copy_only=False)
                new = units @ _unit(np.stack(batch.column("embedding").to_pylist()).astype(np.float64)).T
                new[ids[:, None] == own[None, :]] = -np.inf
                score, near = np.hstack([score, new]), np.hstack([near, np.broadcast_to(own, new.shape)])
                best = np.argsort(-score, axis=1)[:, :k]
                score, near = np.take_along_axis(score, best, axis=1), np.take_along_axis(near, best, axis=1)
        probe, at = np.nonzero(score > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(probe), pa.array(near[probe, at]), pa.array(score[probe, at], pa.float32())], names=["probe", "id", "score"])

    best = Window.partitionBy("probe").orderBy(F.desc("score"), "id")
    true = vectors.select("id", "embedding").mapInArrow(compared, "probe long, id long, score float") \
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    stands = postings.select("id", "list").join(F.broadcast(true.select("probe", "id")), "id").toPandas()
    order, _ = lists.search(list(probes["embedding"]), len(lists.graph.centroids))
    place = np.argsort(order, axis=1)
    stands["place"] = place[stands["probe"], stands["list"] - lists.first] + 1
    return int(np.ceil(stands.groupby(["probe", "id"])["place"].min().quantile(WANTED)))


def nearest(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors found for each query.

    ``embeddings`` has vec_id and embedding; score is their cosine in double precision, ties
    go to the smaller vec_id. Vectors that are null, of length zero, or hold a null or a
    number that isn't finite take no part. Only vectors of the same dimension are compared.
    Fewer than ``k`` other vectors give fewer rows. Repeated rows of one vec_id count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), is_query.alias("asked")) \
        .where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"])

    # Of equal vectors the k + 1 smallest ids are enough for any query, one of them or not.
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(SHARDS))
    few = vectors.select("vec_id", "embedding", shard.alias("shard"))
    for keys in (["embedding", "shard"], ["embedding"]):
        few = few.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))).where(F.col("place") <= k + 1)
    distinct = stage_table(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                           .withColumn("id", F.col("ids")[0]).withColumn("size", F.size("embedding")), "distinct-vectors")
    asked = vectors.where("asked").select(F.col("vec_id").alias("query_id"), "embedding") \
        .join(distinct.select("embedding", "id"), "embedding").select("query_id", "id")
    asked = stage_table(asked, "queries")

    lists, probes, count = {}, {}, 0
    for size, total in sorted(map(tuple, distinct.groupBy("size").count().collect())):
        lists[size] = Lists(count)
        if total > FEW:
            centroids = min(total // LIST_LENGTH, MOST_CENTROIDS)
            sample = distinct.where(F.col("size") == size).orderBy(F.xxhash64("id")).limit(PROBED + MOST_LEARNT).select("id", "embedding").toPandas()
            probes[size] = sample[:PROBED]
            lists[size].graph = CentroidGraph.fit(np.stack(sample["embedding"][PROBED:]).astype(np.float64), centroids)
        count += len(lists[size].graph.centroids) if lists[size].graph else 1
    postings = stage_table(_posted(distinct, lists), "postings")
    for size, own in probes.items():
        same = F.col("size") == size
        lists[size].width = _width(distinct.where(same), postings.where(same), lists[size], own, k)

    # Lists are dealt to blocks of even size, long ones in parts; a query goes once to each block that it reads.
    lengths = postings.groupBy("list").agg(F.count("id").alias("n")).withColumn("parts", F.ceil(F.col("n") / TOGETHER)).toPandas()
    parts = np.ones(count, dtype=np.int64)
    parts[lengths["list"].to_numpy(np.int64)] = lengths["parts"]
    blocks = int(lengths["n"].sum()) // TOGETHER + 1
    long = distinct.sparkSession.createDataFrame([(i, int(parts[i])) for i in np.flatnonzero(parts > 1).tolist()], "list long, parts long")
    shift = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    asked_once = asked.select("id").distinct()
    turns = asked_once.count() // TOGETHER + 1
    postings = postings.join(F.broadcast(long), "list", "left").withColumn("block", F.pmod(F.col("list") + shift, F.lit(blocks))).drop("parts") \
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)).cast("array<long>")))
    queries = _asking(distinct.join(asked_once, "id", "left_semi"), lists, parts, blocks).withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns)))

    def compared(asking: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if not len(asking) or not len(listed):
            return out[0]
        listed = listed.sort_values(["list", "id"])
        a, b = (np.stack(frame["embedding"]).astype(np.float64) for frame in (asking, listed))
        a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b))
        query, vector = asking["id"].to_numpy(), listed["id"].to_numpy()
        who, read = np.repeat(np.arange(len(asking)), asking["lists"].map(len)), np.concatenate(asking["lists"].to_list())
        order = np.argsort(read, kind="stable")
        who, read = who[order], read[order]
        numbers, starts = np.unique(listed["list"].to_numpy(), return_index=True)
        for number, start, end in zip(numbers, starts, [*starts[1:], len(listed)]):
            own = who[np.searchsorted(read, number):np.searchsorted(read, number, side="right")]
            for rows in np.array_split(own, len(own) * (end - start) // MOST_SCORES + 1):
                score = a[rows] @ b[start:end].T
                best = np.argsort(-score, axis=1, kind="stable")[:, :k + 1]
                out.append(pd.DataFrame({"query": np.repeat(query[rows], best.shape[1]), "id": vector[start + best.ravel()],
                                         "score": np.take_along_axis(score, best, axis=1).ravel()}))
        found = pd.concat(out).sort_values(["query", "score", "id"], ascending=[True, False, True]).drop_duplicates(["query", "id"])
        return found.groupby("query").head(k + 1)

    keys = ["size", "block", "turn"]
    found = queries.groupBy(*keys).cogroup(postings.groupBy(*keys)).applyInPandas(compared, "query long, id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(best)) \
        .where(F.col("place") <= k + 1).join(distinct.select("id", "ids"), "id")
    answers = stage_table(found.groupBy(F.col("query").alias("id")).agg(F.collect_list(F.struct("score", "ids")).alias("found")), "answers")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asked.join(answers, "id").select("query_id", F.explode("found").alias("f")) \
        .select("query_id", F.explode("f.ids").alias("vec_id"), F.col("f.score").alias("score")).where("vec_id <> query_id") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
