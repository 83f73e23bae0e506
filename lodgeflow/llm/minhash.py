"""Near-duplicate documents by b-bit MinHash over word shingles.

A document's signature holds, for each of many hash functions, the smallest hash of its
shingles. Documents that share a band of minima are candidates; of the minima themselves
only the low bits are kept, and counting the places where these differ estimates the
similarity, corrected for low bits that agree by chance. Candidates that may reach the
threshold are confirmed on their full sets of shingles.

Every document is first compared with one candidate only, the most similar of the central
documents of its bands. What these links connect needs no further comparison, so a large
group of near copies costs about one comparison for each of them. Candidates that are not
connected yet are then all compared, first by longer signatures that few of them pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.words import in_parts, texts_as_bytes
from lodgeflow.operators.graph import connected_components
from lodgeflow.session import stage_table

SHINGLE, LEAST_PERCENT, SEED = 4, 80, 42
#: Minima of the signature that bands are made of, and how many of them make a band.
MINIMA, BAND = 128, 4
#: Documents of one band that are compared in one task; larger bands are cut into blocks.
BLOCK = 2048
#: Distinct words whose hashes a task remembers.
MOST_HELD = 1_000_000
_ODD = np.random.default_rng(SEED).integers(0, 1 << 63, 1032, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, computed when first looked up."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word, SEED)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[-1]
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes, hashes: WordHashes, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = len(words) - width + 1
    joined = np.full(runs, width, dtype=np.uint64)
    for k in range(width):
        joined = _mixed(joined + each[k:k + runs]) * _ODD[-2]
    return np.unique(joined)


def minima(sets: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """The smallest hash of a set under each of ``count`` hash functions."""
    found, step = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64), (1 << 16) // count
    for at in range(0, len(sets), step):
        np.minimum(found, (sets[None, at:at + step] * _ODD[:count, None]).min(axis=1), out=found)
    return found


@dataclass(frozen=True)
class LowBits:
    """The ``bits`` low bits of each of a number of minima, packed in 64-bit words.

    The words hold the lowest bit of all minima first, then their second lowest, and so on.
    """

    minima: int
    bits: int

    def pack(self, signatures: np.ndarray) -> np.ndarray:
        signatures = _mixed(signatures)  # the low bits of a product only depend on the low bits of its factors
        planes = [np.packbits((signatures >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1) for b in range(self.bits)]
        return np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.int64)

    def similarity(self, differing: Column | np.ndarray) -> Column | np.ndarray:
        """Similarity from the number of minima whose low bits differ; some of the others agree by chance."""
        chance = 2.0 ** -self.bits
        return (1 - differing / self.minima - chance) / (1 - chance)

    @property
    def least(self) -> float:
        """Estimates of texts at the threshold fall below this once in three million times (five standard errors)."""
        chance = 2.0 ** -self.bits
        agree = chance + (1 - chance) * LEAST_PERCENT / 100
        return LEAST_PERCENT / 100 - 5 * (agree * (1 - agree) / self.minima) ** 0.5 / (1 - chance)

    def between(self, one: str, other: str) -> Column:
        """Estimated similarity of two columns of packed words."""
        words = self.minima // 64
        planes = [[F.col(one)[b * words + w].bitwiseXOR(F.col(other)[b * words + w]) for b in range(self.bits)] for w in range(words)]
        return self.similarity(reduce(Column.__add__, [F.bit_count(reduce(Column.bitwiseOR, p)) for p in planes]))

    def between_rows(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        differing = np.bitwise_or.reduce((one ^ other).view(np.uint64).reshape(-1, self.bits, self.minima // 64), axis=1)
        return self.similarity(np.bitwise_count(differing).sum(axis=1))


#: Low bits kept of every document, and of those that have candidates.
SHORT, LONG = LowBits(MINIMA, 4), LowBits(1024, 2)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    bands = signatures.reshape(len(signatures), MINIMA // BAND, BAND)
    keys = np.broadcast_to(np.arange(MINIMA // BAND, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND):
        keys = _mixed(keys * _ODD[k] + bands[:, :, k])
    return keys.view(np.int64)


def sketches(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key, low_bits, bands) of every document."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_parts(batches):
            sets = [shingles(t, hashes, width) for t in texts_as_bytes(batch)]
            signatures = np.array([minima(s) for s in sets], dtype=np.uint64).reshape(len(sets), MINIMA)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), v.shape[1]).cast(pa.list_(pa.int64()))
                     for v in (SHORT.pack(signatures), band_keys(signatures))]
            keys = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(map(len, sets), pa.int64()), keys, *lists],
                                             names=["doc_id", "text_key", "n_shingles", "set_key", "low_bits", "bands"])
            if len(hashes) > MOST_HELD:
                hashes.clear()

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")) \
        .mapInArrow(sketched, "doc_id long, text_key long, n_shingles long, set_key binary, low_bits array<long>, bands array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(id, shingles, low_bits) of the ``wanted`` documents (id, doc_id, text_key)."""
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in in_parts(batches):
            fresh = [i for i, key in enumerate(batch.column("id").to_pylist()) if not (key in seen or seen.add(key))]  # repeated rows
            batch = batch.take(pa.array(fresh, pa.int64()))
            sets = [shingles(t, hashes, width) for t in texts_as_bytes(batch)]
            low_bits = LONG.pack(np.array([minima(s, LONG.minima) for s in sets], dtype=np.uint64).reshape(-1, LONG.minima))
            lists = [pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64())) for values in (sets, low_bits)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], names=["id", "shingles", "low_bits"])
            if len(hashes) > MOST_HELD:
                hashes.clear()

    texts = docs.select(F.col("doc_id").alias("of"), F.xxhash64("text").alias("key"), "text")
    found = texts.join(wanted.hint("shuffle_hash"), texts["of"].eqNullSafe(wanted["doc_id"]) & (texts["key"] == wanted["text_key"]))
    return stage_table(found.select("id", "text").mapInArrow(computed, "id long, shingles array<long>, low_bits array<long>"), "minhash-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The ``pairs`` (one, other) whose full sets are similar enough."""
    one, other = (sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set")) for name in ("one", "other"))
    both = F.size(F.array_intersect("one_set", "other_set"))
    either = F.size("one_set") + F.size("other_set") - both
    return pairs.select("one", "other").join(one, "one").join(other, "other").where(both * 100 >= either * least_percent).select("one", "other")


def _apart(rows: DataFrame) -> DataFrame:
    """Candidates (one, other) that are not connected yet, each pair once.

    ``rows`` has a row for each document in each band: band, id, component, low_bits, its
    ``bands`` and ``main``, the component of the band's central document. Documents of the main
    component are only compared with those outside it. Large bands are cut into blocks, and
    each block of documents outside the main component meets each block of all documents in a
    task of its own.
    """
    outside = F.col("component") != F.col("main")
    sizes = rows.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.ceil(F.count_if(outside) / BLOCK).alias("outer_blocks")) \
        .where("outer_blocks > 0")
    sized = rows.join(sizes, "band").withColumn("inner", ~outside)
    columns = ["band", "id", "component", "inner", "low_bits", "bands"]
    every = sized.select(*columns, F.lit(False).alias("outer"), F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"),
                         F.explode(F.expr("sequence(0L, outer_blocks - 1)")).alias("outer_block"))
    outer = sized.where(outside).select(*columns, F.lit(True).alias("outer"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"),
                                        F.pmod(F.xxhash64("id"), F.col("outer_blocks")).alias("outer_block"))
    cells = every.unionByName(outer).select(F.xxhash64("band", "block", "outer_block").alias("cell"), *columns, "outer")

    def similar(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        cell, ids, component, inner, outer = (rows[c] for c in ("cell", "id", "component", "inner", "outer"))
        ones, others = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        left = np.arange(len(cell))
        for shift in range(1, len(cell)):
            left = left[left + shift < len(cell)]
            left = left[cell[left] == cell[left + shift]]
            if not len(left):
                break
            pair = left[(component[left] != component[left + shift]) & (outer[left] != outer[left + shift])]
            one, other = np.where(outer[pair], pair, pair + shift), np.where(outer[pair], pair + shift, pair)
            once = inner[other] | (ids[one] < ids[other])  # two documents outside the main component meet twice
            one, other = one[once], other[once]
            near = LONG.between_rows(rows["low_bits"][one], rows["low_bits"][other]) >= LONG.least
            one, other = one[near], other[near]
            common = (rows["bands"][one] == rows["bands"][other]).argmax(axis=1)  # the first band that both are in reports them
            first = rows["bands"][one, common] == rows["band"][one]
            ones.append(ids[one[first]])
            others.append(ids[other[first]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(ones)), pa.array(np.concatenate(others))], names=["one", "other"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "band", "id", "component", "inner", "outer")}
            rows |= {c: batch.column(c).flatten().to_numpy().reshape(len(batch), -1) for c in ("low_bits", "bands")}
            rows = rows if held is None else {c: np.concatenate([held[c], v]) for c, v in rows.items()}
            still_open = rows["cell"] == rows["cell"][-1]
            yield similar({c: v[~still_open] for c, v in rows.items()})
            held = {c: v[still_open] for c, v in rows.items()}
        if held is not None:
            yield similar(held)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "one long, other long")


def _components(ids: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links, "one", "other").withColumnRenamed("node", "id")
    return ids.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked if they share at least ``least_percent`` per cent (80 or more) of
    the distinct shingles that either has; ``component_id`` is the smallest doc_id that links
    reach. Words are separated by ASCII white space, A-Z in lower case. Texts without words
    (null, empty, blank) have no shingles and link with nothing. ``kept`` marks the documents
    that name their component. Rows without a doc_id link like any other but never name a
    component, unless it has no doc_id at all, and are not kept. Repeated rows repeat.
    """
    if least_percent < LEAST_PERCENT:
        raise ValueError("bands and estimates are laid out for a similarity of 80 per cent or more")
    prints = stage_table(sketches(docs, width).withColumn("row", F.monotonically_increasing_id()), "minhash-sketches")
    # Documents with equal sets of shingles are compared as one, named by its first row.
    alike = stage_table(prints.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("row", "doc_id", "text_key")).alias("first"))
                        .select("set_key", F.col("first.row").alias("id"), "first.doc_id", "first.text_key"), "minhash-alike")
    named = prints.select(F.col("row").alias("id"), "low_bits", "bands").join(alike.select("id"), "id", "left_semi")
    bands = named.select("id", F.explode("bands").alias("band"))
    crowds = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    crowded = stage_table(bands.join(crowds, "band"), "minhash-crowded")
    # The least changed of many near copies agrees with most others, so it lies in the fullest bands.
    weights = crowded.groupBy("id").agg(F.sum("members").alias("weight"))
    leaders = crowded.join(weights, "id").groupBy("band").agg(F.max(F.struct("weight", "id"))["id"].alias("leader"))
    shared = stage_table(crowded.select("band", "id").join(leaders, "band"), "minhash-bands")
    mates = stage_table(named.join(shared.select("id").distinct(), "id"), "minhash-mates")

    pairs = shared.where("id <> leader").select(F.col("id").alias("one"), F.col("leader").alias("other")).distinct()
    ends = [mates.select(F.col("id").alias(name), F.col("low_bits").alias(f"{name}_bits")) for name in ("one", "other")]
    estimated = pairs.join(ends[0], "one").join(ends[1], "other").select("one", "other", SHORT.between("one_bits", "other_bits").alias("similarity"))
    nearest = stage_table(estimated.where(F.col("similarity") >= SHORT.least).groupBy("one").agg(F.max_by("other", "similarity").alias("other")), "minhash-nearest")

    sets = _full_sets(docs, alike.join(mates.select("id"), "id", "left_semi").select("id", "doc_id", "text_key"), width)
    links = stage_table(_confirmed(nearest, sets, least_percent), "minhash-links")
    parts = stage_table(_components(sets.select("id", "low_bits").join(mates.select("id", "bands"), "id"), links), "minhash-parts")
    main = parts.select(F.col("id").alias("leader"), F.col("component").alias("main"))
    apart = stage_table(_apart(shared.join(parts, "id").join(main, "leader")), "minhash-apart")
    links = links.unionByName(stage_table(_confirmed(apart, sets, least_percent), "minhash-links"))

    groups = _components(alike.select("set_key", "id"), links).select("set_key", "component")
    members = prints.select("doc_id", "n_shingles", "set_key", "row").join(groups, "set_key", "left")
    members = stage_table(members.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("row")).alias("component")), "minhash-members")
    first = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(first, "component").select("doc_id", "n_shingles", "component_id",
                                                   F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
