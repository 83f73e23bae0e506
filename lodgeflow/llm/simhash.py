"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

Fingerprints link when few bits differ. The distance of two fingerprints is at least the
difference of their distances to any third one, so a table of distances to reference
fingerprints (pivots) discards most pairs before their bits are compared. Pivots that
cover four bits each also place fingerprints in cells, so that only fingerprints in a
common cell are ever paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.words import texts_as_bytes
from lodgeflow.operators.graph import connected_components
from lodgeflow.session import stage_table

SHINGLE, MOST_BITS, SEED = 3, 2, 42
#: Bits that one cell pivot covers: a cell is the count of set bits in each such band.
BAND = 4
#: Pivots of the distance table: fixed pseudo-random fingerprints.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)], dtype=np.uint64)
#: A cell with more fingerprints links them through common neighbours instead of in pairs.
CROWDED = 256
ONES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Bit i is set if it is set in over half the hashes of the text's shingles."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255):  # eight counters of one byte are added up at once
        part = hashes[at:at + 255]
        for bit in range(8):
            packed = ((part >> np.uint64(bit)) & ONES).sum(dtype=np.uint64)
            counts[bit::8] += np.frombuffer(packed.astype("<u8").tobytes(), np.uint8)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist()))


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The keys and bits of every document: bits holds the fingerprint as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in texts_as_bytes(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), pa.array(bits.view(np.int64))], names=[*keys, "bits"])

    return docs.select(*keys, "text").mapInArrow(hashed, ", ".join(f"{key} long" for key in keys) + ", bits long")


def cells(bits: np.ndarray) -> np.ndarray:
    """The cells of each fingerprint: its own, and those with one set bit more or less in one band.

    Fingerprints that differ in two bits at most always share one. The count of set bits
    in a band is known from the distances to zero and to the band's pivot.
    """
    own = np.zeros(len(bits), dtype=np.int64)
    steps = [0]
    for band in range(64 // BAND):
        pivot = np.uint64(((1 << BAND) - 1) << BAND * band)
        count = (np.bitwise_count(bits).astype(np.int64) - np.bitwise_count(bits ^ pivot) + BAND) // 2
        own += (count + 1) * 7 ** band
        steps += [7 ** band, -7 ** band]
    return own[:, None] + np.array(steps, dtype=np.int64)[None, :]


def linked_pairs(cell: np.ndarray, bits: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints within each cell; rows come sorted by cell."""
    table = np.bitwise_count(bits[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    ones, others = [], []
    left = np.arange(len(cell))
    for shift in range(1, len(cell)):
        left = left[left + shift < len(cell)]
        left = left[cell[left] == cell[left + shift]]
        if not len(left):
            break
        near = left[np.abs(table[left] - table[left + shift]).max(axis=1) <= most_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + shift]) <= most_bits]
        ones.append(near)
        others.append(near + shift)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *ones]), np.concatenate([none, *others])


def _settled(rows: np.ndarray, most_bits: int) -> Iterator[pa.RecordBatch]:
    """The links of whole cells; ``rows`` has cell, bits and id and comes sorted by cell."""
    _, at, sizes = np.unique(rows[:, 0], return_inverse=True, return_counts=True)
    crowded = sizes[at] > CROWDED
    yield _marked(rows[crowded])
    rows = rows[~crowded]
    one, other = linked_pairs(rows[:, 0], np.ascontiguousarray(rows[:, 1]).view(np.uint64), most_bits)
    yield pa.RecordBatch.from_arrays([pa.array(rows[one, 2]), pa.array(rows[other, 2]), pa.nulls(len(one), pa.int64())],
                                     names=["one", "other", "bits"])


def _marked(rows: np.ndarray) -> pa.RecordBatch:
    """Fingerprints of a crowded cell, to be linked by their neighbours."""
    return pa.RecordBatch.from_arrays([pa.array(rows[:, 2]), pa.nulls(len(rows), pa.int64()), pa.array(rows[:, 1])],
                                      names=["one", "other", "bits"])


def links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(one, other): ids of distinct fingerprints (id, bits), enough of them to connect all
    that differ in ``most_bits`` bits at most."""
    if most_bits not in (0, 2):
        raise ValueError("links are found at two differing bits, or at none")
    if most_bits == 0:
        return distinct.select(F.col("id").alias("one"), F.col("id").alias("other"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy(zero_copy_only=False)
            keys = cells(bits.view(np.uint64))
            each = np.repeat(np.arange(len(bits)), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(bits[each]), batch.column("id").take(pa.array(each))],
                                             names=["cell", "bits", "id"])

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = np.zeros((0, 3), dtype=np.int64), None
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "bits", "id")])
            if crowded is not None:
                yield _marked(rows[rows[:, 0] == crowded])
                rows = rows[rows[:, 0] != crowded]
            rows = np.concatenate([held, rows])
            open_cell = rows[:, 0] == rows[-1, 0] if len(rows) else np.zeros(0, dtype=bool)
            yield from _settled(rows[~open_cell], most_bits)
            held = rows[open_cell]
            if len(held) > CROWDED:
                yield _marked(held)
                held, crowded = held[:0], held[0, 0]
        yield from _settled(held, most_bits)

    found = stage_table(distinct.select("id", "bits").dropna().mapInArrow(placed, "cell long, bits long, id long")
                        .repartition("cell").sortWithinPartitions("cell")
                        .mapInArrow(paired, "one long, other long, bits long"), "simhash-links")
    neighbours = F.expr("array_append(transform(sequence(0, 63), i -> bits ^ shiftleft(1L, i)), bits)")
    crowded = found.where("other IS NULL").select("one", "bits").distinct().select("one", F.explode(neighbours).alias("near"))
    # Two fingerprints that differ in two bits have a neighbour in common; it has 65 neighbours itself.
    shared = crowded.select("one", F.min("one").over(Window.partitionBy("near")).alias("other")).where("one <> other")
    pairs = found.where("other IS NOT NULL").select("one", "other")
    return pairs.unionByName(shared)


def _named(prints: DataFrame, key: str, most_bits: int) -> DataFrame:
    """(bits, component_id) of every distinct fingerprint; component_id is the smallest key that links reach."""
    distinct = stage_table(prints.groupBy("bits").agg(F.min(key).alias("id")), "simhash-distinct")
    components = connected_components(links(distinct, most_bits), "one", "other")
    return stage_table(distinct.join(components.withColumnRenamed("node", "id"), "id", "left")
                       .select("bits", F.coalesce("component", "id").alias("component_id")), "simhash-components")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in ``most_bits`` bits at most are linked;
    ``component_id`` is the smallest doc_id that links reach, the document itself included.
    Words are separated by ASCII white space, A-Z in lower case. Texts without words (null,
    empty, blank) have fingerprint zero and link like any other; a text with fewer words
    than a shingle is one shingle. Rows repeat if ``docs`` repeats them.
    """
    prints = stage_table(fingerprints(docs, shingle), "simhash")
    named = _named(prints, "doc_id", most_bits)
    return prints.join(named, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the smallest doc_id.

    Rows that repeat a doc_id, or have none, take part like any other; a row without a doc_id is
    kept only if its whole group has none.
    """
    # Row keys are stored, so that they stay the same however often the rows are read.
    rows = stage_table(docs.withColumn("row_key", F.monotonically_increasing_id()), "simhash-rows")
    prints = stage_table(fingerprints(rows, shingle, ("row_key", "doc_id")), "simhash")
    first = prints.groupBy("bits").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    kept = stage_table(first.join(_named(prints, "row_key", most_bits), "bits").groupBy("component_id").agg(F.min("first").alias("first"))
                       .select("first.row_key"), "simhash-kept")
    # The kept keys grow with the documents, so they are never broadcast.
    return rows.join(kept.hint("merge"), "row_key", "left_semi").select(docs.columns)
