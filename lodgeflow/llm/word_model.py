"""Word pair language models with interpolated modified Kneser-Ney smoothing, over all words of a corpus.

Texts are dealt to two sides by their content, and each side is scored by the model of the
other one, as a text makes its own words look probable. Neither the vocabulary nor the
table of pairs is limited, so no task ever holds them: blocks of texts name each of their
distinct pairs, and then words, once. Equal ones of all blocks meet in a bucket, which adds
up their counts and answers every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from lodgeflow.llm.letter_model import discounts
from lodgeflow.llm.words import in_parts, numbering, sums_by_text, texts_as_bytes
from lodgeflow.session import stage_table

#: Text of a block in bytes (one text at least), and buckets where pairs or words of all blocks meet.
BLOCK, BUCKETS = 20 << 20, 1024
#: Stands before the first word of each text; no word has a space.
START = b" "

#: Texts of one side as numbers of the block's words, with their other columns; what a block asks a bucket; what that answers.
CODED = "block long, side int, rows binary, lengths binary, words binary, tokens binary"
ASKED = "bucket int, block long, side int, keys binary, counts binary"
ANSWERED = "bucket int, block long, step int, other binary, own binary, tally array<long>"
Measure = Callable[[bytes, np.ndarray], tuple]
TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _squeezed(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Unsigned numbers, compressed: all lowest bytes first, as the higher ones are mostly zero."""
    numbers = np.ascontiguousarray(numbers, dtype=kind)
    places = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(places, codec="zstd", asbytes=True)


def _loosened(part: bytes, kind: str = "<u4") -> np.ndarray:
    size, n = np.dtype(kind).itemsize, int.from_bytes(part[:8], "little")
    places = np.frombuffer(pa.decompress(part[8:], n * size, codec="zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def _as_bytes(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table([pa.array(column, TYPES[kind]) for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _coded(batches: Iterator[pa.RecordBatch], measure: Measure | None, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts (CODED), with what ``measure`` says about each text."""
    made = TaskContext.get().partitionId() << 32
    for batch in in_parts(batches, most=BLOCK):
        sides = batch.column("key").to_numpy() & 1
        for side in (0, 1):
            words = numbering()
            words[START]
            numbers, about = [], []
            own = batch.filter(pa.array(sides == side))
            for part in in_parts([own]):
                for text in texts_as_bytes(part):
                    numbers.append(np.fromiter(map(words.__getitem__, [START, *text.split()]), np.uint32))
                    if measure:
                        about.append(measure(text, numbers[-1][1:].astype(np.int64)))
            if not numbers:
                continue
            rows = own.drop_columns("text")
            for name, column in zip(names, zip(*about)):
                rows = rows.append_column(name, pa.array(column, pa.int64()))
            hashed = pd.util.hash_array(np.array([*words, None], dtype=object)[:-1], categorize=False) >> np.uint64(8)
            coded = _squeezed(hashed, "<u8"), _squeezed(np.concatenate(numbers))
            block = xxhash.xxh64_intdigest(coded[0] + coded[1], made) >> 1
            yield from _table([(block, side, _as_bytes(rows) if measure else b"", _squeezed(np.array(list(map(len, numbers)))), *coded)], CODED).to_batches()
            made += 1


class Block:
    """A block's texts with its distinct pairs of neighbouring words. Pairs and words have keys of 56 bits."""

    def __init__(self, coded: dict) -> None:
        self.id, self.side = coded["block"], coded["side"]
        self.words, tokens = _loosened(coded["words"], "<u8"), _loosened(coded["tokens"]).astype(np.int64)
        self.numbers = (tokens[:-1] * len(self.words) + tokens[1:])[tokens[1:] != 0]
        self.distinct, self.times = np.unique(self.numbers, return_counts=True)
        self.first, self.second = np.divmod(self.distinct, len(self.words))
        self.pairs = (self.words[self.first] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.second] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(8)

    def ask(self, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """The keys by bucket, with what the block adds to their counts (a row for each kind of count)."""
        order = np.argsort(keys)
        keys, counts = keys[order], counts[:, order]
        bucket = ((keys >> np.uint64(24)) * np.uint64(BUCKETS) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
        return _table([(int(bucket[a]), self.id, self.side, _squeezed(np.diff(keys[a:b], prepend=np.uint64(0)), "<u8"), _squeezed(counts[:, a:b].ravel()))
                       for a, b in zip(starts, [*starts[1:], len(keys)])], ASKED)


def _answered(asked: pa.Table, step: int) -> pa.Table:
    """Adds up the counts of equal keys in a bucket, by side, and tells each block those of the other side.

    ``own`` has a pair's count on the block's own side, but for only one block that asked for
    the pair, so that the blocks together know each pair once. ``tally`` has for each
    side how many keys have a last count of 1, 2, 3, 4 and any, and the sum of these counts.
    """
    rows = asked.to_pylist()
    keys = [np.cumsum(_loosened(r["keys"], "<u8"), dtype=np.uint64) for r in rows]
    ends = np.cumsum([0, *map(len, keys)]).tolist()
    counts = np.hstack([_loosened(r["counts"]).reshape(-1, len(k)) for r, k in zip(rows, keys)])
    side = np.repeat([r["side"] for r in rows], np.diff(ends))
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.array([np.bincount(2 * at + side, weights=c, minlength=2 * len(distinct)) for c in counts]).astype(np.int64)
    other, own = sums[:, 2 * at + 1 - side], np.zeros(len(at), np.int64)
    cells, known_by = np.unique(2 * at + side, return_index=True)
    own[known_by] = sums[-1, cells]
    tally = [int(n) for last in (sums[-1, ::2], sums[-1, 1::2]) for n in (*((last == k).sum() for k in (1, 2, 3, 4)), (last > 0).sum(), last.sum())]
    return _table([(r["bucket"], r["block"], step, _squeezed(other[:, a:b].ravel()), _squeezed(own[a:b]) if step == 1 else None, None if a else tally)
                   for r, a, b in zip(rows, ends, ends[1:])], ANSWERED)


def _in_order(answers: list[dict], step: int, column: str, keys: np.ndarray) -> np.ndarray:
    """What a block was told of its keys, in the order of ``keys`` and with a row for each kind of count."""
    rows = sorted((r for r in answers if r["step"] == step), key=lambda r: r["bucket"])
    found = np.hstack([_loosened(r[column]).reshape(1 if step == 1 else 5, -1) for r in rows])
    out = np.empty(found.shape, np.int64)
    out[:, np.argsort(keys)] = found
    return out


def _tallies(answers: DataFrame) -> np.ndarray:
    """The tallies of all buckets added up, a row for each side."""
    return np.array(answers.agg(*(F.coalesce(F.sum(F.col("tally")[i]), F.lit(0)) for i in range(12))).first(), np.int64).reshape(2, 6)


def _ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row)
            yield from block.ask(block.pairs, block.times[None, :]).to_batches()


def _together(coded: pa.Table, answers: pa.Table) -> tuple[dict, Block, list[dict]]:
    """A block and the answers it got."""
    if len(coded) == 1:
        row = coded.to_pylist()[0]
        block = Block(row)
        if bool(len(block.pairs)) == bool(len(answers)):
            return row, block, answers.to_pylist()
    raise RuntimeError("the documents came in another order when read again; store them as a table first")


def _ask_words(coded: pa.Table, answers: pa.Table) -> pa.Table:
    """What a block knows of its words: as a first word, before how many different words that follow it once, twice and
    more, and how often in all; as a second word, after how many different words."""
    _, block, answers = _together(coded, answers)
    if not answers:
        return _table([], ASKED)
    times = _in_order(answers, 1, "own", block.pairs)[0]
    counts = [np.bincount(block.first, weights=n, minlength=len(block.words)) for n in (times == 1, times == 2, times > 2, times)]
    return block.ask(block.words, np.array([*counts, np.bincount(block.second, weights=times > 0, minlength=len(block.words))]).astype(np.int64))


def surprises(docs: DataFrame, measure: Measure, names: list[str]) -> DataFrame:
    """The columns of ``docs`` but the text, what ``measure`` says about each text by ``names``, and
    ``surprise``, its mean -log p a word (null without words).

    ``docs`` has text and ``key``, a hash of it. It is read three times and must come in the
    same order again, as a stored table does; otherwise the job fails.
    """
    def coded(measure: Measure | None = None) -> DataFrame:
        return docs.mapInArrow(lambda batches: _coded(batches, measure, names), CODED)

    asked = coded().mapInArrow(_ask_pairs, ASKED)
    pairs = stage_table(asked.groupBy("bucket").applyInArrow(lambda t: _answered(t, 1), ANSWERED), "pair-counts")
    asked = coded().groupBy("block").cogroup(pairs.groupBy("block")).applyInArrow(_ask_words, ASKED)
    words = stage_table(asked.groupBy("bucket").applyInArrow(lambda t: _answered(t, 2), ANSWERED), "word-counts")
    of_pairs, of_words = _tallies(pairs), _tallies(words)

    def scored(coded: pa.Table, answers: pa.Table) -> pa.Table:
        row, block, answers = _together(coded, answers)
        lengths, log_p = _loosened(row["lengths"]).astype(np.int64) - 1, np.zeros(0)
        if answers:
            times, of_each = _in_order(answers, 1, "other", block.pairs)[0], _in_order(answers, 2, "other", block.words)
            p = smoothed(block.first, block.second, times, of_each, of_pairs[1 - block.side], of_words[1 - block.side])
            log_p = np.log(p)[np.searchsorted(block.distinct, block.numbers)]
        mean = -sums_by_text(log_p, lengths) / np.maximum(lengths, 1)
        return pa.ipc.open_stream(row["rows"]).read_all().append_column("surprise", pa.array(mean, mask=lengths == 0))

    schema = StructType([f for f in docs.schema if f.name != "text"])
    for name in names:
        schema = schema.add(name, LongType())
    answers = pairs.unionByName(words).drop("own", "tally")
    return coded(measure).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, schema.add("surprise", DoubleType()))


def smoothed(first: np.ndarray, second: np.ndarray, times: np.ndarray, words: np.ndarray, of_pairs: np.ndarray, of_words: np.ndarray) -> np.ndarray:
    """Probabilities of second words after first ones, which are columns of ``words``; a pair occurs ``times``.

    ``words`` says before how many different words each stands once, twice and more, how often before any, and after how
    many different ones. All unknown words share one probability.
    """
    *kinds, known, places = of_words.tolist()
    *followed, total, after = words
    off = discounts(kinds)
    left = off @ [kinds[0], kinds[1], known - kinds[0] - kinds[1]]
    p = (after - np.where(after > 0, off[np.clip(after, 1, 3) - 1], 0) + left / (known + 1)) / places if places else np.ones(len(after))
    off = discounts(of_pairs[:4].tolist())
    rest = np.where(total > 0, off @ followed / np.maximum(total, 1), 1.0)
    own = np.where(times > 0, times - off[np.clip(times, 1, 3) - 1], 0) / np.maximum(total, 1)[first]
    return own + rest[first] * p[second]
