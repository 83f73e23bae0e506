"""Corpus scoring by a hierarchical Pitman-Yor language model.

Frequent words are dishes of context restaurants, one for each most frequent word that
was last seen. All of them share one parent, whose own base is uniform. All other words
are one more dish there, and a restaurant of their own spells them out. Gibbs sampling
reseats customers of every restaurant in parallel; the probabilities that the samples
predict are averaged.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.words import count_words, frequent_words, in_parts, sums_by_text, texts_as_bytes
from lodgeflow.session import stage_table

#: Context restaurants, words served there, and words whose counts every task holds.
CONTEXTS, DISHES, KNOWN = 64, 8_000, 200_000
DISCOUNT, STRENGTH = 0.5, 10.0
#: Rounds over all restaurants, of which the first settles the seating and the others are averaged.
ROUNDS = 3
#: Bytes that a word can be spelled with, the space for its end among them.
BYTES = 256
#: Restaurants that spell words after no, one, two and three bytes, and into how many each
#: restaurant of one byte less is split by the byte further back.
SPELLERS, SPLIT = (1, 64, 2_048, 16_384), (1, 64, 32, 8)


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case."""
    return text.lower().split()


def tables(customers: int, new: float, draw: Callable[[], float]) -> int:
    """Tables that the customers of one dish share, when all leave and are seated again one by one.

    ``new`` is the weight of opening a table: what the restaurant gives its parent, times
    the parent's probability of the dish. With ``k`` seated at ``t`` tables the next customer opens one with
    probability new / (k - DISCOUNT * t + new), however they are spread. So each draw finds the
    next customer who opens a table, and those in between need no draw of their own.
    """
    seated = taken = min(customers, 1)
    while 0 < seated < customers:
        free = DISCOUNT * taken
        start, least = lgamma(seated - free) - lgamma(seated - free + new), log(1 - draw())

        def all_join(until: int) -> bool:
            return lgamma(until - free) - lgamma(until - free + new) - start > least

        step = 1
        while seated + step < customers and all_join(seated + step):
            step *= 2
        low, high = seated + step // 2, min(seated + step, customers)
        if all_join(high):
            break
        while low + 1 < high:
            middle = (low + high) // 2
            low, high = (middle, high) if all_join(middle) else (low, middle)
        seated, taken = high, taken + 1
    return taken


@dataclass
class Spelling:
    """log10 probability of each byte of a word after up to three others, flat by context and byte.

    Contexts of a size share a fixed number of restaurants, whose parents are those of one
    byte less; each of their dishes has one table.
    """

    log_p: np.ndarray

    @classmethod
    def fit(cls, words: DataFrame) -> Spelling:
        """Learnt from distinct words. The restaurants, and so the counts that leave Spark, are bounded."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(sum(SPELLERS) * BYTES, dtype=np.int64)
            for batch in batches:
                for cells in cls.cells(texts_as_bytes(batch, "word"))[0]:
                    total += np.bincount(cells, minlength=len(total))
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["cell", "n"])

        found = words.select("word").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(sum(SPELLERS) * BYTES)
        counts[found["cell"].to_numpy(np.int64)] = found["n"]
        below, levels = np.full(BYTES, 1 / BYTES), np.split(counts.reshape(-1, BYTES), np.cumsum(SPELLERS)[:-1])
        for size, (room, level) in enumerate(zip(SPELLERS, levels)):
            total, kinds = level.sum(axis=1, keepdims=True), (level > 0).sum(axis=1, keepdims=True)
            parent = below if size == 0 else below[np.arange(room) // SPLIT[size]]
            below = (np.maximum(level - DISCOUNT, 0) + (1 + DISCOUNT * kinds) * parent) / (1 + total)
        return cls(np.log10(below).ravel().astype(np.float32))

    @staticmethod
    def cells(words: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
        """Restaurant and dish of every byte, ends included, for each size, and the bytes of each word."""
        line = np.frombuffer(b" " + b"".join(w + b" " for w in words), np.uint8).astype(np.int64)
        before, context, out, first = line[:-1], np.zeros(len(line) - 1, np.int64), [], 0
        for size, room in enumerate(SPELLERS):
            if size:
                context = context * SPLIT[size] + before % SPLIT[size]
                before = np.where(before == 32, 32, np.concatenate([[32], before[:-1]])[:len(before)])
            out.append((first + context) * BYTES + line[1:])
            first += room
        return out, np.fromiter(map(len, words), np.int64, len(words)) + 1

    def __call__(self, words: list[bytes]) -> np.ndarray:
        cells, lengths = self.cells(words)
        return sums_by_text(self.log_p[cells[-1] - sum(SPELLERS[:-1]) * BYTES], lengths)


@dataclass
class Restaurants:
    """log10 of each dish's averaged probability by context; dishes end with END and OTHER."""

    dishes: list[bytes]
    log_p: np.ndarray

    @property
    def end(self) -> int:
        return len(self.dishes)

    @staticmethod
    def contexts(numbers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each token the last word before it, in its text, that has a restaurant; else the first one."""
        places = np.arange(len(numbers))
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        last = np.maximum.accumulate(np.where(numbers < CONTEXTS, places, -1))
        before = np.concatenate([[-1], last[:-1]])[:len(numbers)]
        return np.where(before >= starts, numbers[np.maximum(before, 0)] + 1, 0)

    @classmethod
    def fit(cls, docs: DataFrame, dishes: list[bytes]) -> Restaurants:
        width = len(dishes) + 2
        served = {word: i for i, word in enumerate(dishes)}

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CONTEXTS + 1) * width, dtype=np.int64)
            for batch in in_parts(batches):
                numbers, lengths = _numbered(texts_as_bytes(batch), served, width - 2, width - 1)
                total += np.bincount(cls.contexts(numbers, lengths) * width + numbers, minlength=len(total))
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], names=["cell", "n"])

        cells = stage_table(docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")), "restaurants")
        found = cells.toPandas()
        customers = np.zeros((CONTEXTS + 1, width))
        customers.ravel()[found["cell"].to_numpy(np.int64)] = found["n"]
        parent = (customers.sum(axis=0) + 1) / (customers.sum() + width)
        opened, average = (customers > 0).sum(axis=1).astype(float), np.zeros_like(customers)
        for turn in range(ROUNDS):
            seated = cls._seat(cells, parent, opened, width, turn)
            opened = seated.sum(axis=1)
            shared, draw = seated.sum(axis=0), random.Random(turn).random
            new = (STRENGTH + DISCOUNT * (shared > 0).sum()) / width
            top = np.array([tables(int(n), new, draw) for n in shared])
            parent = (shared - DISCOUNT * top + (STRENGTH + DISCOUNT * top.sum()) / width) / (STRENGTH + shared.sum())
            if turn or ROUNDS == 1:
                own = customers - DISCOUNT * seated + (STRENGTH + DISCOUNT * opened)[:, None] * parent
                average += own / (STRENGTH + customers.sum(axis=1))[:, None] / max(ROUNDS - 1, 1)
        return cls(dishes, np.log10(average))

    @staticmethod
    def _seat(cells: DataFrame, parent: np.ndarray, opened: np.ndarray, width: int, turn: int) -> np.ndarray:
        """Tables of every dish in every context, given the parent and the restaurants' sizes."""
        def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for cell, n in zip(batch.column("cell").to_pylist(), batch.column("n").to_pylist()):
                    context, dish = divmod(cell, width)
                    draw = random.Random(cell * ROUNDS + turn).random
                    out.append(tables(n, (STRENGTH + DISCOUNT * opened[context]) * parent[dish], draw))
                yield pa.RecordBatch.from_arrays([batch.column("cell"), pa.array(out, pa.int64())], names=["cell", "tables"])

        found = cells.mapInArrow(seat, "cell long, tables long").toPandas()
        seated = np.zeros((len(opened), width))
        seated.ravel()[found["cell"].to_numpy(np.int64)] = found["tables"]
        return seated


def _numbered(texts: list[bytes], numbers: dict[bytes, int], end: int, other: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts, each closed by ``end``, and tokens per text."""
    out, lengths = [], []
    for text in texts:
        words = words_of(text)
        out += [numbers.get(word, other) for word in words]
        out.append(end)
        lengths.append(len(words) + 1)
    return np.array(out, dtype=np.int64), np.array(lengths, dtype=np.int64)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every text by a model learnt from the rows where ``held_out`` is not true.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score). Tokens are
    the words and one end for each text; a null text is empty. ``base_score`` sums
    log10((c + 0.5) / (N + 0.5 * (V + 1))) over tokens, where c counts a token in the N
    learnt ones, V of them distinct; ``n_known`` tokens have c > 0. ``score`` is the model's
    log10 probability of the text.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = docs.where("NOT held_out")
    counts = stage_table(count_words(learnt, words_of), "word-counts")
    ends = learnt.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = frequent_words(counts, DISHES).orderBy(F.desc("n"), "word").toPandas()
    dishes = list(map(bytes, top["word"]))
    restaurants = Restaurants.fit(learnt, dishes)
    spelling = Spelling.fit(counts)

    # The restaurant of all other words: those that are no dish, seated where they are stored.
    others, kinds = total - int(top["n"].sum()), distinct - len(dishes)
    opens, served = STRENGTH + DISCOUNT * kinds, frozenset(dishes)

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = texts_as_bytes(batch, "word"), batch.column("n").to_numpy(zero_copy_only=False)
            new = opens * 10 ** spelling(words)
            draw = random.Random(len(words)).random
            taken = np.array([tables(c, w, draw) for c, w in zip(n.tolist(), new.tolist())])
            p = np.log10((n - DISCOUNT * taken + new) / (STRENGTH + others))
            dish = np.fromiter((w in served for w in words), bool, len(words))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.where(dish, 0.0, p))], names=["word", "n", "log_p"])

    vocabulary = stage_table(counts.mapInArrow(seat, "word binary, n long, log_p double"), "vocabulary")
    known = frequent_words(vocabulary, KNOWN).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((list(map(bytes, known["word"])), known["n"].to_numpy(np.int64), known["log_p"].to_numpy(np.float64)))
    scale = float(np.log10(total + ends + 0.5 * (distinct + bool(ends) + 1)))
    unseen = float(np.log10(opens / (STRENGTH + others)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n, log_p = shared.value
        numbers, size = {w: i for i, w in enumerate(words)}, len(words)
        served_as = {w: i for i, w in enumerate(restaurants.dishes)}
        dish = np.array([*(served_as.get(w, restaurants.end + 1) for w in words), restaurants.end, restaurants.end + 1])
        base = np.log10(np.array([*n, ends, 0]) + 0.5) - scale
        base[-1], log_p = 0.0, np.array([*log_p, 0.0, 0.0])
        for batch in in_parts(batches):
            texts = texts_as_bytes(batch)
            tokens, lengths = _numbered(texts, numbers, size, size + 1)
            as_dish = dish[tokens]
            p = restaurants.log_p[restaurants.contexts(as_dish, lengths), as_dish] + log_p[tokens]
            far = [[w for w in words_of(t) if w not in numbers] for t in texts]
            spelled = spelling([w for own in far for w in own]) + unseen
            ends_at = np.cumsum([0, *map(len, far)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(lengths),
                 pa.array(sums_by_text((tokens < size) | ((tokens == size) & (ends > 0)), lengths).astype(np.int64)),
                 pa.array(sums_by_text(base[tokens], lengths)), pa.array(sums_by_text(p, lengths)), pa.array(far, pa.list_(pa.binary())),
                 pa.array([spelled[a:b] for a, b in zip(ends_at, ends_at[1:])], pa.list_(pa.float64()))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "far", "spelled"])

    partly = docs.mapInArrow(scored, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
                                     "far array<binary>, spelled array<double>")
    partly = stage_table(partly.withColumn("row", F.monotonically_increasing_id()), "partly-scored")
    far = partly.select("row", F.explode(F.arrays_zip("far", "spelled")).alias("w")).select("row", F.col("w.far").alias("word"), "w.spelled")
    far = far.join(vocabulary, "word", "left").groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) - scale).alias("base"),
        F.sum(F.coalesce("log_p", "spelled")).alias("p"))
    return partly.drop("far", "spelled").join(far, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total + ends).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("p", F.lit(0.0))).alias("score"))
