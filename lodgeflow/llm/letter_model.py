"""Letter n-gram language models with interpolated modified Kneser-Ney smoothing.

Words are spelled in 32 symbols, so a model of four letters has at most 32^4 entries a
language whatever the size of the corpus, and can be sent to every task. Counting runs
on Spark over all given texts; the smoothed probabilities come from joins between the
count tables, which Spark shards by language and n-gram.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.words import numbering, sums_by_text, texts_as_bytes
from lodgeflow.session import stage_table

ORDER = 4
BITS = 5
EDGE, OTHER_LETTER, INNER_CAPITAL, DIGIT, MARK, SIGN = 0, 27, 28, 29, 30, 31
#: Marks of ordinary prose.
PROSE_MARKS = ".,;:'\"?-()"
#: The model of all languages together, for texts in a language without its own.
ANY = "*"


def _symbol(code: int) -> int:
    char = chr(code)
    base = unicodedata.normalize("NFD", char)[0].lower()
    if "a" <= base <= "z":
        return ord(base) - 96
    if char.isalpha():
        return OTHER_LETTER
    if char.isdigit():
        return DIGIT
    return MARK if char in PROSE_MARKS else SIGN


SYMBOLS = np.array([_symbol(c) for c in range(0x250)], dtype=np.int64)
CAPITALS = np.array([chr(c).isupper() for c in range(0x250)])


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that spell each word up to its end, as numbers of ORDER * BITS bits,
    and how many each word has. An accented letter counts as its base letter."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = (b" " + b" ".join(words) + b" ").decode("utf-8", "replace")
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    known = np.minimum(codes, 0x24F)
    symbols = np.where(codes < 0x250, SYMBOLS[known], OTHER_LETTER)
    edge = codes == 32
    symbols[edge] = EDGE
    first = np.concatenate([[False], edge[:-1]])
    symbols[(codes < 0x250) & CAPITALS[known] & ~first] = INNER_CAPITAL
    grams = symbols[1:].copy()
    inside = np.ones(len(grams), dtype=bool)
    for back in range(1, ORDER):
        earlier = np.concatenate([np.zeros(back - 1, np.int64), symbols[:-back]])
        inside &= earlier != EDGE
        grams += np.where(inside, earlier, EDGE) << (BITS * back)
    ends = np.flatnonzero(edge[1:])
    return grams, np.diff(np.concatenate([[-1], ends]))


def count_letters(docs: DataFrame, most_held: int = 500_000) -> DataFrame:
    """Counts of all n-grams per language and over all: (lang, gram, n). ``docs`` has lang and text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in held.items():
                grams, lengths = spell(list(words))
                times = np.repeat(np.fromiter(words.values(), np.float64, len(words)), lengths)
                n = np.bincount(grams, weights=times)
                found = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()),
                                                  pa.array(n[found].astype(np.int64))], names=["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts_as_bytes(batch)):
                held[lang or ""].update(text.split())
                if sum(map(len, held.values())) >= most_held:
                    yield from counted()
        yield from counted()

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, gram int, n long")
    both = F.explode(F.array("lang", F.lit(ANY))).alias("lang")
    return counts.select(both, "gram", "n").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> DataFrame:
    """Per language what modified Kneser-Ney takes off a count of one, two and more."""
    times = [F.greatest(F.count(F.when(F.col("n") == k, 1)), F.lit(1)).alias(f"n{k}") for k in (1, 2, 3, 4)]
    share = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    off = [F.greatest(F.least(k - (k + 1) * share * F.col(f"n{k + 1}") / F.col(f"n{k}"), F.lit(k - 0.05)), F.lit(0.05)).alias(f"off{k}")
           for k in (1, 2, 3)]
    return counts.groupBy("lang").agg(*times).select("lang", *off)


def smooth(counts: DataFrame) -> DataFrame:
    """Interpolated probabilities of counted n-grams of every size.

    Returns (lang, size, gram, p, rest): ``p`` of the last symbol after the others, and
    ``rest``, the share that those others, as a context, leave to the next smaller size.
    Sizes below the largest count in how many contexts an n-gram stands, not how often.
    Each level is stored before the next one joins it.
    """
    tables = {ORDER: stage_table(counts, "letter-counts")}
    for size in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << BITS * size) - 1).alias("gram")
        tables[size] = tables[size + 1].groupBy("lang", suffix).agg(F.count(F.lit(1)).alias("n"))
    levels: list[DataFrame] = []
    for size in range(1, ORDER + 1):
        off = F.when(F.col("n") == 1, F.col("off1")).when(F.col("n") == 2, F.col("off2")).otherwise(F.col("off3"))
        rows = tables[size].join(F.broadcast(_discounts(tables[size])), "lang") \
            .select("lang", "gram", F.shiftright("gram", BITS).alias("context"), "n", off.alias("off"))
        totals = rows.groupBy("lang", "context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest"))
        rows, below = rows.join(totals, ["lang", "context"]), F.lit(1.0 / (1 << BITS))
        if levels:
            rows = rows.withColumn("suffix", F.col("gram").bitwiseAND((1 << BITS * (size - 1)) - 1)) \
                .join(levels[-1].select("lang", F.col("gram").alias("suffix"), F.col("p").alias("below")), ["lang", "suffix"])
            below = F.col("below")
        p = (F.col("n") - F.col("off")) / F.col("total") + F.col("rest") * below
        levels.append(stage_table(rows.select("lang", F.lit(size).alias("size"), "gram", p.alias("p"), "rest"), "letter-model"))
    return reduce(DataFrame.unionByName, levels)


def discounts(times: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off a count of one, two and more; ``times`` says how many counts are 1, 2, 3 and 4."""
    times = [max(n, 1) for n in times]
    share = times[0] / (times[0] + 2 * times[1])
    return np.array([max(min(k - (k + 1) * share * times[k] / times[k - 1], k - 0.05), 0.05) for k in (1, 2, 3)])


def _level(grams: np.ndarray, n: np.ndarray, below: np.ndarray | float) -> tuple[np.ndarray, ...]:
    """The sorted arrays of one size: n-grams and their p, contexts and what they leave."""
    off = discounts([int((n == k).sum()) for k in (1, 2, 3, 4)])[np.minimum(n, 3) - 1]
    contexts, first, at = np.unique(grams >> BITS, return_index=True, return_inverse=True)
    total = np.add.reduceat(n, first)
    rest = np.add.reduceat(off, first) / total
    return grams, (n - off) / total[at] + rest[at] * below, contexts, rest


class LetterModel:
    """Probabilities held per language and size in arrays sorted by n-gram number."""

    def __init__(self, tables: dict[str, dict[int, tuple[np.ndarray, ...]]]) -> None:
        self.tables = tables

    @classmethod
    def from_joins(cls, docs: DataFrame) -> LetterModel:
        """Smoothed by joins between the count tables."""
        tables: dict = {}
        for (lang, size), part in smooth(count_letters(docs)).toPandas().groupby(["lang", "size"]):
            part = part.sort_values("gram")
            grams = part["gram"].to_numpy(np.int64)
            contexts, first = np.unique(grams >> BITS, return_index=True)
            tables.setdefault(lang, {})[int(size)] = (grams, part["p"].to_numpy(np.float64), contexts,
                                                      part["rest"].to_numpy(np.float64)[first])
        return cls(tables)

    @classmethod
    def from_counts(cls, docs: DataFrame) -> LetterModel:
        """Smoothed in the arrays themselves. At most 32^4 counts a language leave Spark."""
        tables: dict = {}
        for lang, part in count_letters(docs).toPandas().sort_values("gram").groupby("lang"):
            levels = {ORDER: (part["gram"].to_numpy(np.int64), part["n"].to_numpy(np.int64))}
            for size in range(ORDER - 1, 0, -1):
                levels[size] = np.unique(levels[size + 1][0] & ((1 << BITS * size) - 1), return_counts=True)
            own: dict = {}
            for size in range(1, ORDER + 1):
                grams, n = levels[size]
                below = own[size - 1][1][np.searchsorted(own[size - 1][0], grams & ((1 << BITS * (size - 1)) - 1))] if own else 1.0 / (1 << BITS)
                own[size] = _level(grams, n, below)
            tables[lang] = own
        return cls(tables)

    def _p(self, lang: str, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), 1.0 / (1 << BITS))
        for size, (keys, values, contexts, rests) in sorted(self.tables.get(lang, {}).items()):
            gram = grams & ((1 << BITS * size) - 1)
            at = np.minimum(np.searchsorted(contexts, gram >> BITS), len(contexts) - 1)
            p = np.where(contexts[at] == gram >> BITS, rests[at], 1.0) * p
            at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            p = np.where(keys[at] == gram, values[at], p)
        return p

    def log_p(self, lang: str, grams: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probability of each n-gram's last symbol, half by the
        language's own model and half by the one of all languages, as texts quote others."""
        shared = self._p(ANY, grams)
        return np.log((self._p(lang, grams) + shared) / 2 if lang in self.tables else shared)


class WordScores:
    """Scores each distinct word of one language once: number a batch of texts, ``learn``
    the words that are new, then ask for the texts' surprise."""

    def __init__(self, model: LetterModel, lang: str) -> None:
        self.model, self.lang = model, lang
        self.numbers = numbering()
        self.log_p, self.letters = np.zeros(0), np.zeros(0)

    def number(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def learn(self) -> None:
        new = list(islice(self.numbers, len(self.log_p), None))
        grams, lengths = spell(new)
        self.log_p = np.concatenate([self.log_p, sums_by_text(self.model.log_p(self.lang, grams), lengths)])
        self.letters = np.concatenate([self.letters, lengths])

    def surprise(self, numbers: np.ndarray) -> float | None:
        """Mean -log p a letter, word ends included; None for a text without words."""
        if not len(numbers):
            return None
        return float(-self.log_p[numbers].sum() / self.letters[numbers].sum())


def numbered(model: LetterModel, scores: dict[str, WordScores], batch: pa.RecordBatch,
             most_held: int = 500_000) -> list[tuple[WordScores, np.ndarray, bytes]]:
    """Each text of a batch with its language's scores and its word numbers, ready for ``surprise``.

    ``scores`` carries what a task has learnt from batch to batch and starts afresh when large.
    """
    if sum(len(s.numbers) for s in scores.values()) > most_held:
        scores.clear()
    out = []
    for lang, text in zip(batch.column("lang").to_pylist(), texts_as_bytes(batch)):
        lang = lang if lang in model.tables else ANY
        own = scores.get(lang) or scores.setdefault(lang, WordScores(model, lang))
        out.append((own, own.number(text.split()), text))
    for own in scores.values():
        own.learn()
    return out
