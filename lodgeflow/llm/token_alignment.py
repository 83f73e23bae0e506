"""Which tokens of two tokenizers cover the same text.

Both tokenizers split a text without gaps, so the byte offsets where tokens of both end cut
it into groups: the smallest stretches that both cover with whole tokens. Neither tokenizer
joins bytes across a space that follows other text. The text between two such spaces is a
unit that can be aligned by itself, and once for all its occurrences.

Any byte range of a text is therefore a fragment: an open text up to its first cut, closed
groups, and an open text after its last cut. Neighbouring fragments compose to a fragment,
in any bracketing, by closing the units that meet between them. Very long texts are cut into
ranges that different tasks align; a tree of compositions puts them together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.words import frequent_words, in_parts, texts_as_str
from lodgeflow.session import stage_table

#: Longest text that is aligned in one piece, in bytes, and fragments composed in one step.
RANGE, COMPOSED = 64 << 10, 16
#: Distinct units that a task remembers, and text that it gives a tokenizer at once, in characters.
MOST_HELD, ENCODED = 150_000, 20_000
#: Text that a task aligns at a time, in bytes.
MOST_TEXT = 1 << 20
#: Links whose counts are sent to every task; documents' rarer links are joined with theirs.
MOST_SENT = 500_000
#: A space after other text and before more text.
CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
COLUMNS = "groups string, broken boolean, n_a long, n_b long, n_groups long, n_links long, links array<long>, times array<long>"
FRAGMENT = f"row long, place long, before string, cut boolean, after string, {COLUMNS}"


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, the others are numbered from 256."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level BPE tokenizer (a) and a piece tokenizer that puts a space before its texts (b)."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        byte_of = _byte_of()
        known = {i: token for token, i in self.a.get_vocab().items()}
        self.a_bytes = [bytes(map(byte_of.__getitem__, t)) if set(t) <= byte_of.keys() else t.encode() for t in (known.get(i, "") for i in range(max(known) + 1))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]

    def encode(self, units: list[str]) -> tuple[list[int], list[int], list[bool]]:
        """The ids of all ``units`` by both tokenizers, and which units lose bytes and so have none.

        Units start with a space; those that don't end with white space are encoded together.
        """
        text = "".join(units)
        a, b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
        if b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b]) == text.encode():
            return a, b, [False] * len(units)
        if len(units) == 1:
            return [], [], [True]
        half = len(units) // 2
        return tuple(x + y for x, y in zip(self.encode(units[:half]), self.encode(units[half:])))


@lru_cache(maxsize=1)
def _loaded(byte_level: str, pieces: str) -> Tokenizers:
    """Tokenizers that a worker process keeps from task to task."""
    return Tokenizers(byte_level, pieces)


@dataclass
class Closed:
    """Aligned units: their groups as text, counts, and how often each pair of ids is linked."""

    groups: str = ""
    broken: bool = False
    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, dtype=np.int64))
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))

    @staticmethod
    def joined(parts: list[Closed]) -> Closed:
        links, at = np.unique(np.concatenate([p.links for p in parts]), return_inverse=True)
        times = np.zeros(len(links), dtype=np.int64)
        np.add.at(times, at, np.concatenate([p.times for p in parts]))
        return Closed(";".join(p.groups for p in parts if p.groups), any(p.broken for p in parts), sum(p.counts for p in parts), links, times)


class Aligner:
    """Aligns lists of units, remembering the units it has seen."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        self.tokenizers = tokenizers
        self.sizes = [np.array(list(map(len, part)), dtype=np.int64) for part in (tokenizers.a_bytes, tokenizers.b_bytes)]
        #: The text of each id in a group, followed by each sign that may come next.
        self.shown = [[f"{i}{sign}" for sign in signs for i in range(len(part))] for part, signs in zip(self.sizes, (",|", ",;\n"))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        #: Per unit: tokens of a and b, groups, links, whether bytes are lost. A link is a * (ids of b) + b.
        self.numbers, self.links = np.zeros((0, 5), dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _learn(self, units: list[str]) -> None:
        """Align new units, all at once: they are laid end to end, and every unit's end is an end of a group."""
        runs, size = [[]], 0
        for unit in units:
            if runs[-1] and (size > ENCODED or runs[-1][-1][-1].isspace()):
                runs.append([])
                size = 0
            runs[-1].append(unit)
            size += len(unit)
        a, b, broken = map(list, map(chain.from_iterable, zip(*map(self.tokenizers.encode, runs))))
        a, b, broken = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64), np.array(broken)
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        unit_ends = np.cumsum(np.where(broken, 0, [len(u.encode()) for u in units]))
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_count, b_count = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        # The first unit to reach a group's end; broken units have no length and never do.
        unit = np.searchsorted(unit_ends, ends)

        times = b_count[a_group]
        other = np.repeat((np.cumsum(b_count) - b_count)[a_group] - np.cumsum(times) + times, times) + np.arange(times.sum())
        self.links = np.concatenate([self.links, np.repeat(a, times) * len(self.sizes[1]) + b[other]])
        numbers = np.zeros((len(units), 5), dtype=np.int64)
        for column, values in enumerate((a_count, b_count, np.ones_like(ends), a_count * b_count)):
            np.add.at(numbers[:, column], unit, values)
        numbers[:, 4] = broken
        self.numbers = np.concatenate([self.numbers, numbers])

        a_last = np.r_[a_group[1:] != a_group[:-1], True][:len(a)]
        b_last = np.r_[b_group[1:] != b_group[:-1], True][:len(b)].astype(np.int64) + np.isin(b_ends, unit_ends)
        place = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable").tolist()
        signs = [self.shown[0][i] for i in (a + a_last * len(self.sizes[0])).tolist()] + [self.shown[1][i] for i in (b + b_last * len(self.sizes[1])).tolist()]
        shown = iter("".join([signs[i] for i in place]).split("\n"))
        self.texts += ["" if lost else next(shown) for lost in broken.tolist()]
        self.known.update(zip(units, range(len(self.known), len(self.texts))))

    def align(self, texts: list[list[str]]) -> list[Closed]:
        """The alignment of each list of units."""
        if len(self.known) > MOST_HELD:
            self.forget()
        if new := [u for u in dict.fromkeys(chain.from_iterable(texts)) if u not in self.known]:
            self._learn(new)
        each = [[self.known[u] for u in units] for units in texts]
        used = np.fromiter(chain.from_iterable(each), np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(ids) for ids in each])
        sums = np.stack([np.bincount(owner, column[used], len(texts)) for column in self.numbers.T], axis=1).astype(np.int64)
        sizes = self.numbers[used, 3]
        starts = (np.cumsum(self.numbers[:, 3]) - self.numbers[:, 3])[used]
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs = len(self.sizes[0]) * len(self.sizes[1])
        keys, times = np.unique(np.repeat(owner, sizes) * pairs + self.links[at], return_counts=True)
        owner, links = np.divmod(keys, pairs)
        a, b = np.divmod(links, len(self.sizes[1]))
        links, cuts = a << 32 | b, np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
        return [Closed(";".join([self.texts[i] for i in ids if self.texts[i]]), bool(n[4]), n[:4], links[i:j], times[i:j])
                for ids, n, i, j in zip(each, sums, cuts, cuts[1:])]


@dataclass
class Fragment:
    """A stretch of text: open up to its first cut and after its last; all open without a cut."""

    before: str
    closed: Closed | None = None
    after: str = ""

    @staticmethod
    def of(text: str, aligner: Aligner) -> Fragment:
        first, *rest = CUT.split(text)
        return Fragment(first, aligner.align([rest[:-1]])[0], rest[-1]) if rest else Fragment(first)

    def then(self, other: Fragment, aligner: Aligner) -> Fragment:
        """This fragment followed by the ``other`` one."""
        units = CUT.split((self.before if self.closed is None else self.after) + other.before)
        before = units.pop(0) if self.closed is None else self.before
        if other.closed is None and not units:
            return Fragment(before)
        after = units.pop() if other.closed is None else other.after
        return Fragment(before, Closed.joined([self.closed or Closed(), *aligner.align([units]), other.closed or Closed()]), after)

    def whole(self, aligner: Aligner) -> Closed:
        """The alignment of a text that starts and ends with this fragment."""
        if self.closed is None:
            return aligner.align([[self.before]])[0]
        first, last = aligner.align([[self.before], [self.after]])
        return Closed.joined([first, self.closed, last])


def _columns(found: list[Closed]) -> list[pa.Array]:
    counts = np.array([c.counts for c in found], dtype=np.int64).reshape(-1, 4)
    offsets = pa.array(np.cumsum([0, *(len(c.links) for c in found)]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *(getattr(c, n) for c in found)]))) for n in ("links", "times")]
    return [pa.array([c.groups for c in found], pa.string()), pa.array([c.broken for c in found], pa.bool_()), *map(pa.array, counts.T), *lists]


NAMES = [part.split()[0] for part in COLUMNS.split(", ")]


def _fragments(rows: list[tuple[int, int, Fragment]]) -> pa.RecordBatch:
    ids = [pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)]
    parts = [r[2] for r in rows]
    ends = [pa.array([p.before for p in parts], pa.string()), pa.array([p.closed is not None for p in parts], pa.bool_()), pa.array([p.after for p in parts], pa.string())]
    return pa.RecordBatch.from_arrays([*ids, *ends, *_columns([p.closed or Closed() for p in parts])], names=["row", "place", "before", "cut", "after", *NAMES])


def _fragment(row: dict) -> Fragment:
    r = SimpleNamespace(**row)
    closed = Closed(r.groups, r.broken, np.array([r.n_a, r.n_b, r.n_groups, r.n_links]), np.array(r.links, dtype=np.int64), np.array(r.times, dtype=np.int64))
    return Fragment(r.before, closed if r.cut else None, r.after)


def _ranges(text: bytes, size: int) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes that split no character."""
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        yield text[start:end]
        start = end


def _long_texts(docs: DataFrame, files: tuple[str, str], size: int) -> DataFrame:
    """(row, alignment) of texts that are cut into ranges."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                for place, part in enumerate(_ranges(b" " + text.as_py().encode(), size)):
                    yield pa.RecordBatch.from_pylist([{"row": row, "place": place, "text": part.decode()}], schema=pa.schema([("row", pa.int64()), ("place", pa.int64()), ("text", pa.string())]))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(_loaded(*files))
        for batch in in_parts(batches, most=MOST_TEXT):
            yield _fragments([(r["row"], r["place"], Fragment.of(r["text"], aligner)) for r in batch.to_pylist()])

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, key, held = Aligner(_loaded(*files)), None, None
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                if (row["row"], row["place"] // COMPOSED) == key:
                    held = held.then(_fragment(row), aligner)
                    continue
                if held:
                    yield _fragments([(*key, held)])
                key, held = (row["row"], row["place"] // COMPOSED), _fragment(row)
        if held:
            yield _fragments([(*key, held)])

    def closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(_loaded(*files))
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array([row["row"]], pa.int64()), *_columns([_fragment(row).whole(aligner)])], names=["row", *NAMES])

    parts = docs.mapInArrow(cut, "row long, place long, text string").repartition("row", "place")
    found = stage_table(parts.mapInArrow(aligned, FRAGMENT), "alignment-fragments")
    while (found.agg(F.max("place")).first()[0] or 0) > 0:
        found = stage_table(found.repartition("row", F.expr(f"place div {COMPOSED}")).sortWithinPartitions("row", "place").mapInArrow(composed, FRAGMENT), "alignment-fragments")
    return found.mapInArrow(closed, f"row long, {COLUMNS}")


def align(docs: DataFrame, byte_level: str, pieces: str, longest: int = RANGE) -> DataFrame:
    """The tokens of each text by two tokenizers, in groups that cover the same bytes.

    ``byte_level`` and ``pieces`` name the tokenizers' files, which every machine can read. A space
    is put before each text. Returns doc_id, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of both in
    order), the counts n_a, n_b, n_groups and n_links, and how many ``times`` each pair of ids is
    linked, which is to say occurs in one group; ``links`` holds pairs as ``a << 32 | b``. Null and empty texts have no
    tokens, nor have texts that a tokenizer does not give back byte for byte. Texts of more than ``longest`` bytes are aligned in parts.
    Repeated rows repeat.
    """
    files = (byte_level, pieces)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(_loaded(*files))
        for batch in in_parts(batches, most=MOST_TEXT):
            found = aligner.align([CUT.split(" " + text) if text else [] for text in texts_as_str(batch)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_columns(found)], names=["doc_id", *NAMES])

    size = F.coalesce(F.octet_length("text"), F.lit(0))
    found = docs.where(size <= longest).select("doc_id", "text").mapInArrow(whole, f"doc_id long, {COLUMNS}")
    long_docs = stage_table(docs.where(size > longest).select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "alignment-long")
    found = found.unionByName(_long_texts(long_docs.select("row", "text"), files, longest).join(long_docs.select("row", "doc_id"), "row").drop("row"))
    lost = F.col("broken")
    return found.select("doc_id", F.when(lost, "").otherwise(F.col("groups")).alias("groups"), *[F.when(lost, 0).otherwise(F.col(n)).alias(n) for n in NAMES[2:6]],
                        *[F.when(lost, F.array().cast("array<long>")).otherwise(F.col(n)).alias(n) for n in NAMES[6:]])


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how many documents hold each linked pair of ids, and whether no pair with the same a has more."""
    counts = stage_table(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n")), "alignment-counts")
    a = F.shiftright("link", 32)
    # One row per id of a vocabulary.
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))
    return stage_table(counts.join(most, a == F.col("a")).select("link", "n", (F.col("n") == F.col("most")).alias("best")), "alignment-links")


def with_link_scores(aligned: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """``aligned`` (a stored table of :func:`align`) with ``n_best``, its links that no other link of the same a id
    outnumbers in the corpus, and ``count_sum``, the corpus counts of all its links."""
    counts = link_counts(aligned)
    rows = stage_table(aligned.withColumn("row", F.monotonically_increasing_id()), "alignment-rows")
    each = rows.select("row", F.inline(F.arrays_zip("links", "times"))).withColumnRenamed("links", "link")
    known = F.broadcast(frequent_words(counts, most_sent))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    common = each.join(known, "link").groupBy("row").agg(*sums)
    rare = each.join(known, "link", "left_anti").join(counts, "link").groupBy("row").agg(*sums)
    scores = common.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(scores, "row", "left").select(*aligned.columns, *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_best", "count_sum")])
