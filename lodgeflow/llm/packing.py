"""Packing of tokenized documents into training sequences of one length.

Each document's token ids are cut at full windows; the remainders are packed together.
Combinations of a few lengths that fill a window exactly are drawn from the histogram of
remainders, non-negative least squares finds how often to repeat each, and what rounding
leaves over is packed greedily. The histogram has one bin per length, so the plan is
small at any scale; Spark then places every piece by its rank among those of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.words import in_parts, texts_as_bytes
from lodgeflow.session import stage_table

WINDOW, END_ID = 4096, 2
#: Combinations drawn for each number of pieces from two to DEEPEST.
DRAWS, DEEPEST = 20_000, 8
STEPS = 300
#: Distinct words whose ids a task remembers, and pieces of one length ranked together.
MOST_HELD, RANKED_TOGETHER = 600_000, 1_000
#: Words that no normalizer changes but for their case: Latin letters, then ASCII signs but no apostrophe.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

Plan = list[tuple[tuple[int, ...], int]]


def _combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Rows of lengths, largest first and padded with zeros, that occur and fill the window."""
    present = np.flatnonzero(counts)
    if not len(present):
        return np.zeros((0, DEEPEST), dtype=np.int64)
    draw = np.random.default_rng(0)
    rows = []
    for depth in range(2, DEEPEST + 1):
        parts = np.zeros((DRAWS, DEEPEST), dtype=np.int64)
        parts[:, 1:depth] = draw.choice(present, (DRAWS, depth - 1), p=counts[present] / counts.sum())
        parts[:, 0] = window - parts.sum(axis=1)
        fits = parts[:, 0] > 0
        rows.append(parts[fits][counts[parts[fits, 0]] > 0])
    return np.unique(-np.sort(-np.concatenate(rows), axis=1), axis=0)


def _repeats(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each combination: the non-negative least-squares fit to the histogram,
    by multiplicative steps that never leave the non-negative range."""
    used = (rows > 0).astype(float)
    target = (counts[rows] * used).sum(axis=1)
    x = np.full(len(rows), counts.sum() / max(len(rows), 1) / 2)
    for _ in range(STEPS):
        filled = np.bincount(rows.ravel(), weights=(x[:, None] * used).ravel(), minlength=len(counts))
        x *= target / np.maximum((filled[rows] * used).sum(axis=1), 1e-12)
    return x


def packing_plan(histogram: dict[int, int], window: int = WINDOW) -> Plan:
    """Length combinations and how often each is used; together they use up the histogram."""
    left = np.zeros(window + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan: Plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    rows = _combinations(left, window)
    repeats = np.floor(_repeats(rows, left) + 1e-9).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        lengths, times = np.unique(rows[i][rows[i] > 0], return_counts=True)
        n = int(min(repeats[i], (left[lengths] // times).min()))
        if n:
            left[lengths] -= times * n
            plan.append((tuple(int(v) for v in rows[i] if v), n))
    lengths = np.flatnonzero(left).tolist()
    while lengths:  # the longest piece, then always the longest that still fits
        parts, space, taken = [], window, {}
        at = len(lengths)
        while at := min(at, bisect_right(lengths, space)):
            length = lengths[at - 1]
            n = min(space // length, int(left[length]))
            parts += [length] * n
            taken[length] = n
            space -= n * length
            at -= 1
        n = min(int(left[length]) // k for length, k in taken.items())
        plan.append((tuple(parts), n))
        for length, k in taken.items():
            left[length] -= k * n
            if not left[length]:
                lengths.remove(length)
    return plan


def _slots(plan: Plan) -> dict[str, np.ndarray]:
    """Where the pieces of a length go, by rank: runs of ranks sorted by length and first rank."""
    rows, used, sequence = [], {}, 0
    for parts, n in plan:
        offset = 0
        for length in dict.fromkeys(parts):
            copies = parts.count(length)
            rows.append((length, used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + copies * n
            offset += copies * length
        sequence += n
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "copies", "sequence", "offset"), table.T))


class PartIds(dict):
    """Ids of runs of Latin letters in lower case and of ASCII signs, merged when first looked up."""

    def __init__(self, tokenizer) -> None:
        from tokenizers import pre_tokenizers

        super().__init__({"": b""})
        self.merges = tokenizer.model
        in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = str.maketrans({c: in_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})

    def __missing__(self, part: str) -> bytes:
        merged = self.merges.tokenize(part if part.isascii() else part.translate(self.letters))
        found = self[part] = array("I", [token.id for token in merged]).tobytes()
        return found


class WordIds(dict):
    """Ids of words between white space, as unsigned 32-bit numbers, encoded when first looked up.

    Plain words, which are most, go straight to the merges of the tokenizer; its normalizers
    and patterns cost several times as much and would only lower their case and split the
    signs off.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.parts = PartIds(self.tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if plain := PLAIN_WORD.fullmatch(text):
            found = self.parts[plain[1].lower()] + self.parts[plain[2]]
        else:
            found = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def forget(self) -> None:
        self.clear()
        self.parts = PartIds(self.tokenizer)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of every piece of every document.

    The tokenizer drops white space, so each word between ASCII white space is encoded on
    its own, and once per task. Strings of special tokens in a text are ordinary text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids = WordIds(definition)
        for batch in in_parts(batches):
            rows = []
            if len(ids) > MOST_HELD:
                ids.forget()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_as_bytes(batch)):
                tokens = b"".join(map(ids.__getitem__, text.split())) + end
                for start in range(0, len(tokens), 4 * window):
                    piece = tokens[start:start + 4 * window]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(tokens) // 4))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 5],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    Every document ends with ``end_id``, so a null, empty or blank text has one token. The
    pieces of a sequence lie side by side from offset 0 and never exceed ``window``.
    Repeated rows are packed as often as they occur.
    """
    pieces = stage_table(tokenized_pieces(docs, tokenizer_file, window, end_id), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(packing_plan(histogram, window))

    # A frequent length is ranked in shards, whose counts give each shard its first rank.
    shards = max(histogram.values(), default=0) // RANKED_TOGETHER + 1
    sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shards)))
    sizes = sharded.groupBy("length", "shard").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - F.col("count")
    firsts = stage_table(sizes.select("length", "shard", before.alias("first")), "piece-ranks")
    within = F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id", "start")) - 1
    ranked = sharded.withColumn("within", within).join(firsts, ["length", "shard"]) \
        .select(*pieces.columns, (F.col("first") + F.col("within")).alias("rank"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots["length"] << 44) + slots["first"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
            turn, copy = np.divmod(rank - slots["first"][at], slots["copies"][at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slots["sequence"][at] + turn), pa.array(slots["offset"][at] + copy * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(placed, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                     "sequence_id long, offset long")
