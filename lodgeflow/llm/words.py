"""Words of a corpus: splitting texts in tasks, counting words, finding the frequent ones."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words a task holds before it hands on its counts so far.
MOST_HELD = 600_000
#: Text that a task splits into words at a time, in bytes.
MOST_TEXT = 4 << 20


def in_parts(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = MOST_TEXT) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def texts_as_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty.

    ``bytes.split()`` separates words at space, tab, line feed, vertical tab, form feed
    and carriage return only, and ``bytes.lower()`` changes A-Z only.
    """
    return [v or b"" for v in batch.column(column).cast(pa.binary()).to_pylist()]


def texts_as_str(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return [v or "" for v in batch.column(column).to_pylist()]


def numbering() -> dict:
    """A dictionary that numbers its keys 0, 1, 2, ... as they are first looked up."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def count_words(docs: DataFrame, split: Callable[[bytes], Iterable[bytes | str]], most_held: int = MOST_HELD) -> DataFrame:
    """How often each word occurs in column ``text``: (word binary, n long); null texts are empty.

    Each task adds up its own words first, so a word costs one shuffled row per task
    however frequent it is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([w if isinstance(w, bytes) else w.encode() for w in held], pa.binary()), pa.array(list(held.values()), pa.int64())],
                                             names=["word", "n"])
            held.clear()
            return out

        for batch in in_parts(batches):
            for text in texts_as_bytes(batch):
                held.update(split(text))
                if len(held) >= most_held:
                    yield counted()
        if held:
            yield counted()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words with the highest counts, at most ``most``, taken whole counts at a time.

    Counts are binned by size first, so only a few hundred rows reach the driver.
    """
    size = F.floor(F.log2("n") * 16)
    total, least = 0, None
    for row in counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("size")).collect():
        total += row["words"]
        if total > most:
            break
        least = row["size"]
    return counts.where(size >= least) if least is not None else counts.limit(0)


def sums_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` of the given lengths (0 for an empty run)."""
    ends = np.cumsum(lengths)
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[ends] - total[ends - lengths]
