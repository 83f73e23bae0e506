"""Quality rules: counted limits on a text's words and a band for its perplexity.

The perplexity comes from a modified Kneser-Ney model of word pairs counted over all
given documents. What a language's documents have in common is probable, so both odd
texts (above the band) and mechanically repeated ones (below it) stand out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.word_model import surprises
from lodgeflow.operators.lookups import bounded_broadcast
from lodgeflow.session import stage_table

FEWEST_WORDS = 50
#: Percentage of words that may lie in repeated windows of three words.
MOST_REPEATED = 50
#: The band reaches so many quartile distances beyond the quartiles of a language.
REACH = 5.0
#: A text of so many words may lie twice as far beyond the quartiles as a long one.
SHORT_TEXT = 50
#: The bands of all languages together, for texts in a language without its own.
ANY = "*"
#: Rejected texts that are sent to every task; more are joined by a shuffle.
MOST_SENT = 500_000

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTED = "doc_id long, lang string, key long, " + ", ".join(f"{c} long" for c in COUNTS)


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of three words found more than once in the text."""
    if len(words) < 4:
        return 0
    _, codes = np.unique(words, return_inverse=True) if words.max() >= 1 << 21 else (None, words)
    windows = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    found = np.zeros(len(words), dtype=bool)
    for at in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            found[at + shift] = True
    return int(found.sum())


def counts_of(text: bytes, words: np.ndarray) -> tuple[int, ...]:
    """The values of COUNTS; ``words`` numbers the words of the text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    return n_words < FEWEST_WORDS or 100 * n_repeat_words > MOST_REPEATED * n_words


def accepted(bands: dict[str, tuple[float, float, float]], lang: str | None, n_words: int, n_repeat_words: int, surprise: float | None) -> bool:
    if base_failed(n_words, n_repeat_words):
        return False
    low, high, reach = bands.get(lang or "") or bands.get(ANY) or (0.0, 0.0, math.inf)
    reach *= 1 + SHORT_TEXT / n_words
    return low - reach <= surprise <= high + reach


@dataclass
class QualityRules:
    """``bands`` has the lowest and highest accepted surprise, and the quartile reach, by language;
    ``measures`` what they were learnt from."""

    measures: DataFrame
    bands: dict[str, tuple[float, float, float]]

    @classmethod
    def fit(cls, docs: DataFrame) -> tuple[QualityRules, DataFrame]:
        """The rules for ``docs``, and the stored measures of all of them, which the bands come from."""
        measures = stage_table(measure(docs), "quality-measures")
        quartiles = F.percentile_approx("surprise", [0.25, 0.75], 10_000).alias("q")
        long_enough = measures.where(F.col("n_words") >= FEWEST_WORDS)
        rows = long_enough.groupBy(F.coalesce("lang", F.lit("")).alias("lang")).agg(quartiles).collect()
        rows += long_enough.agg(F.lit(ANY).alias("lang"), quartiles).where("q IS NOT NULL").collect()
        return cls(measures, {r["lang"]: (*r["q"], REACH * (r["q"][1] - r["q"][0])) for r in rows}), measures

    def judge(self, measures: DataFrame) -> DataFrame:
        """(doc_id, the counts, perplexity, base_failed, kept) from the measures of documents."""
        return self._judged(measures).drop("lang", "key")

    def _judged(self, measures: DataFrame) -> DataFrame:
        bands = self.bands

        def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pylist()
                kept = [accepted(bands, r["lang"], r["n_words"], r["n_repeat_words"], r["surprise"]) for r in rows]
                failed = [base_failed(r["n_words"], r["n_repeat_words"]) for r in rows]
                perplexity = [None if r["surprise"] is None else math.exp(r["surprise"]) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in ["doc_id", "lang", "key", *COUNTS]] + [pa.array(failed, pa.bool_()), pa.array(kept, pa.bool_()),
                                                                                     pa.array(perplexity, pa.float64())],
                    names=["doc_id", "lang", "key", *COUNTS, "base_failed", "kept", "perplexity"])

        return measures.mapInArrow(judged, f"{COUNTED}, base_failed boolean, kept boolean, perplexity double")

    def keep(self, docs: DataFrame) -> DataFrame:
        """The accepted rows of ``docs``, which the rules were learnt from, with all their columns.

        Rejected texts are sent to the documents by key while they are few; otherwise both are shuffled.
        """
        rejected = self._judged(self.measures).where("NOT kept").select(F.col("lang").alias("_lang"), F.col("key").alias("_key")).distinct()
        same = (text_key() == F.col("_key")) & F.col("lang").eqNullSafe(F.col("_lang"))
        return docs.join(bounded_broadcast(rejected, MOST_SENT), same, "left_anti")


def measure(docs: DataFrame) -> DataFrame:
    """Counts and surprise of every document; a null text is empty."""
    return surprises(docs.select("doc_id", "lang", text_key().alias("key"), "text"), counts_of, COUNTS)


def text_key() -> Column:
    """Identifies a text by its content."""
    return F.xxhash64(F.coalesce("text", F.lit("")))
