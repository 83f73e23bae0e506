"""A quality classifier: texts that trusted text makes improbable are rejected.

A letter n-gram model with interpolated modified Kneser-Ney smoothing learns how trusted
documents spell their words. Each document gets its perplexity a letter; the limit of a
language lies a multiple of the distance between the median and a high quantile of its
trusted documents above that median.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.letter_model import ANY, LetterModel, numbered
from lodgeflow.llm.words import in_parts
from lodgeflow.operators.lookups import bounded_broadcast

#: Ids of trusted documents that are sent to every task; more are joined by a shuffle.
MOST_SENT = 500_000
#: The high quantile of trusted documents, and how many times its distance is still accepted.
QUANTILE, TIMES = 0.99, 3.0
#: The accepted distance at least, for languages with few trusted documents.
LEAST = 0.2
#: A text of so many letters may lie twice as far off as a long one, since few words vary more.
SHORT_TEXT = 50


@dataclass
class QualityClassifier:
    """``limits`` has the median and the accepted distance (natural logarithms) by language."""

    model: LetterModel
    limits: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame) -> QualityClassifier:
        """Learn from all documents that ``labels`` (doc_id, quality) gives quality 1.

        Without such documents the classifier accepts everything.
        """
        trusted = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
        texts = docs.select("doc_id", "lang", "text").join(bounded_broadcast(trusted, MOST_SENT), "doc_id", "left_semi")
        model = LetterModel.from_joins(texts)
        judged = cls(model, {}).judge(texts).where("perplexity IS NOT NULL").withColumn("off", F.log("perplexity"))
        quantiles = F.percentile_approx("off", [0.5, QUANTILE], 10_000).alias("q")
        rows = judged.groupBy(F.coalesce("lang", F.lit("")).alias("lang")).agg(quantiles).collect()
        rows += judged.agg(F.lit(ANY).alias("lang"), quantiles).where("q IS NOT NULL").collect()
        return cls(model, {r["lang"]: (r["q"][0], max(LEAST, TIMES * (r["q"][1] - r["q"][0]))) for r in rows})

    def _judged(self, batch: pa.RecordBatch, scores: dict) -> tuple[list, list]:
        perplexities, kept = [], []
        for lang, (own, words, _) in zip(batch.column("lang").to_pylist(), numbered(self.model, scores, batch)):
            surprise = own.surprise(words)
            median, width = self.limits.get(lang or "") or self.limits.get(ANY) or (0.0, math.inf)
            perplexities.append(None if surprise is None else math.exp(surprise))
            kept.append(surprise is not None and surprise <= median + width * (1 + SHORT_TEXT / own.letters[words].sum()))
        return perplexities, kept

    def judge(self, docs: DataFrame) -> DataFrame:
        """(doc_id, lang, perplexity, kept) of every document. A text without a word (null, empty or
        blank) has no perplexity and isn't kept; a null or unknown language is judged by all together."""
        def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scores: dict = {}
            for batch in in_parts(batches):
                perplexities, kept = self._judged(batch, scores)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(perplexities, pa.float64()),
                                                  pa.array(kept, pa.bool_())], names=["doc_id", "lang", "perplexity", "kept"])

        return docs.select("doc_id", "lang", "text").mapInArrow(judged, "doc_id long, lang string, perplexity double, kept boolean")

    def keep(self, docs: DataFrame) -> DataFrame:
        """The accepted rows of ``docs`` with all their columns, in one pass without a shuffle."""
        def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scores: dict = {}
            for batch in in_parts(batches):
                yield batch.filter(pa.array(self._judged(batch, scores)[1], pa.bool_()))

        return docs.mapInArrow(accepted, docs.schema)
