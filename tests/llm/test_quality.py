"""The letter model, the quality classifier and the quality rules."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np

from lodgeflow.llm.letter_model import ANY, BITS, LetterModel, spell
from lodgeflow.llm.quality_classifier import QualityClassifier
from lodgeflow.llm.quality_rules import QualityRules, measure
from tests.llm.conftest import prose


def test_spelling_pads_word_starts_and_folds_accents():
    grams, lengths = spell(["éa".encode(), b"B!"])
    a, b, e, mark = 1, 2, 5, 31 - 0
    assert lengths.tolist() == [3, 3]
    assert grams.tolist()[:3] == [e, (e << BITS) + a, (e << 2 * BITS) + (a << BITS)]
    assert grams.tolist()[3] == b and grams.tolist()[4] in ((b << BITS) + mark, (b << BITS) + 30)


def test_both_ways_of_smoothing_agree_and_sum_to_one(spark, odd_documents):
    joined, counted = LetterModel.from_joins(odd_documents), LetterModel.from_counts(odd_documents)
    grams, _ = spell([b"taven", b"zzz", b"9!"])
    for lang in ("en", ANY, "unknown"):
        assert np.allclose(joined.log_p(lang, grams), counted.log_p(lang, grams))
        for context in (0, int(grams[1]), int(grams[6])):
            every = (context << BITS & (1 << 4 * BITS) - 1) + np.arange(1 << BITS)
            assert abs(np.exp(counted.log_p(lang, every)).sum() - 1) < 1e-9


def test_classifier_keeps_prose_and_rejects_noise(spark, odd_documents, no_documents):
    noise = spark.createDataFrame([(200 + i, " ".join(f"#{w.upper()}$$" for w in prose(i, 60).split()), "en", 0) for i in range(5)],
                                  odd_documents.schema)
    docs = odd_documents.unionByName(noise)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 40, 2)] + [(None, 1), (200, 0)], "doc_id long, quality int")
    classifier = QualityClassifier.fit(docs, labels)
    kept = {r["doc_id"]: r["kept"] for r in classifier.judge(docs).collect()}
    assert all(kept[i] for i in [*range(40), 103]) and not any(kept[i] for i in [100, 101, 102, *range(200, 205)])
    rows = classifier.keep(docs)
    assert rows.columns == docs.columns and rows.where("doc_id = 0").count() == 2
    assert {r["doc_id"] for r in rows.collect()} == {i for i, k in kept.items() if k}
    assert QualityClassifier.fit(no_documents, labels).judge(no_documents).count() == 0


def _counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_rules_count_what_a_plain_reading_counts(spark, no_documents):
    texts = ["a b c a b c d", "x x x x", "é ü\x0b€ #$ |\n\nline one\nline one\n \n \nline one", "a b c d a b", None, "", prose(1, 70) + "\n" + prose(1, 70)]
    texts += [prose(i, 90) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rules, measures = QualityRules.fit(docs)
    rows = {r["doc_id"]: r for r in rules.judge(measures).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i][1:6]) == _counts(text or ""), text
        n, repeated = rows[i]["n_words"], rows[i]["n_repeat_words"]
        assert rows[i]["base_failed"] == (n < 50 or repeated * 100 > 50 * n)
    assert rows[6]["base_failed"] and all(rows[i]["kept"] for i in range(7, 27)) and not rows[4]["kept"]
    assert sorted(r["doc_id"] for r in rules.keep(docs).collect()) == sorted(i for i, r in rows.items() if r["kept"])
    empty, none = QualityRules.fit(no_documents)
    assert empty.judge(none).count() == 0 and empty.keep(no_documents).count() == 0


def test_classifier_learns_from_all_trusted_documents(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "en", f"word{i} and more") for i in range(40)], "doc_id long, lang string, text string")
    seen = []
    learn = LetterModel.from_joins
    monkeypatch.setattr(LetterModel, "from_joins", lambda texts: seen.append(texts.count()) or learn(texts))
    monkeypatch.setattr("lodgeflow.llm.quality_classifier.MOST_SENT", 5)
    QualityClassifier.fit(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert seen == [40]


def _discounts(counts) -> list[float]:
    n1, n2, n3, n4 = (max(sum(c == k for c in counts), 1) for k in (1, 2, 3, 4))
    share = n1 / (n1 + 2 * n2)
    return [0.0] + [max(min(k - (k + 1) * share * b / a, k - 0.05), 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def _plain_model(texts: list[str]):
    """log p of a word after another one by a Kneser-Ney model of word pairs."""
    pairs = Counter(pair for text in texts for pair in zip(["", *text.split()], text.split()))
    followers, before = defaultdict(list), Counter(second for _, second in pairs)
    for (first, _), n in pairs.items():
        followers[first].append(n)
    off, off_words = _discounts(pairs.values()), _discounts(before.values())
    left = sum(off_words[min(n, 3)] for n in before.values()) / (len(before) + 1)

    def log_p(first: str, second: str) -> float:
        p = (before[second] - off_words[min(before[second], 3)] + left) / len(pairs)
        own, n = followers.get(first), pairs[first, second]
        return math.log((n - off[min(n, 3)] + sum(off[min(k, 3)] for k in own) * p) / sum(own) if own else p)

    return log_p


def test_surprise_equals_a_plain_model_of_the_other_texts(spark):
    texts = [prose(i % 50, 60 + i % 7) for i in range(90)] + ["one", "", None, " \n", "é\x0bü € x", prose(3, 63)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(5)
    rows = measure(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sides = [[texts[r["doc_id"]] or "" for r in rows if r["key"] % 2 == side] for side in (0, 1)]
    models = [_plain_model(side) for side in sides]
    for row in rows:
        words = (texts[row["doc_id"]] or "").split()
        log_p = models[1 - row["key"] % 2]
        expected = -sum(map(log_p, ["", *words], words)) / len(words) if words else None
        assert row["surprise"] == expected or abs(row["surprise"] - expected) < 1e-9


def test_order_of_words_matters(spark):
    words = prose(1, 60).split()
    texts = [" ".join(words[i:] + words[:i]) for i in range(40)] + [" ".join(words[::-1])]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    surprise = {r["doc_id"]: r["perplexity"] for r in (lambda rules, measures: rules.judge(measures))(*QualityRules.fit(docs)).collect()}
    assert surprise.pop(40) > 2 * max(surprise.values())
