"""Groups of similar texts against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lodgeflow.llm import minhash
from tests.llm.conftest import prose


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def _groups(rows: list[tuple]) -> list[tuple]:
    sets, root = [_shingles(r[1]) for r in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 80 * len(one | other):
                root[find(i)] = find(j)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        first[find(i)] = min(first.get(find(i), float("inf")), float("inf") if doc_id is None else doc_id)
    names = [None if first[find(i)] == float("inf") else first[find(i)] for i in range(len(rows))]
    return sorted(((r[0], len(s), n, r[0] is not None and r[0] == n) for r, s, n in zip(rows, sets, names)), key=str)


def _changed(text: str, words: int, seed: int) -> str:
    draw, found = random.Random(seed), text.split()
    for _ in range(words):
        found[draw.randrange(len(found))] = f"new{draw.random()}"
    return " ".join(found)


@pytest.mark.parametrize("block", [minhash.BLOCK, 4])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    base, far = prose(1, 400), prose(2, 300)
    # Near copies of one text, some only similar to each other, a chain of texts that drift away, and texts at the threshold.
    rows = [(1000 + i, _changed(base, i % 14, i)) for i in range(120)]
    for i in range(30):
        far = _changed(far, 5, i)
        rows.append((500 - i, far))
    words = [f"w{i}" for i in range(93)]
    rows += [(2000, " ".join(words)), (2001, " ".join(words[:75])), (2002, " ".join(words[:74]))]
    rows += [(i, prose(i + 50, 60)) for i in range(60)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert sorted(map(tuple, found.collect()), key=str) == _groups(rows)


def test_odd_documents(spark, odd_documents, no_documents):
    more = [(None, "one two three", "en", 0), (None, "One\ttwo  three", "en", 0), (900, "three", None, 0), (901, "THREE", None, 0), (None, prose(3, 80), "en", 0), (901, "three two", None, 0)]
    docs = odd_documents.unionByName(spark.createDataFrame(more, odd_documents.schema))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str) == _groups(rows)
    assert minhash.near_duplicates(no_documents).collect() == []


def test_estimates_follow_the_true_similarity():
    draw = np.random.default_rng(3)
    one = draw.integers(0, 1 << 63, 1000, dtype=np.uint64) * np.uint64(2)
    errors = {minhash.SHORT: [], minhash.LONG: []}
    for shared in range(0, 1001, 50):
        other = np.concatenate([one[:shared], draw.integers(0, 1 << 63, 1000 - shared, dtype=np.uint64)])
        for low_bits, found in errors.items():
            packed = low_bits.pack(np.array([minhash.minima(s, low_bits.minima) for s in (one, other)]))
            found.append(low_bits.between_rows(packed[:1], packed[1:])[0] - shared / (2000 - shared))
    assert np.abs(errors[minhash.SHORT]).max() < 0.17 and np.abs(errors[minhash.LONG]).max() < 0.07
    assert minhash.SHORT.least < minhash.LONG.least < 0.75
