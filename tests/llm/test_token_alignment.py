"""Aligned tokens of two tokenizers against aligning each whole text at once."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeflow.llm import token_alignment
from lodgeflow.llm.token_alignment import Aligner, Fragment, Tokenizers
from lodgeflow.session import stage_table
from tests.llm.conftest import prose

# Made-up texts with unusual spaces, signs of other scripts, marks that look like special tokens, and no spaces at all.
ODD = [None, "", " ", "a  b\n\n c \t d ", "x" * 3000, "▁a b", "<|endoftext|> <s> é ﬁ 漢字漢字 漢 字  b  c", "\x00 a\x1c b", "ab " * 900, "日本語" * 500, " 　 x   y \n \n z"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def aligner(files):
    return Aligner(Tokenizers(*files))


def _groups(text: str | None, known: Tokenizers) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    ids = known.a.encode(" " + text, add_special_tokens=False).ids, known.b.encode(text)
    parts = [known.a_bytes[i] for i in ids[0]], [known.b_bytes[i] for i in ids[1]]
    if not b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
        return []
    ends = [list(accumulate(map(len, p))) for p in parts]
    found, start = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = ends[0].index(end, start[0]) + 1, ends[1].index(end, start[1]) + 1
        found.append((ids[0][start[0]:stop[0]], ids[1][start[1]:stop[1]]))
        start = stop
    return found


def _text(groups) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


@pytest.mark.parametrize(("longest", "sent"), [(token_alignment.RANGE, token_alignment.MOST_SENT), (50, 20)])
def test_alignment_equals_whole_texts(spark, files, aligner, longest, sent):
    rows = [*enumerate(ODD + [prose(i, 90) for i in range(12)]), (3, "ab cd"), (None, "ab cd"), (None, "ab cd")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, links int").repartition(3)
    aligned = stage_table(token_alignment.align(docs, *files, longest=longest), "test-alignment")
    expected = [(i, _groups(text, aligner.tokenizers)) for i, text in rows]
    links = [Counter(pair for a, b in groups for pair in ((x, y) for x in a for y in b)) for _, groups in expected]
    held = Counter(pair for found in links for pair in found)
    most = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    scored = token_alignment.with_link_scores(aligned, sent).select("doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    assert sorted(map(tuple, scored.collect()), key=str) == sorted((
        (i, _text(groups), sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
         sum(n for pair, n in found.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in found.items()))
        for (i, groups), found in zip(expected, links)), key=str)


@given(st.text(st.sampled_from("ab1é漢,. \n\t"), min_size=1, max_size=40), st.data())
@settings(max_examples=150, deadline=None)
def test_fragments_compose_in_any_bracketing(aligner, text, data):
    whole = " " + text
    i, j = sorted(data.draw(st.tuples(*[st.integers(0, len(whole))] * 2)))
    one, two, three = (Fragment.of(part, aligner) for part in (whole[:i], whole[i:j], whole[j:]))
    for found in (one.then(two, aligner).then(three, aligner), one.then(two.then(three, aligner), aligner)):
        assert found.whole(aligner).groups == _text(_groups(text, aligner.tokenizers))


def test_no_documents(spark, files, no_documents):
    aligned = stage_table(token_alignment.align(no_documents, *files), "test-alignment")
    assert token_alignment.with_link_scores(aligned).collect() == []
