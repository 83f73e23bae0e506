from __future__ import annotations

import random

import pytest

#: Invented syllables, so that texts look like prose without meaning anything.
SYLLABLES = "an be co da en fi go hu in jo ka lu men no or pa ri sen ta un ve wo".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.choice((1, 2, 2, 3)))) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Good prose, and a null, empty, blank, very long, repeated and clashing row each."""
    rows = [(i, prose(i, 80), "en", 1) for i in range(40)]
    rows += [(100, None, None, None), (101, "", "en", 0), (102, " \n\t", "xx", 3), (103, prose(7, 60_000), "en", 0),
             (104, "wow", None, 3), (0, prose(0, 80), "en", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("doc_id < 0")
