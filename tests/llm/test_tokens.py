"""Byte-level BPE, packing, and corpus scores against plain computations."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm import byte_bpe, packing, pitman_yor
from tests.llm.conftest import prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["it's  a\n\n\n test,\twe'll  see ", "  \n x y 　 z\x1c w", "née 12345 ٣٤ \U0001f600\U0001f600 <|endoftext|>", " ", "\n", "a" * 3000, "\x00\x01\x02 b"]


def test_bpe_equals_encoding_whole_texts(spark, odd_documents, no_documents):
    more = spark.createDataFrame([(500 + i, t, "en", 0) for i, t in enumerate(TEXTS)], odd_documents.schema)
    docs = odd_documents.unionByName(more)
    ranks = byte_bpe.read_ranks(RANKS)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {r["doc_id"]: plain.encode_ordinary(r["text"] or "") for r in docs.collect()}
    for block in (1, 3_000, byte_bpe.BLOCK):
        found = byte_bpe.encode(docs, ranks, block=block).collect()
        assert len(found) == docs.count()
        assert all(np.frombuffer(r["ids"], "<u4").tolist() == expected[r["doc_id"]] for r in found)
    docs = docs.dropDuplicates()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in byte_bpe.round_trip(docs, RANKS).collect():
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, expected[r["doc_id"]])).encode()).hexdigest()
    assert byte_bpe.round_trip(no_documents, RANKS).count() == 0


def test_bpe_keeps_large_ids(spark, odd_documents):
    docs = odd_documents.where("doc_id < 5")
    ranks = byte_bpe.read_ranks(RANKS)
    small = {r["doc_id"]: np.frombuffer(r["ids"], "<u4") for r in byte_bpe.encode(docs, ranks).collect()}
    large = byte_bpe.encode(docs, {token: rank + 100_000 for token, rank in ranks.items()}).collect()
    assert large and all((np.frombuffer(r["ids"], "<u4") == small[r["doc_id"]] + 100_000).all() for r in large)


def test_packing_places_every_token_once(spark, odd_documents, no_documents):
    more = spark.createDataFrame([(500 + i, t, "en", 0) for i, t in enumerate(TEXTS)] + [(600 + i, prose(i, 40 * i), "en", 0) for i in range(60)],
                                 odd_documents.schema)
    docs = odd_documents.where("doc_id <> 0").unionByName(more)
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    expected = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, WORDS).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, ids in expected.items():
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            part = np.array(ids[at:at + r["length"]], dtype="<u4").tobytes()
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part), len(ids))
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    used = sum(map(len, expected.values()))
    assert len(sequences) <= math.ceil(used / 4096) + 2
    assert packing.pack(no_documents, WORDS).count() == 0


def test_plan_uses_up_any_histogram():
    draw = np.random.default_rng(1)
    for counts in ({4096: 3, 1: 10}, {2049: 100}, {1: 9000}, dict(Counter(draw.lognormal(6.5, 1, 50_000).astype(int).clip(1, 4096).tolist())), {}):
        used, sequences = Counter(), 0
        for parts, n in packing.packing_plan(counts):
            assert sum(parts) <= 4096 and n > 0
            sequences += n
            for length in parts:
                used[length] += n
        assert used == Counter(counts)
        tokens = sum(k * n for k, n in counts.items())
        if len(counts) > 100:
            assert tokens / (4096 * sequences) > 0.995


def test_scores_match_plain_counts_and_are_probabilities(spark, odd_documents, no_documents):
    docs = odd_documents.where("doc_id <> 103")
    held_out = F.col("doc_id") % 5 == 1
    rows = {r["doc_id"]: r for r in pitman_yor.score(docs, held_out).collect()}
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(t for i, own in tokens.items() for t in own * (2 if i == 0 else 1) if i % 5 != 1)
    total, kinds = sum(counts.values()), len(counts)
    for doc_id, own in tokens.items():
        row = rows[doc_id]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert abs(row["base_score"] - base) < 1e-6 and row["score"] < 0
        assert row["held_out"] == (doc_id % 5 == 1)
    assert sum(rows[i]["score"] for i in rows if i % 5 == 1) > sum(-2.4 * len(" ".join(t.decode() for t in tokens[i][:-1])) for i in rows if i % 5 == 1)
    assert pitman_yor.score(no_documents, held_out).count() == 0
    assert pitman_yor.score(docs, F.lit(True)).where("n_known = 0 AND score < 0").count() == docs.count()


def test_averaged_restaurant_probabilities_sum_to_one(spark, odd_documents):
    words = [w.encode() for w in "ta no or an be".split()]
    restaurants = pitman_yor.Restaurants.fit(odd_documents, words)
    assert np.allclose((10 ** restaurants.log_p).sum(axis=1), 1)
    spelling = pitman_yor.Spelling.fit(spark.createDataFrame([(w,) for w in words], "word binary"))
    assert np.allclose((10.0 ** spelling.log_p.reshape(-1, pitman_yor.BYTES)).sum(axis=1), 1, atol=1e-4)


def test_plain_words_get_the_ids_of_the_whole_tokenizer():
    ids = packing.WordIds(Path(WORDS).read_text(encoding="utf-8"))
    whole = Tokenizer.from_file(WORDS)
    whole.encode_special_tokens = True
    letters = [*map(chr, range(0x41, 0x5B)), *map(chr, range(0xC0, 0x100))]
    signs = ["", *(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum()), ".$$$", "'s", "'", "&x", "\u0308", "\u0331."]
    for word in [f"{a}n{a}{b}" for a in letters for b in signs] + ["<|endoftext|>", "h\u0331", "ΣΑΣ", "4th", "\x01"]:
        assert ids[word.encode()] == np.array(whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), word
