"""Byte-level BPE encoding and decoding of a whole corpus, each distinct word encoded once.

A word is a run of characters between white space with the space before it; the split
pattern never crosses its ends. Tasks cut blocks of texts into words, and a block names each
of its distinct words once. Equal words of all blocks meet in one shuffle and are encoded
there; a second shuffle joins their ids back to the blocks, which place them by position.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.words import in_parts, numbering, texts_as_str

#: What separates pre-tokens; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the pattern's \s means it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Text of a block in bytes (one text at least), and encoded words that a task remembers.
BLOCK, MOST_REMEMBERED = 6 << 20, 500_000

#: What travels: a block's texts as numbers of its words (``doc_id`` is set), or words of one bucket.
PARTS = "block long, bucket int, doc_id array<long>, n_words array<int>, sizes binary, part binary"
IDS = "doc_id long, ids binary"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
Step = Callable[[pa.RecordBatch], pa.RecordBatch]


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a line has the bytes in base 64 and the id."""
    lines = Path(rank_file).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def _encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Encodes one word; only for use in tasks, as the encoder can't be sent to them."""
    import tiktoken

    return tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def _squeezed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed: all lowest bytes first, as the higher ones are mostly zero."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T), 1)


def _loosened(part: bytes) -> np.ndarray:
    places = np.frombuffer(zlib.decompress(part), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(places.T).view("<u4").ravel()


def _ends(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                                      names=PARTS.replace(",", "").split()[::2])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(part.to_pylist() for part in in_parts(batches, "part"))


def _block(batch: pa.RecordBatch, buckets: int, as_texts: bool) -> pa.RecordBatch | None:
    """The texts of a block as numbers of its distinct words, or these words by bucket."""
    words = numbering()
    texts = [np.fromiter(map(words.__getitem__, WORD.findall(text)), np.int64) for text in texts_as_str(batch)]
    numbers = np.concatenate(texts)
    # Frequent words get small numbers, which take less room.
    order = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    known = [word.encode() for word in words]
    known = [known[i] for i in order.tolist()]
    bucket = np.fromiter((zlib.crc32(word) % buckets for word in known), np.int64, len(known))
    coded = _squeezed(rank[numbers])
    ids = batch.column("doc_id").to_pylist()
    block = xxhash.xxh64_intdigest(repr(ids).encode() + coded + b"".join(known)) - (1 << 63)
    if as_texts:
        return _rows([(block, 0, ids, list(map(len, texts)), _squeezed(bucket), coded)])
    rows = []
    by_bucket, ends = np.argsort(bucket, kind="stable").tolist(), _ends(np.bincount(bucket, minlength=buckets)).tolist()
    for i in range(buckets):
        if ends[i] < ends[i + 1]:
            own = [known[k] for k in by_bucket[ends[i]:ends[i + 1]]]
            rows.append((block, i, None, None, _squeezed(np.array(list(map(len, own)))), zlib.compress(b"".join(own), 1)))
    return _rows(rows) if rows else None


def _placed(texts: dict, words: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """(doc_id, ids) of a block's texts from the numbers of ids and the ids of its words, by bucket in order."""
    sizes, ids = [np.concatenate([np.zeros(0, "<u4"), *parts]) for parts in (zip(*words.values()) if words else ((), ()))]
    bucket, numbers = _loosened(texts["sizes"]), _loosened(texts["part"])
    ends = _ends(sizes)
    if len(ends) != len(bucket) + 1:
        raise RuntimeError("the documents came in another order when read again; store them as a table first")
    place = np.empty(len(bucket), np.int64)
    place[np.argsort(bucket, kind="stable")] = np.arange(len(bucket))
    found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.uint32())).take(pa.array(place[numbers]))
    at = found.offsets.to_numpy()[_ends(texts["n_words"])] if len(numbers) else np.zeros(len(texts["n_words"]) + 1)
    return pa.RecordBatch.from_arrays([pa.array(texts["doc_id"], pa.int64()), _cut(found.flatten().to_numpy().astype("<u4"), at * 4)], names=["doc_id", "ids"])


def _cut(values: np.ndarray | pa.Buffer, at: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``values``, cut at the bytes ``at``."""
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(values)])


def encode(docs: DataFrame, ranks: dict[bytes, int], then: tuple[Step, ...] = (), schema: str = IDS, block: int = BLOCK) -> DataFrame:
    """(doc_id, ids) of every document; ``ids`` are little-endian unsigned 32-bit numbers.

    Equal to encoding each text as a whole without special tokens. A null text is empty and
    has no ids. Repeated rows each get their own result. ``docs`` is read twice and must come in the
    same order again, as a stored table does; otherwise the job fails. Steps in ``then`` go on with each
    batch of ids where it is made; ``schema`` is what the last of them returns.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(as_texts: bool) -> DataFrame:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (part for batch in in_parts(batches, most=block) if (part := _block(batch, buckets, as_texts)))

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PARTS)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = _encoder(ranks), {}
        for row in _each(batches):
            ends, joined = _ends(_loosened(row["sizes"])).tolist(), zlib.decompress(row["part"])
            words = [joined[a:b] for a, b in zip(ends, ends[1:])]
            if len(known) > MOST_REMEMBERED:
                known.clear()
            known |= {word: encode(word.decode()) for word in words if word not in known}
            ids = [known[word] for word in words]
            row |= {"sizes": _squeezed(np.array(list(map(len, ids)))), "part": _squeezed(np.array(list(chain.from_iterable(ids))))}
            yield _rows([tuple(row.values())])

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words = None, {}
        for row in _each(batches):
            if row["block"] != last:
                last, words = row["block"], {}
            if row["doc_id"] is None:
                words[row["bucket"]] = _loosened(row["sizes"]), _loosened(row["part"])
                continue
            done = _placed(row, words)
            for step in then:
                done = step(done)
            yield done

    found = blocks(as_texts=False).repartition("bucket").mapInArrow(answered, PARTS)
    together = blocks(as_texts=True).unionByName(found).repartition("block")
    return together.sortWithinPartitions("block", F.col("doc_id").isNotNull(), "bucket").mapInArrow(assembled, schema)


def _flat(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All ids of a column made by :func:`encode`, and where those of each text end."""
    at = np.frombuffer(lists.buffers()[1], np.int32)[:len(lists) + 1] // 4
    return pa.array(np.frombuffer(lists.buffers()[2], "<u4")[:at[-1]]), at


def _joined(parts: pa.Array, at: np.ndarray) -> pa.Array:
    """Consecutive parts joined to one value for each text."""
    ends = np.frombuffer(parts.buffers()[1], np.int32) if len(parts) else np.zeros(1, np.int32)
    return _cut(parts.buffers()[2] or b"", ends[at])


def decoded(ranks: dict[bytes, int]) -> Step:
    """A step that adds ``bytes``, the text, by joining the ids to the table of token bytes."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    def joined(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, at = _flat(batch.column("ids"))
        return batch.append_column("bytes", _joined(pa.array(tokens, pa.binary()).take(ids), at))

    return joined


def digested(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A step that replaces ids and bytes by the number of ids, the SHA-256 of the decimal ids
    joined by one space, and that of the bytes."""
    ids, at = _flat(batch.column("ids"))
    spelled = _joined(pc.binary_join_element_wise(ids.cast(pa.string()), "", " "), at)
    sums = [[hashlib.sha256(v).hexdigest() for v in values] for values in ([v[:-1] for v in spelled.to_pylist()], batch.column("bytes").to_pylist())]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at), pa.int64()), *map(pa.array, sums)],
                                      names=DIGESTS.replace(",", "").split()[::2])


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every text encoded, decoded again and digested."""
    ranks = read_ranks(rank_file)
    return encode(docs, ranks, (decoded(ranks), digested), DIGESTS)
