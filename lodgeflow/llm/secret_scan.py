"""Secret scanning: fixed patterns, and a conditional random field that finds more.

The patterns find what is certain. Their finds label real windows of text, and short made-up
credentials are put into others; from both, a linear-chain conditional random field learns how
secrets look and what stands around them. Viterbi decoding then tags tokens as begin of a
secret, inside or outside, wherever a token mixes letters and digits, is long, or a word
announces a credential.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.words import in_parts, texts_as_str

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "tagged"]
SHORTEST_VALUE, SHORTEST_ACCESS = 6, 20

#: Tokens that open a window if they hold a digit, and a letter too unless they are long.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{6,}")
LONG = 16
#: Words that announce a credential open a window too, whatever follows them.
ANNOUNCED = re.compile(r"passw|pwd|passphrase|passcode|login|credential|secret|token|api.?key|contraseña|mot de passe|kennwort", re.I)
TOKEN = re.compile(r"[A-Za-z0-9+/_=.~-]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=.~-]+|[^\sA-Za-z0-9+/_=.~-]")
AROUND = 48
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
#: Hashed features, how many each token has, windows learnt from at most, and their tokens at most.
BUCKETS, FEATURES = 1 << 12, 14
MOST_WINDOWS, MOST_TOKENS = 3_000, 64
#: Examples made from a text at most.
MADE_EACH = 4
#: What made-up credentials consist of: a name, what links it to the value, and the value's letters.
NAMES = ["password", "passwd", "pwd", "Passphrase", "passcode", "login", "credentials", "secret", "token", "api key", "contraseña", "mot de passe", "Kennwort"]
LINKS = [" ", " ", " ", ": ", " = ", "=", " is ", ' = "', ": {word} / "]
LETTERS = ["abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]
STEPS, RATE, DECAY = 40, 1.0, 1e-3
#: Shards in which the windows of all tasks are first thinned out.
SHARDS = 16

Span = tuple[int, int, int, int]  # start, kind, end, start of the secret value


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that don't overlap, without those too short."""
    low = text.lower()
    spans = []
    if any(word in low for word in ("passw", "secret", "token", "key")):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= SHORTEST_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= SHORTEST_ACCESS]
    return spans + [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]


def _candidates(text: str) -> Iterator[re.Match]:
    """Tokens that may be a secret by their look."""
    for match in CANDIDATE.finditer(text):
        token = match[0]
        if not token.isalpha() and any(c.isdigit() for c in token) and (len(token) >= LONG or any(c.isalpha() for c in token)):
            yield match


def windows(text: str) -> Iterator[list[re.Match]]:
    """The tokens around each place where a secret may stand; windows that meet are one."""
    begin = end = -1
    for start, stop in sorted(m.span() for found in (ANNOUNCED.finditer(text), _candidates(text)) for m in found):
        low = max(text.rfind(" ", max(0, start - 2 * AROUND), max(0, start - AROUND)) + 1, start - 2 * AROUND, 0)
        if begin >= 0 and low > end:
            yield list(TOKEN.finditer(text, begin, end))
            begin = -1
        begin, end = (low if begin < 0 else begin), max(end, stop + AROUND)
    if begin >= 0:
        yield list(TOKEN.finditer(text, begin, end))


def made_keys(text: str) -> list[int]:
    """Seeds of the examples that may be made from a text: several, so that a small corpus teaches enough."""
    first = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
    return [xxhash.xxh64_intdigest(first.to_bytes(8, "little"), seed=n) >> 1 for n in range(MADE_EACH)]


def made_example(text: str, seed: int) -> tuple[list[str], list[int]]:
    """Tokens and tags of a stretch of ``text`` with a made-up credential, or with only its name or value.

    A name without a value and a value without a name are no secrets, so the tagger learns to ask for both.
    """
    draw = random.Random(seed)
    at = draw.randrange(len(text) + 1)
    before, after = text[max(0, at - AROUND):at], text[at:at + AROUND]
    letters = draw.choice(LETTERS)
    mix = letters + draw.choice((0, 1, 4)) * "0123456789"
    value = [draw.choice(mix) for _ in range(draw.randint(6, 15))]
    for i, chars in zip(draw.sample(range(len(value)), 3), (letters, "0123456789", "0123456789" + draw.choice(("", "&!$#")))):
        value[i] = draw.choice(chars)
    name = draw.choice(NAMES) + draw.choice(LINKS).format(word=(TOKEN.findall(before) or ["me"])[0])
    kind = draw.choice(("both", "both", "name", "value"))
    start = f"{before} {name if kind != 'value' else ''}"
    secret = "".join(value) if kind != "name" else ""
    tokens = list(TOKEN.finditer(f"{start}{secret} {after}"))
    inside = [kind == "both" and t.end() > len(start) and t.start() < len(start) + len(secret) for t in tokens]
    return [t[0] for t in tokens], _tags(inside)


def _tags(inside: list[bool]) -> list[int]:
    return [OUTSIDE if not now else INSIDE if before else BEGIN for before, now in zip([False, *inside], inside)]


def _shape(token: str) -> tuple[str, ...]:
    digits = sum(c.isdigit() for c in token)
    classes = "".join(sorted({"0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in token}))
    return (f"length {min(len(token).bit_length(), 7)}", f"classes {classes}", f"digits {8 * digits // len(token)}",
            f"hex {len(token) > 8 and not token.strip('0123456789abcdef')}", f"first {token[:2]}" if len(token) > 8 else f"word {token.lower()}")


def features(tokens: list[str], lang: str | None, text: str) -> np.ndarray:
    """Hashed features of each token: its shape, the words around it, and what file it is in."""
    words = ["", "", "", *(t.lower() if len(t) < 16 else "long" for t in tokens), "", "", ""]
    file = (f"language {lang}", f"assignments {'=' in text} {'{' in text}")
    rows = ((*_shape(token), *file, f"-3 {words[i]}", f"-2 {words[i + 1]}", f"-1 {words[i + 2]}", f"+1 {words[i + 4]}",
             f"+2 {words[i + 5]}", f"-1 {words[i + 2]}, digits {any(c.isdigit() for c in token)}", "any") for i, token in enumerate(tokens))
    hashed = (zlib.crc32(f.encode("utf-8", "replace")) % BUCKETS for row in rows for f in row)
    return np.fromiter(hashed, np.int64, FEATURES * len(tokens)).reshape(-1, FEATURES)


def _padded(rows: list[np.ndarray], fill: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows)), *rows[0].shape[1:]), fill, dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


@dataclass
class SecretTagger:
    """Weights of features (BUCKETS + 1 by 3, the last for padding) and of tag changes (3 by 3)."""

    weights: np.ndarray
    changes: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], tags: list[np.ndarray]) -> SecretTagger:
        """Maximize the likelihood of the tags by gradient steps over all windows at once."""
        x, y = _padded(rows, BUCKETS), _padded(tags, -1)
        real, n = y >= 0, len(rows)
        gold = np.eye(3)[np.maximum(y, 0)] * real[..., None]
        model = cls(np.zeros((BUCKETS + 1, 3)), np.zeros((3, 3)))
        gold_changes = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
        sums = [np.full_like(model.weights, 1e-8), np.full_like(model.changes, 1e-8)]
        for _ in range(STEPS):
            tag, change = model._expected(x, real)
            off = (gold - tag).reshape(-1, 3)
            steps = [np.stack([np.bincount(x.ravel(), np.repeat(off[:, k], x.shape[2]), BUCKETS + 1) for k in range(3)], axis=1) / n,
                     (gold_changes - change) / n]
            for part, step, total in zip((model.weights, model.changes), steps, sums):
                step -= DECAY * part
                total += step ** 2
                part += RATE * step / np.sqrt(total)
            model.weights[BUCKETS] = 0
        return model

    def _expected(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each token's tags and expected numbers of tag changes."""
        score = self.weights[x].sum(axis=2)
        ahead, back = score.copy(), np.zeros_like(score)
        add = np.logaddexp.reduce
        for t in range(1, score.shape[1]):
            step = add(ahead[:, t - 1, :, None] + self.changes, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(score.shape[1] - 2, -1, -1):
            step = add(self.changes + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(real[:, t + 1, None], step, 0)
        whole = add(ahead[:, -1], axis=1)[:, None, None]
        pairs = ahead[:, :-1, :, None] + self.changes + (score + back)[:, 1:, None, :] - whole[..., None]
        return np.exp(ahead + back - whole) * real[..., None], (np.exp(pairs) * real[:, 1:, None, None]).sum(axis=(0, 1))

    def decode(self, x: np.ndarray) -> list[int]:
        """The most probable tags of one window."""
        score = self.weights[x].sum(axis=1)
        best, came = score[0], []
        for t in range(1, len(score)):
            step = best[:, None] + self.changes
            came.append(step.argmax(axis=0))
            best = step.max(axis=0) + score[t]
        tags = [int(best.argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]


#: Kinds of windows learnt from: without a secret, with one that a pattern found, and with a made-up example.
CLEAN, REAL, MADE = range(3)


def _tagged_windows(docs: DataFrame, most: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Features and tags of distinct windows: real ones, tagged by what the patterns found in them, and made-up ones.

    Of each kind, the third of ``most`` with the smallest hashes is taken, whatever the order of ``docs``.
    """
    share = (most + 2) // 3

    def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[int, tuple]] = [{}, {}, {}]  # by hash, for each kind
        bound = [1 << 63] * 3

        def least(rows: dict[int, tuple]) -> dict[int, tuple]:
            return {key: rows[key] for key in sorted(rows)[:share]}

        def wanted(kind: int, key: int) -> bool:
            return key < bound[kind] and key not in held[kind]

        def hold(kind: int, key: int, tokens: list[str], tags: list[int], lang: str | None, text: str) -> None:
            held[kind][key] = features(tokens, lang, text).ravel(), tags
            if len(held[kind]) >= 2 * share:
                held[kind] = least(held[kind])
                bound[kind] = max(held[kind])

        for batch in in_parts(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), texts_as_str(batch)):
                known = [(value, end) for _, _, end, value in pattern_spans(text)]
                for tokens in windows(text):
                    tokens = tokens[:MOST_TOKENS]
                    if not tokens:
                        continue
                    inside = [any(t.start() < end and t.end() > start for start, end in known) for t in tokens]
                    part, kind = text[tokens[0].start():tokens[-1].end()], REAL if any(inside) else CLEAN
                    key = xxhash.xxh64_intdigest(part.encode("utf-8", "replace")) >> 1
                    # A name beside a candidate may be a secret that nobody has labelled, so it teaches nothing.
                    if wanted(kind, key) and (kind == REAL or not (ANNOUNCED.search(part) and any(_candidates(part)))):
                        hold(kind, key, [t[0] for t in tokens], _tags(inside), lang, text)
                for key in made_keys(text) if text and not known else ():
                    if wanted(MADE, key):
                        hold(MADE, key, *made_example(text, key), lang, text)
        for kind, rows in enumerate(map(least, held)):
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int64()), pa.array([kind] * len(rows), pa.int32()),
                                              pa.array([x for x, _ in rows.values()], pa.list_(pa.int64())),
                                              pa.array([y for _, y in rows.values()], pa.list_(pa.int64()))], names=["key", "kind", "x", "y"])

    rows = docs.select("lang", "text").mapInArrow(noted, "key long, kind int, x array<long>, y array<long>")
    # Tasks' windows are first thinned out in shards, so that no task has to read all of them.
    for keys in (["kind", F.col("key") % SHARDS], ["kind"]):
        rows = rows.dropDuplicates(["key", "kind"]) if len(keys) > 1 else rows
        rows = rows.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("key"))).where(F.col("place") <= share)
    rows = sorted(rows.select("key", "x", "y").collect())
    return [np.array(r["x"]).reshape(-1, FEATURES) for r in rows], [np.array(r["y"]) for r in rows]


def fit_tagger(docs: DataFrame, most_windows: int = MOST_WINDOWS) -> SecretTagger | None:
    """A tagger learnt from about ``most_windows`` windows of ``docs`` at most; None for documents without any text."""
    rows, tags = _tagged_windows(docs, most_windows)
    return SecretTagger.fit(rows, tags) if any(t.any() for t in tags) else None


def find_secrets(text: str, lang: str | None, tagger: SecretTagger | None) -> list[Span]:
    """All spans in order: those of the patterns, and tagged ones where no pattern matched."""
    spans = pattern_spans(text)
    if tagger:
        certain = list(spans)
        for tokens in filter(None, windows(text)):
            start, tags = None, tagger.decode(features([t[0] for t in tokens], lang, text))
            for i, tag in enumerate([*tags, OUTSIDE]):
                if start is not None and tag != INSIDE:
                    low, high = tokens[start].start(), tokens[i - 1].end()
                    if i < len(tokens) and tokens[i].start() == high and tokens[i][0][0].isalnum():
                        high = tokens[i].end()  # what follows a symbol within a secret belongs to it
                    if not any(low < end and high > begin for begin, _, end, _ in certain):
                        spans.append((low, 3, high, low))
                    start = None
                if start is None and tag != OUTSIDE:
                    start = i
    return sorted(spans)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def scan(docs: DataFrame, most_windows: int = MOST_WINDOWS) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_tagged, base_sha256, spans) of every document.

    ``spans`` lists kind:start:end in code points; ``base_sha256`` is the checksum of the list
    without tagged spans. A null text is empty and has no spans.
    """
    tagger = fit_tagger(docs, most_windows)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [find_secrets(text, lang, tagger) for lang, text in zip(batch.column("lang").to_pylist(), texts_as_str(batch))]
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in found], pa.int64()) for k in range(len(KINDS))]
            base = [hashlib.sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(base, pa.string()),
                                              pa.array(map(_listed, found), pa.string())],
                                             names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "lang", "text").mapInArrow(
        scanned, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def mask(docs: DataFrame, mark: str = "[SECRET]", most_windows: int = MOST_WINDOWS) -> DataFrame:
    """``docs`` with every secret value in ``text`` replaced by ``mark``, and n_chars to match.

    Texts without secrets, null ones included, stay as they are.
    """
    tagger = fit_tagger(docs, most_windows)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = batch.column("text").to_pylist()
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                parts, done = [], 0
                for value, end in sorted((s[3], s[2]) for s in find_secrets(texts[i] or "", lang, tagger)):
                    if value >= done:
                        parts += [texts[i][done:value], mark]
                    done = max(done, end)
                if parts:
                    texts[i] = "".join([*parts, texts[i][done:]])
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    out = docs.mapInArrow(masked, docs.schema)
    changed = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return out if changed is None else out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(changed))
