"""URL filtering: allow and block rules first, then a weighted vocabulary of URL terms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

ALLOW, BLOCK = "allow", "block"

#: Rules as (verdict, host and path); a rule covers the host's subdomains.
RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]
#: One of these terms rejects a URL.
STRICT_TERMS = ["porn", "xxx", "hentai", "camgirls", "escorts", "warez", "phishing"]
#: So many different ones of these terms reject it.
SOFT_TERMS = ["adult", "sex", "nude", "casino", "betting", "poker", "viagra", "crack", "keygen", "torrent", "proxy", "loan"]
MOST_SOFT = 2


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host with A-Z in lower case and the path; both empty without a ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), slash + path


class Rules:
    """Finds the longest rule that fits a URL by looking up the suffixes of its host."""

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.by_host: dict[str, list[tuple[str, str, str]]] = defaultdict(list)
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host[host].append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule and its verdict, or two nulls."""
        labels = host.split(".")
        fits = [(len(rule), rule, verdict) for i in range(len(labels))
                for start, rule, verdict in self.by_host.get(".".join(labels[i:]), ()) if path.startswith(start)]
        return max(fits)[1:] if fits else (None, None)


class Vocabulary:
    """Counts terms that stand between characters other than letters, in one pass over a URL."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str], most_soft: int) -> None:
        self.most_soft = most_soft
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((0, soft), (1, strict)):
            for term in terms:
                self.terms.add_word(term.lower(), (term.lower(), weight))
        if len(self.terms):
            self.terms.make_automaton()

    def rejects(self, url: str | None) -> bool:
        """True for one strict term, or for ``most_soft`` or more different soft ones."""
        if not url or not len(self.terms):
            return False
        url, soft = url.lower(), set()
        for end, (term, strict) in self.terms.iter(url):
            start = end - len(term) + 1
            if url[start - 1:start].isalpha() or url[end + 1:end + 2].isalpha():
                continue
            if strict:
                return True
            soft.add(term)
        return len(soft) >= self.most_soft


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = tuple(RULES), strict: Iterable[str] = tuple(STRICT_TERMS),
               soft: Iterable[str] = tuple(SOFT_TERMS), most_soft: int = MOST_SOFT) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    The longest fitting rule decides; a URL that none fits is blocked if the vocabulary
    rejects it. A null URL, or one without ``://``, has an empty host and path; a null one
    is allowed. Only page_id and url are read.
    """
    known, vocabulary = (list(rules), (list(strict), list(soft), most_soft))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rule, terms = Rules(known), Vocabulary(*vocabulary)
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = host_and_path(url)
                rule, verdict = by_rule.find(host, path)
                rows.append((host, path, rule, verdict or (BLOCK if terms.rejects(url) else ALLOW)))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *[pa.array(c, pa.string()) for c in columns]],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(judged, "page_id long, host string, path string, rule string, verdict string")
