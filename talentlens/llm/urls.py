"""URL filters: allow and block rules for hosts and paths, of which the longest that fits decides.

The rules form a trie. From its root, the labels of a host lead on from the last to the first, so
a domain's node lies on the way to all of its subdomains. Each such node has a trie of its own over
path segments. A URL walks down once, whatever the number of rules.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.tables import materialize

#: Most bytes of rules in one broadcast trie, which takes some ten times as much memory.
TRIE_BYTES = 8_000_000

NEW = ["host", "path", "rule", "verdict"]

#: Pages of organisations and French ones of companies are taken; of the first, those of one
#: site in Spanish, or in English with a number that begins with 1, are not, nor German ones of companies.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

_HOST_PATH = re.compile("([^/?#]*)([^?#]*)", re.DOTALL)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A to Z in lower case, and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host, path = _HOST_PATH.match(rest).groups()
    return host.encode().lower().decode(), path  # bytes.lower() changes ASCII letters only


class UrlTrie:
    """Rules (verdict, host, path) in one trie, whose nodes are numbers.

    ``steps`` leads from a node and a label or segment to the next node; "/" leads from a domain to
    its paths. ``ends`` has the rules of a directory by how the next segment must begin, and
    ``sizes`` the lengths of these beginnings, longest first.
    """

    def __init__(self, rules):
        self.steps: dict[tuple[int, str], int] = {}
        self.ends: dict[tuple[int, str], tuple[str, str]] = {}
        self.sizes: dict[int, list[int]] = {}
        for verdict, host, path in rules:
            *directories, start = path.split("/")
            node = 0
            for name in [*reversed(host.split(".") if host else []), "/", *directories]:
                node = self.steps.setdefault((node, name), len(self.steps) + 1)
            if verdict == "block" or (node, start) not in self.ends:
                self.ends[node, start] = (host + path, verdict)
            sizes = self.sizes.setdefault(node, [])
            if len(start) not in sizes:
                sizes.append(len(start))
                sizes.sort(reverse=True)

    def _longest_path(self, node: int | None, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for name in segments:  # the next directory is entered only where a slash follows its name
            if node is None:
                break
            for size in self.sizes.get(node, ()):
                if (node, name[:size]) in self.ends and len(name) >= size:
                    found = self.ends[node, name[:size]]
                    break
            node = self.steps.get((node, name))
        return found

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits and its verdict; of two as long, that with the longer host."""
        segments, labels = path.split("/"), host.split(".") if host else []
        found, node = None, 0
        while node is not None:
            rule = self._longest_path(self.steps.get((node, "/")), segments)
            if rule and (found is None or len(rule[0]) >= len(found[0])):
                found = rule
            node = self.steps.get((node, labels.pop())) if labels else None
        return found


def _rank(rule: str) -> tuple[int, int]:
    return len(rule), len(rule.partition("/")[0])


def _judge(pages: DataFrame, url: str, trie) -> DataFrame:
    """``pages`` with the rules of one more trie: the longer rule stays."""

    def judge(batches):
        for b in batches:
            judged = []
            for text, rule, verdict in zip(*(b.column(c).to_pylist() for c in (url, "rule", "verdict")), strict=True):
                host, path = split_url(text)
                found = trie.value.longest(host, path)
                if found and (rule is None or _rank(found[0]) > _rank(rule)):
                    rule, verdict = found
                judged.append((host, path, rule, verdict))
            columns = zip(*judged, strict=True) if judged else [[]] * len(NEW)
            new = [pa.array(c, pa.string()) for c in columns]
            old = [c for c in b.schema.names if c not in NEW]
            yield pa.record_batch([*map(b.column, old), *new], [*old, *NEW])

    return pages.mapInArrow(judge, pages.schema)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``pages`` with host and path of their URL, the longest rule that fits, and the verdict.

    ``rules`` has verdict (allow or block), host and path. A rule fits its host and all subdomains,
    if the URL's path starts with the rule's; one without a host fits every URL with such a path.
    Where no rule fits, ``rule`` is null and the verdict is ``default``. Of rules for the same host
    and path one that blocks counts. A null URL, or one without ``://``, has an empty host and path.
    Columns of ``pages`` with the new names are replaced; repeated rows are judged each.

    A trie of at most about ``trie_bytes`` of rules is broadcast. More rules are dealt into several
    tries that the pages meet one after another.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    listed = rules.select(
        F.when(F.col("verdict") == "block", "block").otherwise("allow").alias("verdict"),
        F.translate(text("host"), ascii_uppercase, ascii_lowercase).alias("host"), text("path").alias("path"),
    ).distinct()
    listed = materialize(listed, "url-rules")
    size = listed.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 1)).first()[0] or 0
    parts = -(-size // trie_bytes) or 1
    old = [F.col(c) for c in pages.columns if c not in NEW]
    judged = pages.select(*old, *[F.lit(None).cast("string").alias(c) for c in NEW])
    for k in range(parts):
        if k:
            judged = materialize(judged, "url-verdicts")
        part = listed.where(F.pmod(F.xxhash64("host", "path"), F.lit(parts)) == k)
        trie = UrlTrie(part.collect())  # about ``trie_bytes``
        judged = _judge(judged, url, pages.sparkSession.sparkContext.broadcast(trie))
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """The verdict on every page's URL by the rules in ``RULES``."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", *NEW)
