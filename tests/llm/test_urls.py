"""URL verdicts against a search through all rules."""

from __future__ import annotations

import random

from talentlens.llm.urls import RULES, judge_urls, split_url

RULE = "verdict string, host string, path string"


def _plain(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h) + len(p), len(h), v == "block", h + p, v) for v, h, p in rules
        if (not h or host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, 0, 0, None, default))
    return host, path, *best[3:]


def test_verdicts_equal_a_search_through_all_rules(spark):
    """With all rules in one trie, and dealt into many; odd URLs and repeated rows included."""
    draw = random.Random(4)
    some = lambda parts, n, join: join.join(draw.choice(parts) for _ in range(draw.randrange(n)))
    rules = {(some(["a", "b", "org"], 4, "."), draw.choice(["", "/", "/"]) + some(["a", "ab", "b", ""], 4, "/")) for _ in range(150)}
    rules = [(draw.choice(["allow", "block"]), h, p if p.startswith("/") else "") for h, p in sorted(rules)]
    rules = sorted({(h, p): v for v, h, p in rules}.items())
    rules = [(v, h, p) for (h, p), v in rules]
    urls = [f"{draw.choice(['http://', 'x://', ''])}{some(['a', 'B', 'org', 'É'], 5, '.')}{draw.choice(['/', '?', '#', ''])}{some(['a', 'abc', 'b', ''], 5, draw.choice('/?#'))}" for _ in range(2000)]
    urls += [None, "", "://", "http://a://b/", "http://org" + "/a" * 3000, "http://" + "a." * 3000 + "org/\n/a"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, host string")
    listed = spark.createDataFrame([*rules, ("allow", *rules[0][1:]), ("block", *rules[0][1:])], RULE)
    rules[0] = ("block", *rules[0][1:])
    for size in (1 << 20, 200):
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, trie_bytes=size).collect()}
        assert got == {i: _plain(u, rules) for i, u in enumerate([*urls, urls[0]])}


def test_fixed_rules(spark):
    rules = spark.createDataFrame(RULES, RULE)
    urls = {
        "https://M.example.ORG/en/12?x": ("example.org/en/1", "block"), "https://example.org/en/2": ("org/", "allow"), "http://org": (None, "block"),
        "http://a.com/de/": ("com/de/", "block"), "http://a.com/FR/": (None, "block"), "http://com/fr/#/de/": ("com/fr/", "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: (r.rule, r.verdict) for r in judge_urls(pages, rules, default="block").collect()} == urls
    assert judge_urls(pages.limit(0), rules.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert split_url("HTTP://User@A.É:80?q=/") == ("user@a.É:80", "")
