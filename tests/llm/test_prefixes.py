"""The trie against one built from every prefix of every conversation. The turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from talentlens.llm.prefixes import trie_report

TURNS = "conv_id long, turn long, role string, text string, depth string"


def _plain(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, said in convs.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    out = []
    for node, own in members.items():
        ends = sorted(c for c in own if len(convs[c]) == len(node))
        inside = below[node]
        childless = [m for m in inside if len(below[m]) == 1]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in inside if m)
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(m) == len(node) + 1 for m in inside)
        out.append((min(own), len(node), parent, len(own), children, len(childless), saved, sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [1, 7, 60, 10_000])
def test_trie_equals_plain_prefixes(spark, block):
    """In blocks of one conversation and more; a third of all conversations are one, one is long."""
    draw, convs = random.Random(5), {}
    for c in range(240):
        convs[c] = [(draw.choice(["user", "tool"]), draw.choice(["a", "é🙂", "", "long text"])) for _ in range(draw.randrange(6))]
    for c in range(0, 240, 3):
        convs[c] = [("user", "hello"), ("tool", "x")]
    convs[1000] = [("user", "hello")] * 150
    convs[-5] = [("user", "hello")] * 149 + [("user", "bye")]
    rows = [(c, i or None, role, text or None, "x") for c, said in convs.items() for i, (role, text) in enumerate(said)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", None)], TURNS)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = trie_report(turns, ids, block)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.select(columns).collect()), key=repr) == _plain(convs)


def test_tries_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie_report(none).count() == 0
    (root,) = trie_report(none, spark.createDataFrame([(3,), (2,), (3,)], "conv_id long")).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves) == (2, 0, None, 2, 0, 1)
    assert root.ends_sha256 == sha256(b"2,3").hexdigest()
