"""The manifest against one that hashes all leaves in order, level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest

from talentlens.llm.merkle import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, digest string, got string"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(row, text) -> str:
    fields = [row[0], row[1], row[2], row[3], text]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each node the digests left and right of it at every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            first = i - i % 8
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
        at = [i // 8 for i in at]
        nodes = [_hash("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def _expected(rows) -> list[tuple]:
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, _leaf(r, r[4]), _leaf(r, r[6])))
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: _tree([leaf for *_, leaf, _ in sorted(trees[t])]) for t in order}
    root, upper = _tree([built[t][0] for t in order])
    out = []
    for t, last in zip(order, upper, strict=True):
        for (known, i, leaf, got), path in zip(sorted(trees[t]), built[t][1], strict=True):
            folded = got
            for left, right in path + last:
                folded = _hash(left + folded + right)
            proof = _hash("".join(a + b for a, b in path + last))
            out.append((i if known else None, leaf, built[t][0], root, proof, folded, folded == root, t))
    return sorted(out, key=repr)


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_manifest_equals_plain_hashing(spark, depth):
    """With superblocks of one, two and four levels; one tree has most rows, one a single row."""
    langs = ["en"] * 9 + ["de", None, "é", ""]
    rows = [(i, "s", langs[i % 13], None if i % 5 else i, f"Text é {i}", "x", f"Text é {i}" if i % 3 else "other") for i in range(700)]
    rows += [(7, None, "en", 1, None, "x", None), (None, None, None, None, None, None, None), (None, "s", "en", 0, "", "x", "")]
    rows += [rows[3]] * 20 + [(9000, "s", "one", 1, "alone", "x", "alone")]
    got = manifest(spark.createDataFrame(rows, DOCS), received={"text": "got"}, depth=depth)
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(rows)


def test_small_and_empty_manifests(spark):
    row = (1, "s", "en", 3, "abc", None, "abc")
    (got,) = manifest(spark.createDataFrame([row], DOCS)).collect()
    assert got.leaf == got.subroot == got.root == got.folded_root == _leaf(row, "abc") and got.verified
    assert got.proof_sha256 == _hash("")
    assert manifest(spark.createDataFrame([], DOCS)).count() == 0
