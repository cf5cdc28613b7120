"""Merkle manifest of a dataset: one root that stands for all rows, and a proof for each row.

A row's leaf is the SHA-256 of its fields. The leaves of a tree (here a language) stand in order;
every eight neighbours are hashed to a node of the next level, until one is left. The roots of the
trees are hashed to one root in the same way.

Trees are cut into superblocks of 8^4 leaves. A first pass reduces each to its top node, and the
tops, one row for 4,096, are treated like leaves of their own until each tree has one superblock.
Then the leaves of a superblock meet the nodes outside it that their proofs need, in one cogrouped
function that reduces the block again, joins both parts of each proof and folds it up to the root.
Only digests are shuffled, never texts, and no group is larger than a superblock.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.tables import materialize, number_rows

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FANOUT = 8
#: Levels of a superblock.
DEPTH = 4

PATH = "path array<struct<left:string,right:string>>"


def leaf_digest(fields: list[str], renamed: dict[str, str] | None = None):
    """SHA-256 of the fields, each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    parts = []
    for name in fields:
        value = F.col((renamed or {}).get(name, name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduce_block(digests: list[str], size: int, depth: int) -> list[list[str]]:
    """The levels of a superblock, from its nodes to its top, in a tree of ``size`` such nodes."""
    levels = [digests]
    while len(levels) <= depth if size > FANOUT**depth else len(levels[-1]) > 1:
        low = levels[-1]
        levels.append([_hash("".join(low[i : i + FANOUT])) for i in range(0, len(low), FANOUT)])
    return levels


def siblings(levels: list[list[str]], level: int, at: int) -> tuple[str, str]:
    """Digests left and right of a node in its run."""
    first = at - at % FANOUT
    return "".join(levels[level][first:at]), "".join(levels[level][at + 1 : first + FANOUT])


def fold(digest: str, path) -> str:
    """The root that a digest gives with the siblings on its way up."""
    for left, right in path:
        digest = _hash(left + digest + right)
    return digest


def _block(depth: int):
    return F.floor(F.col("position") / FANOUT**depth).alias("block")


def paths_to_root(nodes: DataFrame, depth: int = DEPTH) -> DataFrame:
    """For all ``nodes`` (tree, position, size, digest) the siblings on their way to the tree's root.

    Returns tree, position, path and top, the tree's root.
    """
    outer = outer_nodes(nodes, depth)

    def join(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        levels = reduce_block(block["digest"].tolist(), int(block["size"].iloc[0]), depth)
        above = [(p["left"], p["right"]) for p in outside["path"].iloc[0]]
        paths = [[siblings(levels, k, i // FANOUT**k) for k in range(len(levels) - 1)] + above for i in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "position": block["position"], "path": paths, "top": outside["top"].iloc[0]})

    blocks = nodes.select("tree", _block(depth), "position", "size", "digest").groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(join, f"tree string, position bigint, {PATH}, top string")


def outer_nodes(nodes: DataFrame, depth: int = DEPTH) -> DataFrame:
    """What the superblocks of ``nodes`` need from outside: tree, block, path from the block's top, and the tree's root, ``top``."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        size, first = int(block["size"].iloc[0]), block.iloc[0]
        top = reduce_block(block["digest"].tolist(), size, depth)[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["block"]], "size": [-(-size // FANOUT**depth)], "digest": [top]})

    blocks = nodes.select("tree", _block(depth), "position", "size", "digest").groupBy("tree", "block")
    tops = materialize(blocks.applyInPandas(reduce, "tree string, position bigint, size bigint, digest string"), "merkle-tops")
    if tops.where("size > 1").isEmpty():
        none = F.array().cast("array<struct<left:string,right:string>>")
        return tops.select("tree", F.col("position").alias("block"), none.alias("path"), F.col("digest").alias("top"))
    return materialize(paths_to_root(tops, depth), "merkle-paths").withColumnRenamed("position", "block")


def manifest(
    docs: DataFrame, tree: str = "lang", order: str = "doc_id", fields: list[str] = FIELDS,
    received: dict[str, str] | None = None, depth: int = DEPTH,
) -> DataFrame:
    """The manifest of ``docs``, and whether what a receiver got agrees with it.

    Returns a row for each document: ``order``, ``tree``, leaf, subroot (of its tree), root, proof_sha256
    (of all siblings up to the root, level by level and left to right), folded_root and verified.
    ``received`` names columns that hold fields as they arrived, such as ``{"text": "text_received"}``; the root is
    folded again from these and the proof. Null trees and ids come first; rows that share an id are
    ordered by leaf, repeated rows are leaves each. An empty table has an empty manifest.
    """
    leaf = leaf_digest(fields)
    leaves = docs.select(
        # With a mark before it, a null name is the empty string, which is the first one.
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("id"), leaf.alias("digest"),
        F.nullif(leaf_digest(fields, received), leaf).alias("other") if received else F.lit(None).cast("string").alias("other"),
        F.monotonically_increasing_id().alias("row"),  # repeated rows may lie in different slices
    )
    nodes = number_rows(materialize(leaves, "merkle-leaves"), "tree", ["id", "digest", "row"])
    outer = outer_nodes(nodes, depth)
    roots = outer.groupBy("tree").agg(F.first("top").alias("digest")).select(F.lit("").alias("all"), "tree", "digest")
    numbered = materialize(number_rows(roots, "all", ["tree"]), "merkle-roots")
    upper = paths_to_root(numbered.select(F.col("all").alias("tree"), "position", "size", "digest"), depth)
    last = numbered.join(upper.select("position", F.col("path").alias("last"), F.col("top").alias("root")), "position")
    outer = outer.join(materialize(last.select("tree", "last", "root"), "merkle-roots"), "tree").select(
        "tree", "block", F.concat("path", "last").alias("path"), "top", "root"
    )

    def finish(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        block, outside = block.sort_values("position"), outside.iloc[0]
        levels = reduce_block(block["digest"].tolist(), int(block["size"].iloc[0]), depth)
        above = [(p["left"], p["right"]) for p in outside["path"]]
        proofs, folded = [], []
        for i, (own, other) in enumerate(zip(block["digest"], block["other"], strict=True)):
            path = [siblings(levels, k, i // FANOUT**k) for k in range(len(levels) - 1)] + above
            proofs.append(_hash("".join(left + right for left, right in path)))
            folded.append(fold(other or own, path))
        out = block[["id", "tree", "digest"]].assign(subroot=outside["top"], root=outside["root"], proof=proofs, folded=folded)
        return out.assign(verified=out["folded"] == out["root"])

    kind = docs.schema[order].dataType.simpleString()
    blocks = nodes.select("tree", _block(depth), "position", "size", "id", "digest", "other").groupBy("tree", "block")
    done = blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(
        finish, f"id {kind}, tree string, digest string, subroot string, root string, proof string, folded string, verified boolean"
    )
    return done.select(
        F.col("id").alias(order), F.col("digest").alias("leaf"), "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), "verified", F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias(tree),
    )
