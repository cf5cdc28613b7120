"""Prefix trie of conversations: what their first turns have in common, and what sharing would save.

A node stands for the conversations that begin with the same turns. The trie is found from its
leaves by truncation: at the greatest depth, conversations that end there are grouped; then each
group loses its last turn, conversations that end one turn earlier join in, and all are grouped
again, down to the root. A node is found and its sums are complete at the same moment.

Conversations are sorted by the digests of their turns, so a subtree is a stretch of them, and are
peeled in blocks of bounded size. Only nodes on the way to the first and last conversation of a
block can go on in another one. These few are added up between blocks and peeled last.
"""

from __future__ import annotations

from hashlib import md5, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.tables import materialize

#: Turns of a block; a longer conversation is a block of its own.
BLOCK = 500_000

NODES, OPEN, ENDS = range(3)
_LONGS = ["depth", "conv_id", "other", "n_convs", "n_children", "n_leaves", "saved_tokens", "chars"]
_FOUND = ", ".join(["kind int", *[f"{c} bigint" for c in _LONGS], "key string", "parent_key string"])


def shared_turns(lengths: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """How many first turns each conversation has in common with the one before it; -1 for the first."""
    first = np.cumsum(lengths) - lengths
    size = np.minimum(lengths[:-1], lengths[1:]) + 1  # one more, which never agrees
    edge = np.cumsum(size) - size
    at = np.arange(size.sum()) - np.repeat(edge, size)
    last = at == np.repeat(size - 1, size)
    one, other = (np.where(last, 0, np.repeat(x, size) + at) for x in (first[:-1], first[1:]))
    same = ~last & (digests[one] == digests[other]).all(1) if len(digests) else ~last
    return np.r_[-1, np.minimum.reduceat(np.where(same, at.max() + 1, at), edge)] if len(size) else np.array([-1])


def _keys(path: bytes) -> list[str]:
    """A name for each of the nodes from the root to the end of ``path``."""
    state, keys = md5(), []
    for k in range(0, len(path) + 16, 16):
        keys.append(state.hexdigest())
        state.update(path[k : k + 16])
    return keys


def peel(ids: np.ndarray, paths: list[bytes], chars: np.ndarray) -> pd.DataFrame:
    """Nodes of a block of conversations, which come sorted by path and id; ``chars``: of all their turns.

    Open nodes, which may go on in other blocks, lack what their open children add. A node or end
    whose node (or parent) is open has the key of that node instead of its id.
    """
    lengths = np.array([len(p) // 16 for p in paths])
    first = np.cumsum(lengths) - lengths
    shared = shared_turns(lengths, np.frombuffer(b"".join(paths), "u8").reshape(-1, 2))
    edges = _keys(paths[0]), _keys(paths[-1])
    by = np.argsort(lengths, kind="stable")
    bounds = np.searchsorted(lengths[by], np.arange(lengths.max() + 2))
    n, least = np.ones(len(ids), "i8"), ids.copy()
    children, leaves, saved = (np.zeros(len(ids), "i8") for _ in range(3))  # what goes to the parent
    live, waiting, found = np.zeros(0, "i8"), None, []
    for depth in range(int(lengths.max()), -1, -1):
        ended = by[bounds[depth] : bounds[depth + 1]]
        survivors, live = live, np.sort(np.r_[live, ended])
        new = shared[live] < depth
        new[0] = True
        start, group = np.flatnonzero(new), np.cumsum(new) - 1
        top = live[start]
        count, smallest = np.add.reduceat(n[live], start), np.minimum.reduceat(least[live], start)
        kids, tips, sums = (np.add.reduceat(x[live], start) for x in (children, leaves, saved))
        key = np.full(len(top), None, object)
        if lengths[-1] >= depth:
            key[-1] = edges[1][depth]
        if lengths[0] >= depth:
            key[0] = edges[0][depth]
        closed = np.array([k is None for k in key], bool)
        own = chars[first[top] + depth - 1] if depth else np.zeros(len(top), "i8")
        tips = np.where(closed & (kids == 0), 1, tips)
        sums = np.where(closed, sums + (count - 1) * own, sums)

        def led_to(positions, key=key, smallest=smallest, group=group, live=live):
            """Id and key, one of which is null, of the nodes at these positions."""
            at = group[np.searchsorted(live, positions)]
            return np.where(closed[at], smallest[at], -1), key[at]

        if waiting is not None:
            other, above = led_to(survivors)
            inner = waiting["kind"] == NODES
            found.append(waiting.assign(other=other, key=np.where(inner, above, waiting["key"]), parent_key=np.where(inner, None, above)))
        if len(ended):
            other, above = led_to(ended)
            found.append(pd.DataFrame({"kind": ENDS, "depth": depth, "conv_id": ids[ended], "other": other, "key": above}))
        waiting = pd.DataFrame(
            {
                "kind": np.where(closed, NODES, OPEN), "depth": depth, "conv_id": smallest, "n_convs": count,
                "n_children": kids, "n_leaves": tips, "saved_tokens": sums, "chars": own, "key": key,
            }
        )
        n[top], least[top] = count, smallest
        children[top], leaves[top], saved[top] = closed, np.where(closed, tips, 0), np.where(closed, sums, 0)
        live = top
    found.append(waiting.assign(other=-1, parent_key=None))
    return pd.concat(found, ignore_index=True).reindex(columns=["kind", *_LONGS, "key", "parent_key"])


def _blocks(batches, turns: int):
    """Conversations in blocks of about ``turns`` turns."""
    held, size = [], 0
    for b in batches:
        for row in zip(*(c.to_pylist() for c in b.columns), strict=True):
            if held and size + len(row[2]) > turns:
                yield held
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield held


def join_open(nodes: pd.DataFrame) -> pd.DataFrame:
    """Peel the open nodes, each now one row: their open children are added, deepest first."""
    nodes = nodes.sort_values("depth", ignore_index=True)
    parent = pd.Index(nodes["key"]).get_indexer(nodes["parent_key"])  # -1 for the root, which comes first
    depth = nodes["depth"].to_numpy()
    children, leaves, saved = (nodes[c].to_numpy("i8").copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    np.add.at(children, parent[1:], 1)
    saved += (nodes["n_convs"].to_numpy() - 1) * nodes["chars"].to_numpy()
    leaves[children == 0] = 1
    bounds = np.searchsorted(depth, np.arange(depth[-1] + 2))
    for d in range(int(depth[-1]), 0, -1):
        level = slice(bounds[d], bounds[d + 1])
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = nodes["conv_id"].to_numpy()[parent].astype(object)
    above[0] = None
    return nodes[["key", "conv_id", "depth", "n_convs"]].assign(
        parent_conv_id=pd.array(above, "Int64"), n_children=children, n_leaves=leaves, saved_tokens=saved
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of ``turns`` (conv_id, turn, role, text), and where conversations end.

    Nodes: conv_id (the smallest member, which names a node together with its depth), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (summed over the subtree: the characters of
    a node's last text for each conversation after the first). Ends: a row for each conversation
    with its ``member`` id and the node's conv_id and depth.

    Turns stand by number, nulls first, and those with one number by what they say; repeated rows
    are turns each. A null role or text is empty. Turns without conv_id belong to no conversation.
    Ids in ``conversations`` that have no turns end at the root. Without any conversation there is no node.
    A conversation's digests, 20 bytes a turn, must fit a row; its texts need not.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    said = F.struct(F.col("turn"), digest.alias("digest"), F.length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), said.alias("said"))
    if conversations is not None:
        kind = rows.schema["said"].dataType
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).cast(kind).alias("said")))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.select(F.unhex(F.array_join("said.digest", "")).alias("path"), "conv_id", F.col("said.chars").alias("chars"))
    whole = materialize(whole, "prefix-paths")
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = whole.repartitionByRange(slices, "path", "conv_id").sortWithinPartitions("path", "conv_id")

    kinds = pa.schema([("kind", pa.int32()), *((c, pa.int64()) for c in _LONGS), ("key", pa.string()), ("parent_key", pa.string())])

    def run(batches):
        for held in _blocks(batches, block):
            paths, ids, chars = zip(*held, strict=True)
            got = peel(np.array(ids, "i8"), list(paths), np.array([c for own in chars for c in own], "i8"))
            yield pa.RecordBatch.from_pandas(got, schema=kinds, preserve_index=False)

    found = materialize(placed.mapInArrow(run, _FOUND), "prefix-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    opened = found.where(F.col("kind") == OPEN).groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"), *sums
    )
    # The paths to the first and last conversation of each block: a few nodes for half a million turns.
    opened = materialize(
        opened.groupBy().applyInPandas(
            join_open, "key string, conv_id bigint, depth bigint, n_convs bigint, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
        ),
        "prefix-open",
    )
    names = opened.select("key", F.col("conv_id").alias("named"))
    resolved = found.where(F.col("kind") != OPEN).join(names, "key", "left").withColumn("other", F.coalesce("named", "other"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = resolved.where(F.col("kind") == NODES).withColumn("parent_conv_id", F.col("other")).select(columns).unionByName(opened.select(columns))
    ends = resolved.where(F.col("kind") == ENDS).select(F.col("conv_id").alias("member"), F.col("other").alias("conv_id"), "depth")
    return nodes, ends


def digest_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas: conv_id, depth, ends_sha256.

    Ids are joined where they lie sorted, then the pieces of a node are hashed one after another, so
    a node where many conversations end takes no more memory than others.
    """
    order = ["conv_id", "depth", "member"]
    slices = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join(batches):
        for b in batches:
            rows = b.to_pandas()
            pieces = rows.astype({"member": str}).groupby(["conv_id", "depth"], sort=False)["member"].agg(",".join).reset_index(name="ids")
            pieces["member"] = rows.groupby(["conv_id", "depth"], sort=False)["member"].first().to_numpy()
            yield pa.RecordBatch.from_pandas(pieces[[*order, "ids"]], preserve_index=False)

    def digest(batches):
        node, state = None, sha256()
        for b in batches:
            done = []
            for conv, depth, ids in zip(*(b.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
                if node == (conv, depth):
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv, depth), sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in done], schema=kind)
        if node is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, state.hexdigest()), strict=True))], schema=kind)

    names = ["conv_id", "depth", "ends_sha256"]
    kind = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    placed = materialize(ends.select(order), "prefix-ends").repartitionByRange(slices, *order).sortWithinPartitions(*order)
    pieces = placed.mapInArrow(join, "conv_id bigint, depth bigint, member bigint, ids string")
    sorted_pieces = pieces.repartition("conv_id", "depth").sortWithinPartitions(*order)
    return sorted_pieces.mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """All nodes, each with the digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations, block)
    none = F.lit(sha256(b"").hexdigest())
    return nodes.join(digest_members(ends), ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
