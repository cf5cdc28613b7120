"""Trees and forests of large tables, grown level by level from sums over binned rows.

Spark ML keeps an object for each row, and each task's sums for every node of all trees of a fit, which
fills memory and then disks as the table grows. Here the table is stored once as a few small numbers a row.
Each pass over it adds up ratings by node and bin for as many trees as have room; Spark brings a node's sums
together, and its best split is chosen there. Only the splits reach the driver. Splits are chosen as in Spark
ML: among all features, by squared error, with categories in the order of their mean. The result is a
Spark ML model.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.session import materialize

#: Sums that a task keeps for one pass, 12 bytes each once they are shuffled.
SUMS_AT_ONCE = 2_500_000
#: Rows that a task adds up together, rows that thresholds are chosen from, and most bins of a number.
ROWS_AT_ONCE, SAMPLE, MOST_BINS = 100_000, 100_000, 512

_SUMS = "tree int, node int, part int, n double, total double, squares double, counts binary, sums binary"
_SPLITS = "tree int, node int, n double, total double, squares double, feature int, cut int, gain double, left binary"


@dataclass(frozen=True)
class Binned:
    """Rows as bin numbers ``b0``, ``b1`` ... with ``y``, the label less ``mean``, and ``id``."""

    rows: DataFrame
    mean: float
    thresholds: list[np.ndarray | None]  # of each number; None for a category
    sizes: list[int]


def _thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Midpoints between neighbouring values that part ``values`` into at most ``bins`` of like size."""
    distinct, counts = np.unique(values, return_counts=True)
    last = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        last = np.unique(np.searchsorted(np.cumsum(counts), np.arange(1, bins) * len(values) / bins))
        last = last[last < len(distinct) - 1]
    return distinct[last] / 2 + distinct[last + 1] / 2


def bin_rows(rows: DataFrame, features: str, label: str, categories: dict[int, int], bins: int) -> Binned:
    """``rows`` for ``grow``; ``categories`` has the number of values of each feature that is a category index.

    Samples of the trees depend on a row's place, so rows should be in partitions and an order that repeat.
    """
    arrays = rows.select(vector_to_array(features).alias("x"), F.col(label).alias("y"))
    n, mean = arrays.agg(F.count(F.lit(1)), F.avg("y")).first()
    some = arrays.sample(min(1.0, SAMPLE / n), seed=1).select("x").toArrow()["x"].combine_chunks()
    some = some.flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1)
    found = [None if f in categories else _thresholds(some[:, f], min(bins, MOST_BINS)) for f in range(some.shape[1])]

    def to_bins(batches):
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(found))
            each = [x[:, f] if t is None else np.searchsorted(t, x[:, f]) for f, t in enumerate(found)]
            columns = [pa.array(b.astype(np.int32)) for b in each]
            y = pa.array(batch["y"].to_numpy(zero_copy_only=False) - mean)
            yield pa.RecordBatch.from_arrays([batch["id"], y, *columns], ["id", "y", *[f"b{f}" for f in range(len(found))]])

    schema = ", ".join(["id long", "y double", *[f"b{f} int" for f in range(len(found))]])
    binned = arrays.withColumn("id", F.monotonically_increasing_id()).mapInArrow(to_bins, schema)
    sizes = [categories[f] if t is None else len(t) + 1 for f, t in enumerate(found)]
    return Binned(materialize(binned), mean, found, sizes)


def _copies(ids: np.ndarray, seed: int, trees) -> Iterator[tuple[int, np.ndarray]]:
    """Each tree with how often it draws each row: Poisson numbers of mean 1, four trees from one hash."""
    chances = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))
    table = np.searchsorted(chances, (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)
    for four, some in groupby(trees, lambda t: t // 4):
        h = ids.astype(np.uint64) + np.uint64((seed * 1_000_003 + four + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        draws = (h ^ (h >> np.uint64(31))).view(np.uint16).reshape(-1, 4)
        for t in some:
            yield t, table[draws[:, t % 4]]


def _add_up(binned: Binned, trees: dict[int, tuple], level: int, seed: int | None, last: bool) -> DataFrame:
    """Each task's sums for the nodes of ``trees`` at ``level``; of the ``last`` level only those of whole nodes.

    ``trees`` has the feature of each node above and the bins that go left. Node n has the children 2n and 2n + 1.
    """
    sizes, nodes = binned.sizes, 2**level
    ends = np.cumsum([0, *sizes])

    def nodes_of(x, feature, left):
        at = np.ones(x.shape[1], np.int64)
        if level:
            width = left.shape[1]
            number = np.arange(len(feature))[:, None]
            child = np.where(feature[:, None] < 0, 0, 2 * number + ~left).ravel()  # rows of a leaf go to node 0 and stay
            place = np.arange(x.shape[1])
            for _ in range(level):
                at = child[at * width + x[np.maximum(feature, 0)[at], place]]
        return at

    def run(batches):
        from pyspark import TaskContext

        whole = {t: np.zeros((3, nodes)) for t in trees}
        sums = {t: np.zeros((2, nodes, 0 if last else ends[-1])) for t in trees}

        def add(held):
            table = pa.Table.from_batches(held)
            ids, y = table["id"].to_numpy(), table["y"].to_numpy()
            x = np.stack([table[f"b{f}"].to_numpy() for f in range(len(sizes))]).astype(np.int64)
            every = ((t, np.ones(len(ids), np.uint8)) for t in trees)
            for t, n in every if seed is None else _copies(ids, seed, trees):
                drawn = np.flatnonzero(n)
                own = x[:, drawn]
                at = nodes_of(own, *trees[t])
                if level and not at.all():
                    drawn, own, at = drawn[at > 0], own[:, at > 0], at[at > 0]
                at, weight = at - nodes, n[drawn].astype(float)
                value = weight * y[drawn]
                for i, w in enumerate((weight, value, value * y[drawn])):
                    whole[t][i] += np.bincount(at, w, nodes)
                for f, size in enumerate([] if last else sizes):
                    key = at * size + own[f]
                    for i, w in enumerate((weight, value)):
                        sums[t][i, :, ends[f]:ends[f + 1]] += np.bincount(key, w, nodes * size).reshape(nodes, size)

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= ROWS_AT_ONCE:
                add(held)
                held, rows = [], 0
        if rows:
            add(held)
        part = TaskContext.get().partitionId()
        for t in trees:
            some = np.flatnonzero(whole[t][0])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(some), t, np.int32)), pa.array((some + nodes).astype(np.int32)),
                pa.array(np.full(len(some), part, np.int32)), *[pa.array(w[some]) for w in whole[t]],
                pa.array([sums[t][0, i].astype(np.int32).tobytes() for i in some], pa.binary()),
                pa.array([sums[t][1, i].tobytes() for i in some], pa.binary()),
            ], ["tree", "node", "part", "n", "total", "squares", "counts", "sums"])

    return binned.rows.mapInArrow(run, _SUMS)


def best_split(counts: np.ndarray, sums: np.ndarray, thresholds: list, sizes: list[int]) -> tuple[int, int, float, np.ndarray]:
    """Feature, last bin on the left, gain and the bins that go left; the feature is -1 where no split gains."""
    best, start = (-1, -1, 0.0, np.zeros(0, bool)), 0
    n, total = counts[:sizes[0]].sum(), sums[:sizes[0]].sum()
    for f, size in enumerate(sizes):
        c, s = counts[start:start + size], sums[start:start + size]
        start += size
        order = np.arange(size)
        if thresholds[f] is None:
            order = np.flatnonzero(c)
            order = order[np.argsort(s[order] / c[order], kind="stable")]
        c, s = np.cumsum(c[order])[:-1], np.cumsum(s[order])[:-1]
        inside = np.flatnonzero((c > 0) & (c < n))
        if len(inside):
            c, s = c[inside], s[inside]
            gains = (s * s / c + (total - s) ** 2 / (n - c) - total * total / n) / n
            i = int(np.argmax(gains))
            if gains[i] > best[2]:
                left = np.zeros(max(sizes), bool)
                left[order[:inside[i] + 1]] = True
                best = (f, int(inside[i]), float(gains[i]), left)
    return best


def _choose(binned: Binned, sums: DataFrame) -> DataFrame:
    """The whole sums and the best split of every node."""
    thresholds, sizes = binned.thresholds, binned.sizes

    def parts_of_nodes(batches):
        for batch in batches:
            numbers = zip(*[batch[c].to_pylist() for c in ("tree", "node", "n", "total", "squares")])
            for (tree, node, *whole), counts, sums in zip(numbers, batch["counts"], batch["sums"]):
                yield (tree, node), np.array(whole), np.frombuffer(counts.as_buffer(), np.int32), np.frombuffer(sums.as_buffer())

    def choose(batches):
        found = []
        for key, parts in groupby(parts_of_nodes(batches), itemgetter(0)):
            whole, counts, sums = (0.0, 0.0, 0.0)
            for _, w, c, s in parts:
                whole, counts, sums = whole + w, counts + c, sums + s
            n, total, squares = whole.tolist()
            split = (-1, -1, 0.0, np.zeros(0, bool))
            if len(counts) and squares / n - (total / n) ** 2 > 1e-14 * squares / n:
                split = best_split(counts, sums, thresholds, sizes)
            found.append((*key, n, total, squares, *split[:3], np.packbits(split[3]).tobytes()))
        if found:
            types = [pa.int32(), pa.int32(), *[pa.float64()] * 3, pa.int32(), pa.int32(), pa.float64(), pa.binary()]
            names = ["tree", "node", "n", "total", "squares", "feature", "cut", "gain", "left"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    # A node's parts are added up in the same order, and so with the same result, each time.
    return sums.repartition("tree", "node").sortWithinPartitions("tree", "node", "part").mapInArrow(choose, _SPLITS)


def _java_trees(binned: Binned, nodes: dict[tuple[int, int], tuple], trees: int) -> list:
    """The root of each tree as Spark ML's own nodes, made from the leaves up."""
    spark, mean = binned.rows.sparkSession, binned.mean
    sc, gateway = spark.sparkContext, spark.sparkContext._gateway
    ml, calculator = sc._jvm.org.apache.spark.ml.tree, sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    made = {}
    keys = sorted(nodes, key=lambda k: -k[1])
    stats = [Vectors.dense(r.n, r.total + r.n * mean, r.squares + 2 * mean * r.total + r.n * mean**2) for r in map(nodes.get, keys)]
    for key, stat in zip(keys, _py2java(sc, stats)):
        tree, node = key
        r = nodes[key]
        own = calculator(stat.values(), int(r.n))
        prediction, impurity = mean + r.total / r.n, max(0.0, r.squares / r.n - (r.total / r.n) ** 2)
        if r.feature < 0:
            made[key] = ml.LeafNode(prediction, impurity, own)
            continue
        cuts, size = binned.thresholds[r.feature], binned.sizes[r.feature]
        if cuts is None:
            left = np.flatnonzero(np.unpackbits(np.frombuffer(r.left, np.uint8))[:size])
            array = _py2java(sc, Vectors.dense(left.astype(float))).values()
            split = ml.CategoricalSplit(r.feature, array, size)
        else:
            split = ml.ContinuousSplit(r.feature, float(cuts[r.cut]))
        children = made.pop((tree, 2 * node)), made.pop((tree, 2 * node + 1))
        made[key] = ml.InternalNode(prediction, impurity, r.gain, *children, split, own)
    return [made[t, 1] for t in range(trees)]


def grow(estimator, binned: Binned):
    """The model that ``estimator``, a Spark ML tree or forest, describes, from ``binned`` rows.

    Each tree of a forest learns from a sample of its own, which its number, the seed and a row's ``id`` decide.
    """
    forest = hasattr(estimator, "getNumTrees")
    trees, depth = estimator.getNumTrees() if forest else 1, estimator.getMaxDepth()
    width, jvm, nodes = max(binned.sizes), binned.rows.sparkSession._jvm, {}
    feature = np.full((trees, 2**depth), -1)
    left = np.zeros((trees, 2**depth, -(-width // 8)), np.uint8)
    growing, kept = list(range(trees)), 0
    for level in range(depth + 1):
        last = level == depth
        size = max(1, SUMS_AT_ONCE // (2**level * (3 if last else sum(binned.sizes))))
        for some in (growing[i:i + size] for i in range(0, len(growing), size)):
            above = {t: (feature[t, :2**level], np.unpackbits(left[t, :2**level], axis=1)[:, :width].astype(bool)) for t in some}
            for r in _choose(binned, _add_up(binned, above, level, estimator.getSeed() if forest else None, last)).collect():
                nodes[r.tree, r.node] = r
                if r.feature >= 0:
                    feature[r.tree, r.node] = r.feature
                    left[r.tree, r.node] = np.frombuffer(r.left, np.uint8)
            kept += len(some) * 2**level * sum(binned.sizes)
            if kept >= SUMS_AT_ONCE // 2:
                gc.collect()
                jvm.System.gc()  # Spark deletes the files of a shuffle when nothing refers to it any more
                kept = 0
        growing = [t for t in growing if (feature[t, 2**level:2 ** (level + 1)] >= 0).any()]
        if not growing:
            break
    regression, features = jvm.org.apache.spark.ml.regression, len(binned.sizes)
    made = [regression.DecisionTreeRegressionModel(root, features) for root in _java_trees(binned, nodes, trees)]
    if forest:
        array = binned.rows.sparkSession.sparkContext._gateway.new_array(regression.DecisionTreeRegressionModel, trees)
        for i, tree in enumerate(made):
            array[i] = tree
        model = RandomForestRegressionModel(regression.RandomForestRegressionModel(estimator.uid, array, features))
    else:
        model = DecisionTreeRegressionModel(made[0])
    model = estimator._copyValues(model)
    model._transfer_params_to_java()
    return model
