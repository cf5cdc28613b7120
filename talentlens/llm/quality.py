"""A text quality grader: ordinal regression on hashed text.

Graded ratings are explained by one score a text, the sum of hashed weights, and by ordered
thresholds on it: P(grade > j) = sigmoid(score - threshold j). All grades share the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StructField, StructType

from talentlens.llm.words import MARKS, SPACES, Words, mix, text_batches

BUCKETS = 1 << 18
#: Labelled texts used to fit; those with the least hash of their id.
FIT_ROWS = 10_000
#: Least probability of the top grade for a text to be kept.
KEEP = 0.5
#: A feature as it leaves a task.
FEATURE = np.dtype([("bucket", "<i4"), ("value", "<f4")])
#: Step size of the weights. It is the same for all, so words of many texts learn before rare ones.
RATE = 3.0


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of each feature.

    Words count once each. The last two characters of what stands between white space count by
    their share, and so do the length of the text and how much its words repeat: noise marks and
    repetition show there.
    """
    words, tokens = Words(texts, MARKS), Words(texts, SPACES)
    doc, h = words.doc, words.hash
    once = np.unique(doc.astype("u8") << np.uint64(40) | h >> np.uint64(24))
    d1, h1 = (once >> np.uint64(40)).astype("i8"), mix(once & np.uint64((1 << 40) - 1))
    last = tokens.start + tokens.length - 1
    pair = tokens.data[last].astype("u8") * np.uint64(256) + tokens.data[np.maximum(last - 1, 0)]
    ends, n = np.unique(tokens.doc.astype("u8") << np.uint64(16) | pair, return_counts=True)
    d2 = (ends >> np.uint64(16)).astype("i8")
    share = n / np.maximum(tokens.count[d2], 1)
    every = np.arange(len(texts))
    distinct = np.bincount(d1, minlength=len(texts)) / np.maximum(words.count, 1)
    shape = np.stack([np.log2(tokens.count + 1).astype("u8") + np.uint64(100), (distinct * 10).astype("u8")])
    rows = [d1, d2, every, every]
    hashes = [h1, mix((ends & np.uint64(65535)) + np.uint64(1 << 20)), *mix(shape + np.uint64(1 << 21))]
    values = [np.full(len(d1), 0.5), 4 * share, np.full(len(texts), 0.5), np.full(len(texts), 0.5)]
    return np.concatenate(rows), (np.concatenate(hashes) % BUCKETS).astype("i8"), np.concatenate(values)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class Grader:
    """Weights by bucket and the thresholds between the grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """For each text and each grade above 0, the probability of that grade or a higher one."""
        doc, bucket, value = text_features(texts)
        score = np.bincount(doc, value * self.weights[bucket], minlength=len(texts))
        return _sigmoid(score[:, None] - self.thresholds)


def pack_features(texts: pa.Array) -> list[bytes]:
    """The features of each text, one for each bucket: 2 MB for the longest of texts."""
    doc, bucket, value = text_features(texts)
    cell, back = np.unique(doc * BUCKETS + bucket, return_inverse=True)
    packed = np.zeros(len(cell), FEATURE)
    packed["bucket"], packed["value"] = cell % BUCKETS, np.bincount(back, value, len(cell))
    edges = np.searchsorted(cell, np.arange(len(texts) + 1) * BUCKETS)
    return [packed[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]


def fit_grader(features: list[bytes], grades: np.ndarray, steps: int = 1000, penalty: float = 1e-4) -> Grader:
    """Fit to packed features by gradient steps on the log likelihood, some 500 rows a step.

    With no rows all texts get even odds for each step.
    """
    top = max(1, int(grades.max())) if len(grades) else 1
    share = [(np.sum(grades > j) + 0.5) / (len(grades) + 1) for j in range(top)]
    cuts = np.log(1 / np.array(share) - 1)
    weights = np.zeros(BUCKETS)
    if not len(grades):
        return Grader(weights, cuts)
    size = np.array([len(f) for f in features]) // FEATURE.itemsize
    packed = np.frombuffer(b"".join(features), FEATURE)
    bucket, value = packed["bucket"], packed["value"]
    cut_seen = np.full(top, 1e-6)
    n, draw = len(grades), np.random.default_rng(7)
    first = np.r_[0, np.cumsum(size)]
    parts = max(1, n // 500)
    for step in range(steps):
        if step % parts == 0:
            blocks = np.array_split(draw.permutation(n), parts)
        rows = blocks[step % parts]
        size = first[rows + 1] - first[rows]
        at = np.repeat(first[rows] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
        own, b, v = np.repeat(np.arange(len(rows)), size), bucket[at], value[at]
        score = np.bincount(own, v * weights[b], minlength=len(rows))
        edges = np.r_[-np.inf, cuts, np.inf]
        y = grades[rows]
        low, high = _sigmoid(score - edges[y]), _sigmoid(score - edges[y + 1])  # P(>= y), P(> y)
        slope = 1 - low - high  # of the log likelihood by the score
        used, back = np.unique(b, return_inverse=True)
        g = np.bincount(back, v * slope[own]) / len(rows) - penalty * weights[used]
        weights[used] += RATE * g
        p = np.maximum(low - high, 1e-9)
        g = np.array([
            np.sum(np.where(y == j, high * (1 - high) / p, 0) - np.where(y == j + 1, low * (1 - low) / p, 0))
            for j in range(top)
        ]) / len(rows)
        cut_seen += g * g
        cuts = np.maximum.accumulate(cuts + 0.1 * g / np.sqrt(cut_seen))
    return Grader(weights, cuts)


def labelled_sample(docs: DataFrame, grades: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id``, ``grade`` and ``text`` of the ``rows`` rated ids with the least hash.

    Each id gives one row: the least of its texts, so an id of many rows weighs no more than others,
    and the least of its grades where ratings differ.
    """
    rated = grades.where("grade is not null and doc_id is not null")
    chosen = rated.groupBy("doc_id").agg(F.min(F.col("grade").cast("int")).alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return picked.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))


def train_grader(docs: DataFrame, grades: DataFrame, rows: int = FIT_ROWS) -> Grader:
    """A grader from the ratings ``grades`` (doc_id, grade from 0) of ``docs``.

    Tasks make the features; only these come to the driver, of at most ``rows`` texts.
    """

    def pack(batches):
        for b in text_batches(batches, "text", 1_000_000):
            yield pa.record_batch([b.column("doc_id"), b.column("grade"), pa.array(pack_features(b.column("text")), pa.binary())], names)

    names = ["doc_id", "grade", "features"]
    sample = labelled_sample(docs, grades, rows)
    kind = StructType([*sample.schema.fields[:2], StructField("features", BinaryType())])
    got = sample.mapInArrow(pack, kind).toPandas().sort_values("doc_id")
    return fit_grader([bytes(f) for f in got["features"]], got["grade"].to_numpy("i8"))


def grade_texts(docs: DataFrame, grader: Grader, keep: float = KEEP) -> DataFrame:
    """``docs`` with ``expected_grade``, ``top_probability`` (of the highest grade) and ``kept``.

    Every row gets its grade, repeated rows the same; a null text is graded as an empty one.
    Columns of ``docs`` that have these names are replaced.
    """
    names = ("expected_grade", "top_probability", "kept")
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(grader)

    def grade(batches):
        for b in text_batches(batches, "text"):
            tails = shared.value.tails(b.column("text"))
            new = [pa.array(tails.sum(1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= keep)]
            yield pa.record_batch([*b.columns, *new], [*b.schema.names, *names])

    new = [StructField(names[0], DoubleType()), StructField(names[1], DoubleType()), StructField(names[2], BooleanType())]
    return docs.mapInArrow(grade, StructType([*docs.schema.fields, *new]))


def ratings(spark, data_dir: str) -> DataFrame:
    """Grades from the label table: 0 toxic, 1 poor, 2 good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).alias("grade"))


def document_grades(spark, data_dir: str) -> DataFrame:
    """Expected grade and probability of the top grade for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return grade_texts(docs, train_grader(docs, ratings(spark, data_dir))).drop("text")
