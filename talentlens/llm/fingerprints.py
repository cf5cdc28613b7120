"""Document fingerprints by randomised edit embedding.

A pointer walks over the characters of a text; at each step a coin that all texts share, tossed
for the step and the character under the pointer, says whether it moves on. Where two texts have a
small edit distance, their pointers soon meet again and see the same characters at the same steps,
so edit distance becomes Hamming distance. The fingerprint keeps what is seen at evenly spaced
steps. Documents whose fingerprints agree on a band of randomly chosen samples are candidates, and
those whose fingerprints are then found alike share a class.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.components import components
from talentlens.llm.near import band_tiles, chained
from talentlens.llm.tables import materialize
from talentlens.llm.words import mix, text_batches

#: Most samples of a fingerprint, two hexadecimal digits each; a text of any length has over half.
SAMPLES = 128
COINS = 4096
#: Samples of each band and bands; fingerprints that agree on one are compared. At the least likeness
#: 99 % of all pairs do.
BAND_SAMPLES, BANDS = 5, 12
LIKENESS = 0.8

_COINS = np.random.default_rng(11).integers(0, 2, (COINS, 256)).astype("i8")
_COINS[:, 0] = 0  # the mark after a text holds the pointer
_SPREAD = np.random.default_rng(12).permutation(256).astype("u1")


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text: log2 of the steps between two samples, a colon, the samples.

    All texts are walked at the same time, a step for all of them after another.
    """
    sizes = np.array([len(t) for t in texts], "i8")
    order = np.argsort(-sizes, kind="stable")
    n = sizes[order]
    at = np.r_[0, np.cumsum(n + 1)[:-1]].astype("i8")
    seen = np.zeros(int(n.sum()) + len(n) + 1, "u1")
    for k, i in enumerate(order.tolist()):  # one text at a time: code points take four bytes
        raw = np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), "<u4")
        seen[at[k] : at[k] + n[k]] = (raw * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(255) + np.uint32(1)
    # What a sample holds depends on the character and the next one, so few agree by chance.
    pairs = _SPREAD[seen[:-1]] ^ (seen[1:] * np.uint8(167))
    level = np.maximum(0, np.ceil(np.log2(np.maximum(2 * n + 64, 1) / SAMPLES))).astype("i8")
    out = np.zeros((len(texts), SAMPLES), "u1")
    taken = np.zeros(len(texts), "i8")
    live, step = int(np.count_nonzero(n)), 0
    from_level = np.searchsorted(-level, -np.arange(64))  # first text of each level or a lower one
    pos = at.copy()
    while live:
        p = pos[:live]
        low = (step & -step).bit_length() - 1 if step else 63
        first = int(from_level[min(low, 63)])
        if first < live:
            slot = step >> level[first:live]
            rows = np.flatnonzero((slot < SAMPLES) & (seen[p[first:]] > 0)) + first
            out[rows, slot[rows - first]] = pairs[p[rows]]
            taken[rows] = slot[rows - first] + 1
        p += _COINS[step % COINS][seen[p]]
        step += 1
        if step % 64 == 0:  # the shortest texts come last and end first
            running = np.flatnonzero(seen[p])
            live = int(running[-1]) + 1 if len(running) else 0
    result = [""] * len(texts)
    for k, i in enumerate(order.tolist()):
        result[i] = f"{level[k]}:{out[k, : taken[k]].tobytes().hex()}"
    return result


def likeness(one: str, other: str) -> float:
    """Share of equal samples at the steps that both have, over the longer text's; 1 if equal."""
    if one == other:
        return 1.0
    (a, x), (b, y) = (f.split(":") for f in (one, other))
    x, y = np.frombuffer(bytes.fromhex(x), "u1"), np.frombuffer(bytes.fromhex(y), "u1")
    top = max(int(a), int(b))
    x, y = x[:: 1 << (top - int(a))], y[:: 1 << (top - int(b))]
    both = min(len(x), len(y))
    return float(np.count_nonzero(x[:both] == y[:both]) / max(len(x), len(y), 1))


def with_next(docs: DataFrame, groups: DataFrame | None = None) -> tuple[DataFrame, int]:
    """``docs`` (doc_id, text) dealt into ranges of ids and sorted, so that each row's next one, by
    descending doc_id, follows it. The last row of a range is followed by a copy (``lent``) of the
    first row of the next range; after the last row of all comes the first. Rows of ``groups`` (doc_id,
    key, class_id) stand right before the documents with that id.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.where("doc_id is not null").approxQuantile("doc_id", [k / n for k in range(1, n)], 0.2 / n)))
    above = F.array(*[F.lit(c) for c in cuts]).cast("array<double>")
    part = F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(
        F.size(F.filter(above, lambda c: c > F.col("doc_id")))
    )
    placed = docs.withColumn("part", part)
    heads = sorted(
        (r.part, r.doc_id) for r in placed.groupBy("part").agg(F.max("doc_id").alias("doc_id")).collect()
    )  # one id for each range
    parts = [p for p, _ in heads]
    before = {p: parts[k - 1] for k, p in enumerate(parts)}
    ids = docs.sparkSession.createDataFrame([(before[p], p, i) for p, i in heads], "lender int, p int, i bigint")
    lent = (
        placed.join(F.broadcast(ids), (F.col("part") == F.col("p")) & F.col("doc_id").eqNullSafe(F.col("i")))
        .groupBy("lender").agg(F.min("text").alias("text"))
        .select(F.lit(None).cast("bigint").alias("doc_id"), "text", F.col("lender").alias("part"), F.lit(1).alias("lent"))
    )
    rows = placed.select("doc_id", "text", "part", F.lit(0).alias("lent")).unionByName(lent)
    rows = rows.select("*", F.lit(None).cast("binary").alias("key"), F.lit(None).cast("bigint").alias("class_id"))
    if groups is not None:
        rows = rows.unionByName(groups.select("*", F.lit(None).cast("string").alias("text"), part.alias("part"), F.lit(0).alias("lent")))
    order = ["part", "lent", F.desc_nulls_last("doc_id"), F.col("key").isNull(), "text"]
    return rows.repartition(n, "part").sortWithinPartitions(*order), n


def _marks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Levels, samples (one row a fingerprint, zeros after the last) and their numbers."""
    parts = [m.split(":") for m in column.to_pylist()]
    samples, size = np.zeros((len(parts), SAMPLES), "u1"), np.zeros(len(parts), "i8")
    for i, (_, digits) in enumerate(parts):
        size[i] = len(digits) // 2
        samples[i, : size[i]] = np.frombuffer(bytes.fromhex(digits), "u1")
    return np.array([int(level) for level, _ in parts], "i8"), samples, size


def likenesses(a: pa.Array, b: pa.Array) -> np.ndarray:
    """``likeness`` of each fingerprint in ``a`` to each in ``b``."""
    out = np.zeros((len(a), len(b)))
    (la, xa, na), (lb, xb, nb) = _marks(a), _marks(b)
    for i in np.unique(la):
        for j in np.unique(lb):
            p, q, top = np.flatnonzero(la == i), np.flatnonzero(lb == j), max(i, j)
            up, down = 1 << int(top - i), 1 << int(top - j)
            x, y, n, m = xa[p, ::up], xb[q, ::down], -(-na[p] // up), -(-nb[q] // down)
            width = min(x.shape[1], y.shape[1])
            both = np.arange(width) < np.minimum(n[:, None], m)[:, :, None]
            same = ((x[:, None, :width] == y[None, :, :width]) & both).sum(2)
            out[np.ix_(p, q)] = same / np.maximum(1, np.maximum(n[:, None], m))
    return out


def _bands(batches):
    """A row for each band of each fingerprint. One whose text is nearly long enough for the next level has
    bands of that level, too, where it meets texts that are a little longer."""
    picks = np.array([np.random.default_rng(k).choice(SAMPLES // 2, BAND_SAMPLES, replace=False) for k in range(BANDS)])
    for b in batches:
        level, samples, size = _marks(b.column("fingerprint"))
        keys, bands, values = [], [], []
        for up in (0, 1):
            rows = np.flatnonzero(size >= LIKENESS * SAMPLES) if up else np.arange(len(size))
            x = np.pad(samples[rows, :: 1 + up], ((0, 0), (0, SAMPLES)))[:, picks].astype("u8")
            h = (level[rows] + up).astype("u8")[:, None] * np.uint64(BANDS) + np.arange(BANDS, dtype="u8")
            for k in range(BAND_SAMPLES):
                h = mix((h ^ x[:, :, k]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k + 1))
            keys.append(np.repeat(rows, BANDS))
            bands.append(np.tile(np.arange(BANDS), len(rows)))
            values.append(h.reshape(-1).view("i8"))
        yield pa.record_batch(
            [b.column("key").take(pa.array(np.concatenate(keys))), pa.array(np.concatenate(bands).astype("i4")), pa.array(np.concatenate(values))],
            ["key", "band", "value"],
        )


def fingerprint_classes(marked: DataFrame, least: float = LIKENESS) -> DataFrame:
    """``key`` and ``root`` of the fingerprints (key, fingerprint; all different) that are like another one.

    The fingerprints of a band are first compared with its leader, which joins most classes. Then all
    that are still in different classes are compared, in tiles of bounded size.
    """
    each = materialize(marked.select("key", "fingerprint").mapInArrow(_bands, "key binary, band int, value bigint"), "fingerprint-bands")
    leaders = each.groupBy("band", "value").agg(F.min("key").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    each = materialize(each.join(leaders, ["band", "value"]), "fingerprint-bands")  # few have company
    mark = lambda key, name: marked.select(F.col("key").alias(key), F.col("fingerprint").alias(name))
    pairs = each.where("key <> leader").select("key", "leader").distinct().join(mark("key", "one"), "key").join(mark("leader", "other"), "leader")

    def verify(batches):
        for b in batches:
            like = [likeness(x, y) >= least for x, y in zip(b.column("one").to_pylist(), b.column("other").to_pylist(), strict=True)]
            yield pa.record_batch([b.column("key"), b.column("leader")], ["a", "b"]).filter(pa.array(like, pa.bool_()))

    roots = components(materialize(pairs.mapInArrow(verify, "a binary, b binary"), "fingerprint-links")).withColumnRenamed("node", "key")

    def compare(tile: pa.Table) -> pa.Table:
        held, met = (np.flatnonzero(tile.column(c).to_numpy()) for c in ("held", "met"))
        marks, root = (tile.column(c).combine_chunks() for c in ("fingerprint", "root"))
        a, b = chained(likenesses(marks.take(pa.array(held)), marks.take(pa.array(met))) >= least, held, met)
        return pa.table({"a": root.take(pa.array(a)), "b": root.take(pa.array(b))})

    sizes = marked.select("key", F.length("fingerprint").alias("size"))
    tiles = band_tiles(each.select("key", "band", "value"), roots, sizes).join(marked.select("key", "fingerprint"), "key")
    links = tiles.groupBy("band", "value", "tile").applyInArrow(compare, "a binary, b binary").where("a <> b").distinct()
    joined = components(materialize(links, "fingerprint-links"))
    whole = roots.select("key", F.col("root").alias("node")).join(joined, "node", "full")
    return whole.select(F.coalesce("key", "node").alias("key"), F.coalesce("root", "node").alias("root"))


def document_groups(docs: DataFrame, text: str = "text", least: float = LIKENESS) -> DataFrame:
    """Rows that share a class with another one: doc_id, key (of the fingerprint) and class_id, the least doc_id.

    Texts are alike when their fingerprints have ``least`` of all samples in common, or a chain of such texts
    joins them. Null texts are empty ones, which are all alike.
    """

    def mark(batches):
        for b in text_batches(batches, "text", 8_000_000):
            marks = pa.array(fingerprints(b.column("text").to_pylist()), pa.string())
            yield pa.record_batch([b.column("doc_id"), marks], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = materialize(texts.mapInArrow(mark, "doc_id bigint, fingerprint string"), "fingerprints")
    key = F.unhex(F.substring(F.md5("fingerprint"), 1, 24))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).withColumn("key", key)
    distinct = materialize(distinct, "fingerprints")
    classes = distinct.join(fingerprint_classes(distinct, least), "key", "left").select("key", F.coalesce("root", "key").alias("root"), "doc_id", "n")
    classes = materialize(classes, "fingerprint-classes")
    least_id = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.sum("n").alias("rows")).where("rows > 1").drop("rows")
    grouped = materialize(classes.join(least_id, "root").select("key", "class_id"), "fingerprint-classes")
    return marked.select("doc_id", key.alias("key")).join(grouped, "key").distinct()


def compare_edits(docs: DataFrame, text: str = "text", groups: DataFrame | None = None) -> DataFrame:
    """Fingerprints of each text and of an edited one, whose last third the next document begins.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next (likeness to the edited and to the next text) and class_id. A null text is empty; rows that share
    a doc_id follow one another by text; a single row is its own next one. Classes come from
    ``groups`` (see ``document_groups``); a row that has none there is a class of its own.
    """
    rows, _ = with_next(docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col(text), F.lit("")).alias("text")), groups)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "class_id"]

    def work(batches):
        held, classes = None, {}
        for b in text_batches(batches, "text", 8_000_000):
            said = b.column("key").is_valid()  # classes come right before the document
            for i, key, group in zip(*(b.column(c).filter(said).to_pylist() for c in ("doc_id", "key", "class_id")), strict=True):
                classes[i, key] = group
            b = b.filter(pc.invert(said))
            if held is not None:
                b = pa.Table.from_batches([held, b]).combine_chunks().to_batches()[0]
            if not b.num_rows:
                continue
            held = b.slice(b.num_rows - 1, 1)
            texts = b.column("text").to_pylist()
            own = np.flatnonzero(b.column("lent").to_numpy()[:-1] == 0).tolist()
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3] for i in own]
            marks = fingerprints(texts + edited)
            first, last = marks[: len(texts)], marks[len(texts) :]
            ids = b.column("doc_id").to_pylist()
            keys = [(ids[i], hashlib.md5(first[i].encode()).digest()[:12]) for i in own]
            yield pa.record_batch(
                [
                    b.column("doc_id").take(pa.array(own, pa.int64())),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    pa.array([first[i] for i in own], pa.string()),
                    pa.array(last, pa.string()),
                    pa.array([likeness(first[i], e) for i, e in zip(own, last, strict=True)], pa.float64()),
                    pa.array([likeness(first[i], first[i + 1]) for i in own], pa.float64()),
                    pa.array([classes.get(k, k[0]) for k in keys], pa.int64()),
                ],
                names,
            )
            done = set(keys)  # the last document and what follows it are still to come
            classes = {k: v for k, v in classes.items() if k[0] == ids[-1] or k not in done}

    return rows.select("doc_id", "text", "lent", "key", "class_id").mapInArrow(
        work,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, class_id bigint",
    )


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and classes of documents that are alike."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return compare_edits(docs, groups=document_groups(docs))
