"""Near duplicates by consistent weighted sampling.

A text is its runs of five words, each with a TF-IDF weight. Improved consistent weighted
sampling draws from each text 40 runs, so that two texts draw the same one with a probability
that equals their weighted Jaccard similarity. Texts that agree on a whole band of draws are
compared by the exact similarity of the whole texts: first with a leader of the band, which joins
almost all classes, then all texts of a band that are in different classes by then.

Document frequencies are kept in 2^18 hashed counters, whatever the size of the corpus, so every
task can hold them. They count few texts of each group of versions, found by plain min-hashes: copies
of a text, edited ones too, do not make the text itself look common, however many there are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm.components import components
from talentlens.llm.tables import materialize, materialize_by
from talentlens.llm.words import MARKS, Words, mix, text_batches

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 4
DRAWS = BANDS * ROWS
COUNTERS, SEGMENT = 1 << 18, 256
#: Share of all documents that is added to each document frequency.
SMOOTH = 0.01
#: Bands of min-hashes, and hashes of each; texts that share one count as versions of one text.
VERSION_BANDS, VERSION_ROWS = 4, 8
#: Texts that share fewer draws are not compared; at the least similarity it is 4 deviations off.
LEAST_DRAWS = round(DRAWS * SIMILARITY - 4 * (DRAWS * SIMILARITY * (1 - SIMILARITY)) ** 0.5)
#: Texts of a group that one task compares with their leader in a row.
GROUP = 256
#: Texts and bytes of text on either side of a tile, in which all are compared with all.
TILE, TILE_BYTES = 256, 8_000_000
#: What rounding may take from a similarity.
ROUNDING = 1e-6
_HASH = np.uint64((1 << 40) - 1)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text, sorted: text number with 40 bits of hash, hash, count."""
    doc, h = Words(texts, MARKS).shingles(SHINGLE_WORDS)
    key, n = np.unique(doc.astype("u8") << np.uint64(40) | h & _HASH, return_counts=True)
    return key, key & _HASH, n


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Documents a hashed counter, over all rows of ``texts``; the last item is their number.

    With a column ``copies``, a row counts as one of so many that are one document together.
    """

    def count(batches):
        total, docs = np.zeros(COUNTERS), 0.0
        for b in text_batches(batches, "text"):
            key, h, _ = _runs(b.column("text"))
            share = 1 / b.column("copies").to_numpy()
            total += np.bincount((h % COUNTERS).astype("i8"), share[(key >> np.uint64(40)).astype("i8")], COUNTERS)
            docs += share.sum()
        parts = [p.tobytes() for p in total.reshape(-1, SEGMENT)] + [np.array([docs]).tobytes()]
        yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "n"])

    def add(key, group):
        n = sum(np.frombuffer(x.as_py()) for x in group.column("n"))
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "n": pa.array([n.tobytes()], pa.binary())})

    copies = F.col("copies") if "copies" in texts.columns else F.lit(1)
    parts = texts.select("text", copies.cast("bigint").alias("copies")).mapInArrow(count, "part int, n binary")
    summed = parts.groupBy("part").applyInArrow(add, "part int, n binary").collect()
    if not summed:
        return np.zeros(COUNTERS + 1, "i8")
    return np.rint(np.concatenate([np.frombuffer(r.n) for r in sorted(summed, key=lambda r: r.part)])).astype("i8")


def version_bands(texts: pa.Array) -> np.ndarray:
    """Bands of plain min-hashes of each text's runs, one row a text; texts without words have zeros."""
    doc, h = Words(texts, MARKS).shingles(SHINGLE_WORDS)
    out = np.zeros((len(texts), VERSION_BANDS), "u8")
    if len(doc):
        first, spread = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]), mix(h)
        odd = np.random.default_rng(20_240_602).integers(1 << 62, size=VERSION_BANDS * VERSION_ROWS).astype("u8") * np.uint64(2) + np.uint64(1)
        for k, x in enumerate(odd):
            band = k % VERSION_BANDS
            out[doc[first], band] = mix(out[doc[first], band] * np.uint64(31) + np.minimum.reduceat(spread * x, first))
    return out


def class_frequencies(texts: DataFrame) -> np.ndarray:
    """Document frequencies in which a group of versions of one text counts about once.

    Only texts count that have the least id in each of their bands. Of texts that share a band with
    probability p that is about 1/p, whatever their number: two of those that are 0.8 alike. The last
    item is the number of all distinct texts, so a few versions are never a large share.
    """

    def band(batches):
        for b in text_batches(batches, "text"):
            bands = version_bands(b.column("text")).view("i8")
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1)), VERSION_BANDS)
            yield pa.record_batch([b.column("key"), lists.cast(pa.list_(pa.int64()))], ["key", "bands"])

    if "key" not in texts.columns:
        texts = texts.select(F.md5("text").alias("key"), "text")
    banded = materialize(texts.select("key", "text").mapInArrow(band, "key string, bands array<bigint>"), "near-versions")
    least = banded.select("key", F.posexplode("bands").alias("band", "value")).groupBy("band", "value").agg(F.min("key").alias("key"))
    leaders = least.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") == VERSION_BANDS).select("key")
    copies = banded.groupBy("key").agg(F.count("*").alias("copies"))
    counted = materialize(copies.join(leaders, "key"), "near-versions")
    df = document_frequencies(texts.select("key", "text").join(counted, "key"))
    df[-1] = copies.count()
    return df


def _log_weights(h: np.ndarray, n: np.ndarray, df: np.ndarray) -> np.ndarray:
    docs = max(1, int(df[-1]))
    # Runs that only uncounted versions have are in one document, too.
    idf = np.log1p(docs / (np.maximum(df[(h % COUNTERS).astype("i8")], 1) + SMOOTH * docs))
    return np.log((1 + np.log(n)) * idf).astype("f4")


@lru_cache(maxsize=1)
def _randoms() -> list[tuple[np.uint64, np.ndarray, np.ndarray, np.ndarray]]:
    """For each draw a multiplier that picks one of 2^16 rows, and their gamma and uniform values."""
    g = np.random.default_rng(20_240_601)
    size = 1 << 16
    return [
        (
            np.uint64(int(g.integers(1 << 62)) * 2 + 1),
            g.gamma(2, 1, size).astype("f4"),
            np.log(g.gamma(2, 1, size)).astype("f4"),
            g.random(size).astype("f4"),
        )
        for _ in range(DRAWS)
    ]


def sample_runs(texts: pa.Array, df: np.ndarray) -> np.ndarray:
    """The draws of each text as 32-bit hashes, one row a text; texts without words have zeros."""
    key, h, n = _runs(texts)
    doc = (key >> np.uint64(40)).astype("i8")
    out = np.zeros((len(texts), DRAWS), "u4")
    if not len(key):
        return out
    weight, spread = _log_weights(h, n, df), mix(h)
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    at = 0
    while at < len(first):  # as many texts at a time as fit a core's cache
        stop = max(at + 1, int(np.searchsorted(first, first[at] + 50_000)))
        lo, hi = first[at], first[stop] if stop < len(first) else len(key)
        w, s, edges = weight[lo:hi], spread[lo:hi], first[at:stop] - lo
        for k, (odd, r, log_c, beta) in enumerate(_randoms()):
            pick = ((s * odd) >> np.uint64(48)).astype("i8")
            rate, shift = r[pick], beta[pick]
            level = np.floor(w / rate + shift)
            rank = (log_c[pick] - rate * (level - shift + 1)) + np.float32(4096)
            drawn = (s * np.uint64(0x9E3779B97F4A7C15) + level.astype("i8").astype("u8") * odd) >> np.uint64(32)
            packed = np.maximum(rank, 0).view("u4").astype("u8") << np.uint64(32) | drawn
            out[doc[first[at:stop]], k] = np.minimum.reduceat(packed, edges).astype("u4")
        at = stop
    return out


def signatures(texts: DataFrame, df: np.ndarray) -> DataFrame:
    """``key``, ``draws`` and ``bands`` for each row of ``texts`` (key, text)."""
    shared = texts.sparkSession.sparkContext.broadcast(df)  # 2 MB for any corpus

    def sign(batches):
        for b in text_batches(batches, "text"):
            draws = sample_runs(b.column("text"), shared.value)
            band = np.zeros((len(draws), BANDS), "u8")
            for r in range(ROWS):
                band = mix(band * np.uint64(31) + draws[:, r::ROWS])
            lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.shape[1])
            yield pa.record_batch(
                [
                    b.column("key"),
                    lists(draws.view("i4")).cast(pa.list_(pa.int32())),
                    lists(band.view("i8")).cast(pa.list_(pa.int64())),
                ],
                ["key", "draws", "bands"],
            )

    return texts.select("key", "text").mapInArrow(sign, "key string, draws array<int>, bands array<bigint>")


def candidate_links(signed: DataFrame) -> DataFrame:
    """Texts that share a band, as links (a, b, shared draws) to the band's leaders.

    The texts of a band have two leaders, picked by a hash that differs from band to band, so a
    text of a large group meets up to twenty others of it, and never the whole group.
    """
    each = signed.select("key", F.posexplode("bands").alias("band", "value"))
    first = F.min(F.struct(F.xxhash64("key", "band").alias("h"), "key"))["key"]
    second = F.min(F.struct(F.xxhash64("band", "key").alias("h"), "key"))["key"]
    leaders = (
        each.groupBy("band", "value")
        .agg(F.count("*").alias("n"), first.alias("one"), second.alias("two"))
        .where("n > 1")
        .select("band", "value", F.array("one", "two").alias("leaders"))
    )
    pairs = (
        each.join(leaders, ["band", "value"])
        .select(F.col("key").alias("a"), F.explode("leaders").alias("b"))
        .where("a <> b")
        .distinct()
    )
    of = lambda end: signed.select(F.col("key").alias(end), F.col("draws").alias(f"draws_{end}"))
    same = F.aggregate(
        F.zip_with("draws_a", "draws_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x
    )
    return (
        pairs.join(of("a"), "a").join(of("b"), "b")
        .select("a", "b", same.alias("shared"))
        .where(F.col("shared") >= LEAST_DRAWS)
    )


def similar_links(pairs: DataFrame, texts: DataFrame, df: np.ndarray) -> DataFrame:
    """``pairs`` (a, b) with their exact weighted Jaccard similarity.

    The texts ``a`` follow the text of their ``b`` in one sorted stream, so a task holds one batch
    and one leader; a leader with many texts is repeated for each few hundred of them.
    """
    shared = texts.sparkSession.sparkContext.broadcast(df)
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    dealt = pairs.join(sizes, "b").select(
        F.col("b").alias("leader"), F.pmod(F.xxhash64("a"), "parts").alias("part"), F.col("a").alias("key")
    )
    rows = dealt.withColumn("follows", F.lit(1)).unionByName(
        dealt.select("leader", "part").distinct().select("leader", "part", F.col("leader").alias("key"), F.lit(0).alias("follows"))
    )
    spread = F.xxhash64("leader", "part")
    stream = (
        rows.join(texts.select("key", "text"), "key")
        .repartition(spread)
        .sortWithinPartitions("leader", "part", "follows")
    )

    def compare(batches):
        held = None
        for b in text_batches(batches, "text"):
            if held is not None:
                b = pa.Table.from_batches([held, b]).combine_chunks().to_batches()[0]
            leads = b.column("follows").to_numpy() == 0
            lead = np.maximum.accumulate(np.where(leads, np.arange(len(leads)), 0))
            held = b.slice(int(lead[-1]), 1)
            key, h, n = _runs(b.column("text"))
            doc, w = (key >> np.uint64(40)).astype("i8"), np.exp(_log_weights(h, n, shared.value))
            total = np.bincount(doc, w, minlength=len(leads))
            other = lead[doc].astype("u8") << np.uint64(40) | h
            at = np.minimum(np.searchsorted(key, other), max(0, len(key) - 1))
            common = np.where(key[at] == other, np.minimum(w, w[at]), 0) if len(key) else w
            both = np.bincount(doc, common, minlength=len(leads))
            union = total + total[lead] - both
            j = np.divide(both, union, out=np.zeros(len(both)), where=union > 0)
            yield pa.record_batch(
                [b.column("key").filter(pa.array(~leads)), b.column("leader").filter(pa.array(~leads)), pa.array(j[~leads])],
                ["a", "b", "similarity"],
            )

    return stream.mapInArrow(compare, "a string, b string, similarity double")


def similar_texts(texts: pa.Array, held: np.ndarray, met: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Which of the texts numbered ``held`` are near duplicates of which numbered ``met``.

    A run that occurs n times counts as n items, whose weights add up to that of the run. The
    weight that two texts share is then that of their common items: a product of matrices.
    """
    key, h, n = _runs(texts)
    first = np.repeat(np.cumsum(n) - n, n)
    time = np.arange(len(first)) - first + 1
    doc = np.repeat((key >> np.uint64(40)).astype("i8"), n)
    h = np.repeat(h, n)
    w = np.exp(_log_weights(h, np.ones(len(h)), df)) * np.where(time > 1, np.log(time / np.maximum(1, time - 1)), 1)
    total = np.bincount(doc, w, minlength=len(texts))
    _, item = np.unique(mix(h + time.astype("u8") * np.uint64(1 << 40)), return_inverse=True)
    shared = np.bincount(item) > 1
    keep = shared[item]
    item, doc, w = (np.cumsum(shared) - 1)[item[keep]], doc[keep], np.sqrt(w[keep]).astype("f4")
    order = np.argsort(item, kind="stable")
    item, doc, w = item[order], doc[order], w[order]
    both = np.zeros((len(held), len(met)))
    for at in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(item, [at, at + 4096])
        part = np.zeros((len(texts), 4096), "f4")
        part[doc[lo:hi], item[lo:hi] - at] = w[lo:hi]
        both += part[held] @ part[met].T
    union = total[held][:, None] + total[met] - both
    return (both > 0) & (both >= (SIMILARITY - ROUNDING) * union)


def band_tiles(each: DataFrame, roots: DataFrame, sizes: DataFrame) -> DataFrame:
    """Where texts of a band (``each``: key, band, value) meet that are in different classes: ``key``, ``root``, ``band``,
    ``value``, ``tile`` and whether the text is ``held`` there, ``met`` there, or both.

    All texts of a band meet all that are outside its largest class. Both sides are dealt to tiles
    of bounded size, so a band of any size is compared in parallel and no pair is ever a row.
    """
    each = each.join(roots, "key", "left").join(sizes, "key").withColumn("root", F.coalesce("root", "key"))
    classes = each.groupBy("band", "value", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    most = F.max(F.struct("n", "size", "root"))
    parts = lambda n, size: F.ceil(F.greatest(n / TILE, size / TILE_BYTES)).cast("int")
    bands = (
        classes.groupBy("band", "value")
        .agg(F.count("*").alias("classes"), F.sum("n").alias("n"), F.sum("size").alias("size"), most.alias("main"))
        .where("classes > 1")
        .select(
            "band", "value", F.col("main.root").alias("main"), parts(F.col("n"), F.col("size")).alias("across"),
            parts(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("down"),
        )
    )
    row, column = F.pmod(F.xxhash64("key"), "down").cast("int"), F.pmod(F.xxhash64("key", "band"), "across").cast("int")
    placed = each.join(bands, ["band", "value"]).select(
        "*", (F.col("root") != F.col("main")).alias("outside"), row.alias("row"), column.alias("column")
    )
    tiles = F.expr(
        "array_union(transform(sequence(0, down - 1), i -> i * across + column),"
        " if(outside, sequence(row * across, row * across + across - 1), array()))"
    )
    return placed.withColumn("tile", F.explode(tiles)).select(
        "key", "root", "band", "value", "tile",
        F.expr("outside and tile div across = row").alias("held"), F.expr("tile % across = column").alias("met"),
    )


def chained(alike: np.ndarray, held: np.ndarray, met: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what ``alike`` (held by met) joins, but a link a text at most.

    Every text gets the first held one that a chain of links leads to.
    """
    none = len(held)
    up = np.arange(none)
    while True:
        down = np.where(alike, up[:, None], none).min(0, initial=none)
        new = np.minimum(up, np.where(alike, down, none).min(1, initial=none))
        if (new == up).all():
            break
        up = new
    linked = down < none
    return np.r_[held, met[linked]], np.r_[held[up], held[down[linked]]]


def class_links(tiles: DataFrame, texts: DataFrame, df: np.ndarray) -> DataFrame:
    """Classes that near duplicates in ``tiles`` join, as links (a, b) of their roots."""
    shared = texts.sparkSession.sparkContext.broadcast(df)

    def compare(tile: pa.Table) -> pa.Table:
        flag = lambda c: np.flatnonzero(tile.column(c).to_numpy())
        held, met = flag("held"), flag("met")
        alike = similar_texts(tile.column("text").combine_chunks(), held, met, shared.value)
        root = tile.column("root").combine_chunks()
        a, b = chained(alike, held, met)
        return pa.table({"a": root.take(pa.array(a)), "b": root.take(pa.array(b))})

    found = tiles.join(texts.select("key", "text"), "key").groupBy("band", "value", "tile")
    return found.applyInArrow(compare, "a string, b string").where("a <> b").distinct()


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``class_id`` (the least doc_id of its near duplicates) and ``class_size`` a row.

    Two texts are near duplicates when the weighted Jaccard similarity of their five-word runs is
    0.8 or more, or a chain of such texts joins them. Equal texts are always in one class, null
    and empty ones too. Repeated rows count each; a null doc_id is never a class id unless the
    class has no other.
    """
    members = text_classes(docs, text)
    classes = members.groupBy("key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return members.join(classes, "key").select("doc_id", "class_id", "class_size")


def keep_one(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the least doc_id, and of rows that share
    it the one with the least text digest. Ids that no other row has are all that is compared, so
    texts move only once.
    """
    members = text_classes(docs, text)
    best = members.groupBy("key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "own")).alias("best")
    )
    chosen = best.select(F.struct(F.col("best.doc_id").alias("i"), F.col("best.own").alias("t")).alias("chosen"))
    own = F.struct(F.col("doc_id").alias("i"), F.md5(F.coalesce(F.col(text), F.lit(""))).alias("t"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    kept = docs.select(row.alias("row"), own.alias("chosen")).join(chosen, "chosen", "left_semi")
    return kept.dropDuplicates(["chosen"]).select("row.*")


def text_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``own`` (digest of its text) and ``key`` (the same for all of a class) of each row."""
    docs = docs.select(
        "doc_id", F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("key", F.md5("text"))
    # Copies are reduced before they are shuffled, and each distinct text is dealt by its key only once.
    texts = docs.groupBy("key").agg(F.first("text").alias("text")).withColumn("size", F.octet_length("text"))
    texts = materialize_by(texts, "key", "near-texts")
    df = class_frequencies(texts)
    signed = materialize(signatures(texts, df), "near-signatures")
    signed = signed.where(F.exists("draws", lambda x: x != 0))  # a text without words is like no other
    likeliest = F.max(F.struct("shared", F.col("b").alias("to")))["to"]
    first = candidate_links(signed).groupBy("a").agg(likeliest.alias("b"))
    found = similar_links(materialize(first, "near-candidates"), texts, df)
    found = found.where(F.col("similarity") >= SIMILARITY - ROUNDING).select("a", "b")
    roots = components(materialize(found, "near-links")).withColumnRenamed("node", "key")
    each = signed.select("key", F.posexplode("bands").alias("band", "value"))
    tiles = band_tiles(each, roots, texts.select("key", "size"))
    joined = components(materialize(class_links(tiles, texts, df), "near-links"))
    members = (
        docs.select("doc_id", F.col("key").alias("own"))
        .join(roots.withColumnRenamed("key", "own"), "own", "left")
        .select("doc_id", "own", F.coalesce("root", "own").alias("node"))
        .join(joined, "node", "left")
    )
    return materialize(members.select("doc_id", "own", F.coalesce("root", "node").alias("key")), "near-members")


def document_classes(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
