"""Language-model scores from a hierarchical Pitman-Yor process.

Every word is served in the restaurant of the word before it. All of these restaurants share a
parent, which serves words after any other. The base of that parent is a speller: a word costs
what its bytes cost, one after another. The speller is a hierarchy itself: each context of two
bytes has a restaurant, whose parent is that of the last byte alone, whose parent is the one
without context. Every table opened in a restaurant sends one customer to its parent, so contexts
share what their parents learn.

Seats are sampled: each sweep takes the customers of a dish out and seats them again under the
current state of the restaurant and its parent. Predictive probabilities are averaged over the
sweeps after the first ones.

A preceding word is hashed to one of 2^16 restaurants, so their totals fit every task. What they
serve, a row a word with its count in each restaurant, stays in a table that grows with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlens.llm.tables import materialize
from talentlens.llm.words import SPACES, Words, mix, text_batches

#: The speller's bytes, and one more symbol for where a word begins and ends.
SYMBOLS, EDGE = 257, 256
STRENGTH = 1.0
BURN_IN, SWEEPS = 4, 6
#: Restaurants for words, by the hash of the word before.
CONTEXTS = 1 << 16
#: Hash of the token that ends a text, and comes before its first word.
END = np.uint64(0)
#: Words with more than one in so many tokens have their contexts counted in slices first.
COMMON, SLICES = 4096, 64
#: Words with more than one in so many tokens have their occurrences spread over that many tasks.
SPREAD = 64


def seat(n: np.ndarray, others: np.ndarray, parent: np.ndarray, discount: float, draw) -> np.ndarray:
    """Tables that ``n`` customers of each dish open, seated one after another.

    ``others``: tables of the restaurant's other dishes; ``parent``: the dish's probability there.
    Customers come singly at first, then in stretches over which the odds of a new table hardly
    change, so a dish with a million customers takes some hundred steps.
    """
    tables = np.minimum(n, 1).astype("f8")
    seated, live = np.ones(len(n)), np.flatnonzero(n > 1)
    while len(live):
        i, t = seated[live], tables[live]
        size = np.minimum(np.maximum(1, i // 8), n[live] - i)
        new = (STRENGTH + discount * (others[live] + t)) * parent[live]
        tables[live] += draw.binomial(size.astype("i8"), new / (new + np.maximum(i + size / 2 - discount * t, 1e-9)))
        seated[live] += size
        live = live[seated[live] < n[live]]
    return tables


@dataclass
class Speller:
    """Mean predictive probability of a symbol after two others, for the symbols that occur."""

    codes: np.ndarray  # symbol to row, 0 for symbols never seen
    table: np.ndarray  # [before last, last, next]

    def log10(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """log10 probability of each word ``data[start : start + length]`` with its end."""
        n = length + 1
        first = np.cumsum(n) - n
        code = np.full(int(n.sum()), self.codes[EDGE])
        at = np.arange(len(code)) - np.repeat(first, n)
        inside = at < np.repeat(length, n)
        code[inside] = self.codes[data[(np.repeat(start, n) + at)[inside]]]
        last = np.where(at >= 1, np.roll(code, 1), self.codes[EDGE])
        before = np.where(at >= 2, np.roll(code, 2), self.codes[EDGE])
        return np.add.reduceat(np.log10(self.table[before, last, code]), first) if len(n) else np.zeros(0)


def fit_speller(cells: np.ndarray, counts: np.ndarray, seed: int = 5) -> Speller:
    """Sample the speller's seats from counts of symbol triples (codes in base SYMBOLS)."""
    draw = np.random.default_rng(seed)
    known = np.unique(np.concatenate([cells % SYMBOLS, cells // SYMBOLS % SYMBOLS, cells // SYMBOLS**2, [EDGE]]))
    size = len(known) + 1  # row 0 is for all symbols not seen
    codes = np.zeros(SYMBOLS, "i8")
    codes[known] = np.arange(1, size)
    full = np.zeros((size, size, size))
    full[codes[cells // SYMBOLS**2], codes[cells // SYMBOLS % SYMBOLS], codes[cells % SYMBOLS]] = counts
    n3, discount = full, (0.4, 0.6, 0.75)
    t3 = np.minimum(n3, 1)
    t2 = np.minimum(t3.sum(0), 1)
    unseen = SYMBOLS - len(known) or 1
    base = np.r_[unseen, np.ones(size - 1)] / (unseen + size - 1)

    def predict(n, t, parent, d):
        total = n.sum(-1, keepdims=True)
        return (n - d * t + (STRENGTH + d * t.sum(-1, keepdims=True)) * parent) / (STRENGTH + total)

    def reseat(n, t, parent, d):
        where = np.nonzero(n)
        others = np.broadcast_to(t.sum(-1, keepdims=True), n.shape)[where] - t[where]
        out = np.zeros_like(t)
        out[where] = seat(n[where], others, np.broadcast_to(parent, n.shape)[where], d, draw)
        return out

    mean = np.zeros_like(full)
    t1 = np.minimum(t2.sum(0), 1)
    for sweep in range(BURN_IN + SWEEPS):
        n2 = t3.sum(0)
        n1 = t2.sum(0)
        p1 = predict(n1, t1, base, discount[0])
        p2 = predict(n2, t2, p1, discount[1])
        if sweep >= BURN_IN:
            mean += predict(n3, t3, p2[None], discount[2]) / SWEEPS
        t3 = reseat(n3, t3, p2[None], discount[2])
        t2 = reseat(t3.sum(0), t2, p1, discount[1])
        t1 = reseat(t2.sum(0), t1, base, discount[0])
    mean[..., 0] /= unseen
    return Speller(codes, mean)


def _pack(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary values that hold ``values[edges[i] : edges[i + 1]]``."""
    offsets = (edges * values.itemsize).astype("i4")
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _unpack(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a packed column, one after another, and how many each row has (null: none)."""
    column = column.fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], "i4")[column.offset : column.offset + len(column) + 1]
    data = memoryview(column.buffers()[2] or b"")[ends[0] : ends[-1]] if len(column) else b""
    return np.frombuffer(data, kind), np.diff(ends) // np.dtype(kind).itemsize


class Tokens:
    """Tokens of a batch of texts: ``key`` (hashes, sorted), and for each token its place there
    (``of``), its text (``doc``) and its context."""

    def __init__(self, texts: pa.Array):
        self.words = w = Words(texts, SPACES)
        h = np.insert(w.hash, w.first[1:], END)
        self.doc = np.repeat(np.arange(len(texts)), w.count + 1)
        self.context = (mix(np.roll(h, 1)) >> np.uint64(48)).astype("i8")  # an end precedes each text
        self.key, self.of = np.unique(h, return_inverse=True)

    def spelled(self) -> pa.Array:
        """The word of each key; the end is the empty one."""
        w, any_ = self.words, np.zeros(len(self.key), "i8")
        any_[self.of] = np.arange(len(self.of))
        at = np.minimum(any_ - self.doc[any_], max(0, len(w.start) - 1))  # without the ends before
        size = np.where(self.key == END, 0, w.length[at] if len(w.start) else 0)
        ends = np.r_[0, np.cumsum(size)].astype("i8")
        start = w.start[at] if len(w.start) else at
        chars = w.data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
        out = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(ends), pa.py_buffer(chars.tobytes()))
        return out.cast(pa.string())


WORDS = "key bigint, slice int, word string, contexts binary, counts binary"


def _listed(key, part, word, pair, n) -> pa.RecordBatch:
    """Rows of WORDS from sorted ``pair`` (row number and context) and their counts ``n``."""
    edges = np.searchsorted(pair >> 16, np.arange(len(key) + 1))
    columns = [key, part, word, _pack((pair & 65535).astype("u2"), edges), _pack(n.astype("i8"), edges)]
    return pa.record_batch(columns, ["key", "slice", "word", "contexts", "counts"])


def _merge(rows: DataFrame) -> DataFrame:
    """One row for each key and slice, with summed counts. Rows come sorted, a batch at a time."""

    def merge(batches):
        held = None
        for b in text_batches(batches, "contexts", 8_000_000):
            if held is not None:
                b = pa.Table.from_batches([held, b]).combine_chunks().to_batches()[0]
            key, part = b.column("key").to_numpy(), b.column("slice").to_numpy()
            new = np.r_[True, (key[1:] != key[:-1]) | (part[1:] != part[:-1])]
            (context, many), (n, _) = _unpack(b.column("contexts"), "u2"), _unpack(b.column("counts"), "i8")
            pair, back = np.unique(np.repeat(np.cumsum(new) - 1, many) << 16 | context, return_inverse=True)
            first = pa.array(np.flatnonzero(new))
            b = _listed(*[b.column(c).take(first) for c in ("key", "slice", "word")], pair, np.bincount(back, n, len(pair)))
            held = b.slice(b.num_rows - 1)
            yield b.slice(0, b.num_rows - 1)
        if held is not None:
            yield held

    return rows.repartition("key", "slice").sortWithinPartitions("key", "slice").mapInArrow(merge, WORDS)


def common_words(rows: DataFrame) -> np.ndarray:
    """Hashes of fewer than COMMON words, which are frequent in a hundredth of all texts.

    They only say where to split work: results are the same with any list.
    """

    def count(batches):
        for b in text_batches(batches, "text"):
            t = Tokens(b.column("text"))
            yield pa.record_batch([pa.array(t.key.view("i8")), pa.array(np.bincount(t.of))], ["key", "n"])

    some = rows.where(F.pmod(F.xxhash64("row"), F.lit(100)) == 0).select("text")
    counted = some.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "language-common")
    least = (counted.agg(F.sum("n")).first()[0] or 0) / COMMON
    return np.array([r.key for r in counted.where(F.col("n") > least).select("key").collect()], "i8")


def count_words(rows: DataFrame) -> DataFrame:
    """Every word of ``rows`` (row, text, train) with its tokens in training texts by context.

    Counts of common words are merged in slices of their contexts first, so that no task gets all
    there is of such a word. A merged word has 2^16 counts at most.
    """
    common = common_words(rows)

    def count(batches):
        for b in text_batches(batches, "text", 7_000_000):
            t = Tokens(b.column("text"))
            learn = b.column("train").to_numpy(zero_copy_only=False)[t.doc]
            pair, n = np.unique(t.of[learn] << 16 | t.context[learn], return_counts=True)
            of = pair >> 16
            wide = np.isin(t.key.view("i8"), common)
            part = np.where(wide[of], 1 + (pair & 65535) * SLICES // CONTEXTS, 0)
            # Words without training tokens have a row too: they have to be spelled.
            every = np.arange(len(t.key)) * (SLICES + 1) + wide
            row, back = np.unique(np.r_[of * (SLICES + 1) + part, every], return_inverse=True)
            own = pa.array(row // (SLICES + 1))
            key, word = pa.array(t.key.view("i8")).take(own), t.spelled().take(own)
            yield _listed(key, pa.array((row % (SLICES + 1)).astype("i4")), word, back[: len(pair)] << 16 | pair & 65535, n)

    merged = materialize(_merge(rows.select("text", "train").mapInArrow(count, WORDS)), "language-counts", "zstd")
    sliced = merged.where("slice > 0").withColumn("slice", F.lit(0))
    return merged.where("slice = 0").unionByName(materialize(_merge(sliced), "language-counts", "zstd"))


def learn_speller(vocabulary: DataFrame) -> Speller:
    """A speller from each word once, its first table; triples are counted where the words are."""

    def triples(batches):
        for b in batches:
            w = b.column("word").cast(pa.large_binary())
            ends = np.frombuffer(w.buffers()[1], "i8")[w.offset : w.offset + len(w) + 1]
            data = np.frombuffer(w.buffers()[2] or b"", "u1")[ends[0] : ends[-1]].astype("i8")
            text = np.insert(data, np.repeat(ends - ends[0], 2), EDGE)  # two edges before, between and after
            cell = (text[:-2] * SYMBOLS + text[1:-1]) * SYMBOLS + text[2:]
            cell = cell[~((text[1:-1] == EDGE) & (text[2:] == EDGE))]
            cells, n = np.unique(cell, return_counts=True)
            yield pa.record_batch([pa.array(cells), pa.array(n)], ["cell", "n"])

    counted = vocabulary.select("word").mapInArrow(triples, "cell bigint, n bigint")
    got = counted.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # at most 257^3 cells, ever
    return fit_speller(got["cell"].to_numpy("i8"), got["n"].to_numpy("f8"))


@dataclass
class House:
    """Customers and tables of each word restaurant, and last of their parent; both discounts."""

    customers: np.ndarray
    tables: np.ndarray
    discount: float
    parent_discount: float


def _seated(b: pa.RecordBatch, speller: Speller, house: House):
    """Contexts, counts, their number a word, mean tables, and each word's log10 mean probability
    and mean tables in the parent restaurant."""
    w = b.column("word").cast(pa.large_binary())
    ends = np.frombuffer(w.buffers()[1], "i8")[w.offset : w.offset + len(w) + 1]
    letters = speller.log10(np.frombuffer(w.buffers()[2] or b"", "u1"), ends[:-1], np.diff(ends))
    spelled = 10**letters
    (context, many), (c, _) = _unpack(b.column("contexts"), "u2"), _unpack(b.column("counts"), "i8")
    own, draw = np.repeat(np.arange(len(many)), many), np.random.default_rng(len(c))
    some = np.flatnonzero(c > 1)  # a single customer always has a table
    single = np.bincount(own[c == 1], minlength=len(many)).astype("f8")
    there, full, t = house.tables[context[some]], np.full(len(many), house.tables[-1]), np.ones(len(some))
    tables, probability, above = np.zeros(len(some)), np.zeros(len(many)), np.zeros(len(many))
    d = house.parent_discount
    for sweep in range(BURN_IN + SWEEPS):
        n = single + np.bincount(own[some], t, minlength=len(many))
        up = seat(n, full, spelled, d, draw)
        parent = (np.maximum(n - d * up, 0) + (STRENGTH + d * full) * spelled) / (STRENGTH + house.customers[-1])
        t = seat(c[some], there, parent[own[some]], house.discount, draw)
        if sweep >= BURN_IN:
            tables, probability, above = tables + t / SWEEPS, probability + parent / SWEEPS, above + up / SWEEPS
    every = np.ones(len(c))
    every[some] = tables
    # A long word that no training text has may be too rare for a double, but not for its logarithm.
    new = letters + np.log10((STRENGTH + d * house.tables[-1]) / (STRENGTH + house.customers[-1]))
    rarity = np.where(many > 0, np.log10(np.maximum(probability, 1e-300)), new)
    return context, c, many, every, rarity, above


def count_tables(words: DataFrame, speller: Speller, house: House | None = None) -> House:
    """The restaurants' totals: with one table a dish at first, then as ``house`` seats them."""
    shared = words.sparkSession.sparkContext.broadcast((speller, house))

    def count(batches):
        total = np.zeros((4, CONTEXTS + 1))
        for b in text_batches(batches, "contexts", 1_000_000):
            if shared.value[1] is None:
                (context, many), (c, _) = _unpack(b.column("contexts"), "u2"), _unpack(b.column("counts"), "i8")
                t, above, n = np.ones(len(c)), many > 0, many
            else:
                context, c, many, t, _, above = _seated(b, *shared.value)
                n = np.bincount(np.repeat(np.arange(len(many)), many), t, minlength=len(many))
            for k, x in enumerate((c, t, c == 1, c == 2)):
                total[k, :-1] += np.bincount(context, x, minlength=CONTEXTS)
            total[:, -1] += n.sum(), above.sum(), (many == 1).sum(), (many == 2).sum()
        used = np.flatnonzero(total.any(0))
        yield pa.record_batch([pa.array(used), *map(pa.array, total[:, used])], ["context", "c", "t", "once", "twice"])

    counted = words.mapInArrow(count, "context bigint, c double, t double, once double, twice double")
    got = counted.groupBy("context").agg(*[F.sum(x).alias(x) for x in ("c", "t", "once", "twice")]).toPandas()
    total = np.zeros((4, CONTEXTS + 1))  # at most that many rows
    total[:, got["context"].to_numpy("i8")] = got[["c", "t", "once", "twice"]].to_numpy("f8").T
    discount = lambda once, twice: float(min(0.95, max(0.05, once / max(1, once + 2 * twice))))
    return House(total[0], total[1], discount(total[2, :-1].sum(), total[3, :-1].sum()), discount(total[2, -1], total[3, -1]))


def serve(words: DataFrame, speller: Speller, house: House) -> DataFrame:
    """For each word its tokens ``c``, the log10 of its probability in the parent
    restaurant, ``p``, and by context the customers that are left after the discount."""
    shared = words.sparkSession.sparkContext.broadcast((speller, house))

    def run(batches):
        for b in text_batches(batches, "contexts", 1_000_000):
            context, c, many, t, p, _ = _seated(b, *shared.value)
            edges = np.r_[0, np.cumsum(many)]
            left = np.maximum(c - shared.value[1].discount * t, 0).astype("f4")
            total = np.bincount(np.repeat(np.arange(len(many)), many), c, minlength=len(many)).astype("i8")
            yield pa.record_batch(
                [b.column("key"), pa.array(total), pa.array(p), b.column("contexts"), _pack(left, edges)],
                ["key", "c", "p", "contexts", "values"],
            )

    return words.mapInArrow(run, "key bigint, c bigint, p double, contexts binary, values binary")


def list_tokens(rows: DataFrame) -> DataFrame:
    """Where words are: a row a word and block of texts, with text (from ``base``) and context of
    each of its tokens. The row of the end lists the texts themselves: ``ids`` and ``marks``."""

    def run(batches):
        for whole in text_batches(batches, "text", 7_000_000):
            for b in (whole.slice(i, 1 << 16) for i in range(0, whole.num_rows, 1 << 16)):
                t = Tokens(b.column("text"))
                order = np.sort(t.of << 32 | np.arange(len(t.of))) & 0xFFFFFFFF
                edges = np.r_[0, np.cumsum(np.bincount(t.of, minlength=len(t.key)))]
                n, ends = len(t.key), t.key == END
                # Bits: the text is held out; it has no id.
                marks = ~b.column("train").to_numpy(zero_copy_only=False) + 2 * b.column("doc_id").is_null().to_numpy(zero_copy_only=False)
                ids = b.column("doc_id").fill_null(0).to_numpy()
                one = lambda x: pa.array([x.tobytes() if e else None for e in ends[:1]] + [None] * (n - 1), pa.binary())
                yield pa.record_batch(
                    [
                        pa.array(t.key.view("i8")), pa.array(np.full(n, b.column("row")[0].as_py())),
                        _pack(t.context[order].astype("u2"), edges), _pack(t.doc[order].astype("u2"), edges),
                        one(ids), one(marks.astype("u1")),
                    ],
                    ["key", "base", "contexts", "values", "ids", "marks"],
                )

    return rows.mapInArrow(
        run, "key bigint, base bigint, contexts binary, values binary, ids binary, marks binary"
    )


def add_up(served: DataFrame, listed: DataFrame, house: House) -> DataFrame:
    """Sums of each text over its tokens. A word's occurrences follow the word in a sorted stream."""
    shared = served.sparkSession.sparkContext.broadcast(house)
    least = float(house.customers[:-1].sum()) / SPREAD
    common = [r.key for r in served.where(F.col("c") > least).select("key").collect()]  # fewer than SPREAD
    is_common = F.col("key").isin(common) if common else F.lit(False)
    copies = F.when(is_common, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    stream = served.withColumn("part", F.explode(copies)).unionByName(
        listed.withColumn("part", F.when(is_common, F.pmod(F.xxhash64("base"), F.lit(SPREAD)).cast("int")).otherwise(0)),
        allowMissingColumns=True,
    )
    stream = stream.repartition("key", "part").sortWithinPartitions("key", "part", F.asc_nulls_first("base"))

    def run(batches):
        held = None
        for b in text_batches(batches, "contexts", 8_000_000):
            if held is not None:
                b = pa.Table.from_batches([held, b]).combine_chunks().to_batches()[0]
            word = b.column("base").is_null().to_numpy(zero_copy_only=False)
            of = np.maximum.accumulate(np.where(word, np.arange(len(word)), 0))
            held = b.slice(int(of[-1]), 1)
            split = lambda rows, kind: (
                *_unpack(b.column("contexts").filter(pa.array(rows)), "u2"), _unpack(b.column("values").filter(pa.array(rows)), kind)[0]
            )
            (there, many, left), (context, size, doc) = split(word, "f4"), split(~word, "u2")
            known = np.r_[np.repeat(np.flatnonzero(word), many) << 16 | there, 1 << 62]
            own = np.repeat(of[~word], size)
            wanted = own << 16 | context
            at = np.searchsorted(known, wanted)
            h = shared.value
            stay = np.where(known[at] == wanted, np.r_[left.astype("f8"), 0][at], 0)
            p = np.log10(STRENGTH + h.discount * h.tables[context]) + b.column("p").fill_null(0).to_numpy()[own]
            p = np.where(stay > 0, np.log10(stay + 10**p), p) - np.log10(STRENGTH + h.customers[context])
            c = b.column("c").fill_null(0).to_numpy()[own]
            base = b.column("base").filter(pa.array(~word)).to_numpy()
            row, back = np.unique(np.repeat(base, size) + doc, return_inverse=True)
            blocks = np.unique(base)
            edges = np.searchsorted(row, np.r_[blocks, 1 << 62])
            total = lambda x: np.bincount(back, x, minlength=len(row))
            counts, sums = np.stack([total(None), total(c > 0)], 1), np.stack([total(np.log10(c + 0.5)), total(p)], 1)
            texts = (row - np.repeat(blocks, np.diff(edges))).astype("u2")
            none = pa.nulls(len(blocks), pa.binary())
            yield pa.record_batch(
                [pa.array(blocks), _pack(texts, edges), _pack(counts.astype("u4").ravel(), 2 * edges), _pack(sums.ravel(), 2 * edges), none, none],
                names,
            )
            listing = b.filter(b.column("ids").is_valid())
            none = pa.nulls(listing.num_rows, pa.binary())
            yield pa.record_batch([listing.column("base"), none, none, none, listing.column("ids"), listing.column("marks")], names)

    names = ["base", "texts", "counts", "sums", "ids", "marks"]
    parts = stream.mapInArrow(run, "base bigint, texts binary, counts binary, sums binary, ids binary, marks binary")

    def add(block: pa.Table) -> pa.Table:  # at most 2^16 texts, with an entry a token at the most
        column = lambda c, kind: _unpack(pa.concat_arrays(block.column(c).chunks), kind)[0]
        ids, marks, doc = column("ids", "i8"), column("marks", "u1"), column("texts", "u2")
        counts, sums = column("counts", "u4").reshape(-1, 2), column("sums", "f8").reshape(-1, 2)
        total = lambda x: pa.array(np.bincount(doc, x, minlength=len(ids)).astype("f8"))
        return pa.table(
            {
                "doc_id": pa.array(ids, mask=marks > 1), "held_out": pa.array(marks % 2 == 1),
                "n": total(counts[:, 0]), "known": total(counts[:, 1]), "base_sum": total(sums[:, 0]), "sum": total(sums[:, 1]),
            }
        )

    return parts.groupBy("base").applyInArrow(
        add, "doc_id bigint, held_out boolean, n double, known double, base_sum double, sum double"
    )


def score_texts(docs: DataFrame, text: str = "text", held_out: Column | None = None) -> DataFrame:
    """Log10 probability of each text under a model of the rows that are not ``held_out``.

    By default a fifth is held out, by the CRC of doc_id. Tokens are the words between white space,
    A to Z in lower case, and one end. Returns doc_id, held_out, n_tokens, n_known (tokens that
    training texts have), train_tokens, base_score (unigram counts plus a half), score and
    perplexity. Repeated rows count and are scored each; a null text is just its end; with no
    training texts all words are spelled by even odds.
    """
    if held_out is None:
        held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"), (~F.coalesce(held_out, F.lit(False))).alias("train"),
    )
    words = count_words(rows)
    speller = learn_speller(words.where("length(contexts) > 0"))
    house = count_tables(words, speller)
    tokens, types = float(house.customers[:-1].sum()), float(house.tables[-1])
    house = count_tables(words, speller, house)
    served = materialize(serve(words, speller, house), "language-words", "zstd")
    scored = add_up(served, list_tokens(rows), house)
    return scored.select(
        "doc_id", "held_out", F.col("n").cast("long").alias("n_tokens"), F.col("known").cast("long").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base_sum") - F.col("n") * float(np.log10(tokens + 0.5 * (types + 1)))).alias("base_score"),
        F.col("sum").alias("score"),
        F.pow(F.lit(10.0), -F.col("sum") / F.col("n")).alias("perplexity"),
    )


def document_scores(spark, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
