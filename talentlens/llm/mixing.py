"""Mixing sources to target weights.

A source's weight is its share of all tokens to the power of an exponent: 1 keeps the shares,
smaller ones even them out. The exponent is the least one at which no source repeats more often
than allowed (or the mix has the entropy asked for). The weights are then turned into whole
passes over each source in a new random order each, and one pass that stops at the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.llm.tables import materialize

#: Passes over a source beyond which repeated text stops helping.
REPETITION = 4.0
#: The evenest mix: the exponent often taken for languages of very different size.
LEAST_EXPONENT = 0.3
#: Documents between two points where a pass can be cut before its exact place is looked for.
SLICE_ROWS = 5_000
STEPS = 16


def token_count(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(
    shares: DataFrame, budget: float, repetition: float = REPETITION, entropy: float | None = None
) -> float:
    """The least exponent from LEAST_EXPONENT to 1 that keeps to ``repetition`` or, where that is
    given, the one whose mix has ``entropy`` (nats).

    ``shares`` has ``tokens`` and ``share`` of each source. Each pass over it tries 16 exponents
    and keeps the interval between two, four times over. If even 1 repeats too much, it is 1.
    """
    low, high = LEAST_EXPONENT if entropy is None else 0.0, 1.0
    for _ in range(4):
        tried = [low + (high - low) * k / STEPS for k in range(STEPS + 1)]
        power = lambda a: F.exp(F.lit(a) * F.log("share"))
        sums = []
        for k, a in enumerate(tried):
            sums += [
                F.sum(power(a)).alias(f"z{k}"),
                F.max(power(a) * budget / F.col("tokens")).alias(f"r{k}"),
                F.sum(power(a) * F.log("share")).alias(f"l{k}"),
            ]
        row = shares.agg(*sums).first()
        if row.z0 is None:
            return 1.0
        if entropy is None:
            fits = [row[f"r{k}"] / row[f"z{k}"] <= repetition for k in range(STEPS + 1)]
        else:  # falls as the exponent rises
            import math

            fits = [math.log(row[f"z{k}"]) - tried[k] * row[f"l{k}"] / row[f"z{k}"] <= entropy for k in range(STEPS + 1)]
        k = fits.index(True) if True in fits else STEPS
        if k == 0:
            return tried[0]
        low, high = tried[k - 1], tried[k]
    return high


def _place(source: Column, key: Column, block: Column) -> Column:
    """Where a document stands in one random order of its source: a number that hashes give."""
    return F.xxhash64(F.lit("mix"), source, key, block)


def source_plan(docs: DataFrame, budget: float | None, repetition: float, entropy: float | None) -> DataFrame:
    """For each source its weight, its whole passes and the place at which the last pass stops.

    ``docs``: source, key, tokens. ``budget``: tokens of the mix, by default as many as there are.
    """
    per_source = materialize(
        docs.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).where("tokens > 0"),
        "mix-sources",
    )
    total = per_source.agg(F.sum("tokens")).first()[0] or 0
    budget = float(total if budget is None else budget)
    shares = per_source.withColumn("share", F.col("tokens") / F.lit(float(max(total, 1))))
    exponent = find_exponent(shares, budget, repetition, entropy)
    power = F.exp(F.lit(exponent) * F.log("share"))
    z = shares.agg(F.sum(power)).first()[0] or 1.0
    plan = shares.withColumn("weight", power / z).withColumn(
        "passes", F.col("weight") * budget / F.col("tokens")
    )
    plan = plan.select(
        "source", "weight", F.floor("passes").alias("whole"),
        ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("rest"),
        F.ceil(F.col("rows") / SLICE_ROWS).alias("slices"),
    )
    # Tokens up to each slice of the last pass lead to the slice where the rest runs out; only the
    # documents of that slice are put in order.
    placed = docs.join(plan, "source").select(
        "source", "tokens", "rest", "slices", _place(F.col("source"), F.col("key"), F.col("whole")).alias("place")
    )
    placed = placed.withColumn("slice", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("slices")))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("source", "slice").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    last = (
        slices.withColumn("before", F.coalesce(F.sum("n").over(upto), F.lit(0)))
        .where("before < rest and before + n >= rest")
        .select("source", "slice", "before")
    )
    order = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    cut = (
        placed.join(last, ["source", "slice"])
        .withColumn("upto", F.col("before") + F.coalesce(F.sum("tokens").over(order), F.lit(0)))
        .where("upto < rest")
        .groupBy("source")
        .agg(F.max("place").alias("cut"))
    )
    return materialize(
        plan.join(cut, "source", "left").select("source", "weight", "whole", "cut"), "mix-plan"
    )


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
    budget: float | None = None,
    repetition: float = REPETITION,
    entropy: float | None = None,
) -> DataFrame:
    """``docs`` as often as the mix takes each row, with ``mix_block`` (the pass over its source,
    from 0) and ``mix_place`` (its place in that pass's order).

    Sorting by both gives the order of training. Texts without words take no part. Null sources
    are one source. Rows that repeat with the same key share a place and stay or go together.
    Columns of ``docs`` named mix_* are replaced.
    """
    docs = docs.drop("mix_block", "mix_place")
    own = F.coalesce(F.col(source).cast("string"), F.lit(""))
    id_ = F.coalesce(F.col(key).cast("string"), F.lit(""))
    counted = materialize(
        docs.select(own.alias("source"), id_.alias("key"), token_count(F.col(text)).alias("tokens")).where("tokens > 0"),
        "mix-tokens",
    )
    plan = source_plan(counted, budget, repetition, entropy)
    rows = docs.where(F.col(text).rlike(r"\S")).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), own.alias("source"), id_.alias("key")
    )
    blocks = F.when(F.col("whole") > 0, F.sequence(F.lit(0).cast("long"), F.col("whole") - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
    place = lambda block: _place(F.col("source"), F.col("key"), block)
    last = F.when(place(F.col("whole")) <= F.col("cut"), F.array("whole")).otherwise(F.array().cast("array<bigint>"))
    return (
        rows.join(plan, "source")
        .withColumn("mix_block", F.explode(F.concat(blocks, last)))
        .select("doc.*", "mix_block", place(F.col("mix_block")).alias("mix_place"))
    )


def document_mix(spark, data_dir: str) -> DataFrame:
    """The training mix of all documents by source: which, in which pass and in which place."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "mix_block", "mix_place")
