"""Secrets in texts, told apart by who else publishes them.

Every text is searched for credential-like spans. The value of each span is hashed, and the
hashes are counted over the whole corpus by distinct repositories and distinct owners. A value
that many owners publish is an example that people copy from one another; a value that stays
with few owners looks like a live credential.

Everything here is Spark SQL expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.llm.tables import materialize

#: Kinds of span in their order, with the pattern, the group that holds the value, and the
#: least length of that group. Shorter matches still use up the text they cover.
KINDS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0, 20),
)
BASE_KINDS = 3
#: A value published by so many owners counts as a copied example.
EXAMPLE_OWNERS = 3

HITS = "array<struct<kind:int,n:int,gap:int,len:int,value_len:int,hash:string>>"


def _matches(text: Column, kind: int, pattern: str, group: int) -> Column:
    """The matches of one pattern: their order, length and distance from the match before."""
    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
        F.split(text, pattern, -1).alias("between"),
    )

    def hit(both: Column, match: Column, i: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            F.lit(kind).alias("kind"),
            i.alias("n"),
            F.length(both["between"][i]).alias("gap"),
            F.length(match).alias("len"),
            F.length(value).alias("value_len"),
            F.when(
                (F.lit(kind) < BASE_KINDS)
                | (value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")),
                F.sha2(value, 256),
            ).alias("hash"),
        )

    # One struct holds both arrays, so that each pattern runs over the text once per array.
    return F.when(
        text.rlike(pattern),
        F.flatten(
            F.transform(F.array(found), lambda b: F.transform(b["m"], lambda m, i: hit(b, m, i)))
        ),
    ).otherwise(F.array().cast(HITS))


def candidates(text: Column) -> Column:
    """All matches of all kinds in ``text`` (null: empty)."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_matches(text, k, p, g) for k, (_, p, g, _) in enumerate(KINDS)])


def ownership(hits: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value (hash, owner, repository in; one row a hash).

    Duplicates are removed first, then counted in two steps, so a value that fills a third of
    the corpus is reduced before it is shuffled.
    """
    return (
        hits.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("hash")
        .agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )


def locate(scanned: DataFrame) -> DataFrame:
    """Spans with their verdicts from a table of (row, owner, repository, hits).

    One row per span: row, kind, start, end (code points, end exclusive), hash, repositories,
    owners, live. An ``opaque`` span is kept only when its value is live and it does not lie
    within a span of another kind.
    """
    each = scanned.where(F.size("hits") > 0).select(
        "row", "owner", "repository", F.explode("hits").alias("h")
    )
    order = Window.partitionBy("row", "h.kind").orderBy("h.n")
    end = F.sum(F.col("h.gap") + F.col("h.len")).over(order)
    least = F.element_at(F.array(*[F.lit(n) for *_, n in KINDS]), F.col("h.kind") + 1)
    placed = (
        each.withColumn("end", end)
        .where((F.col("h.value_len") >= least) & F.col("h.hash").isNotNull())
        .select(
            "row", "owner", "repository", F.col("h.kind").alias("kind"),
            (F.col("end") - F.col("h.len")).alias("start"), "end", F.col("h.hash").alias("hash"),
        )
    )
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    covered = F.max(F.when(F.col("kind") < BASE_KINDS, F.col("end"))).over(before)
    placed = materialize(
        placed.withColumn("covered", F.coalesce(covered, F.lit(0)))
        .where((F.col("kind") < BASE_KINDS) | (F.col("covered") <= F.col("start")))
        .drop("covered"),
        "secret-spans",
    )
    return (
        placed.join(ownership(placed), "hash")
        .withColumn("live", F.col("owners") < EXAMPLE_OWNERS)
        .where((F.col("kind") < BASE_KINDS) | F.col("live"))
        .select("row", "kind", "start", "end", "hash", "repositories", "owners", "live")
    )


def _listed(spans: Column) -> Column:
    name = lambda k: F.element_at(F.array(*[F.lit(n) for n, *_ in KINDS]), k + 1)
    return F.concat_ws(
        ",",
        F.transform(
            spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
        ),
    )


def scan_secrets(
    docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id"
) -> DataFrame:
    """One row per row of ``docs`` (repeated rows too), with ``doc_id`` and what its text holds.

    ``n_assign``, ``n_access``, ``n_hex``: spans of each kind. ``base_sha256``: digest of their
    ``kind:start:end`` list. ``spans``: that list with the spans that the ownership counts add.
    ``n_live``, ``n_examples``: spans whose value few or many owners publish. ``max_owners``: the
    most owners of one value here. A null text is empty; a null owner or repository is one more
    owner or repository; an empty table gives an empty result.
    """
    scanned = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
            candidates(F.col(text)).alias("hits"),
        ),
        "secret-scan",
    )
    of_kind = lambda k: F.count(F.when(F.col("kind") == k, 1))
    per_row = (
        locate(scanned)
        .groupBy("row")
        .agg(
            *[of_kind(k).alias(f"n_{KINDS[k][0]}") for k in range(BASE_KINDS)],
            F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("found"),
            F.count(F.when(F.col("live"), 1)).alias("n_live"),
            F.count(F.when(~F.col("live"), 1)).alias("n_examples"),
            F.max("owners").alias("max_owners"),
        )
    )
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    found = F.coalesce(F.col("found"), none)
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return scanned.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id",
        *[count(f"n_{KINDS[k][0]}") for k in range(BASE_KINDS)],
        F.sha2(_listed(F.filter(found, lambda s: s["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        _listed(found).alias("spans"),
        count("n_live"), count("n_examples"), count("max_owners"),
    )


def mask_secrets(
    docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id"
) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced: live ones by ``<SECRET>``, copied examples
    by ``<EXAMPLE_SECRET>``. All rows and all other columns stay as they are; ``n_chars``, where
    there is one, follows the new text. Overlapping spans give one mark each for what they add.
    """
    columns = docs.columns
    kept = materialize(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
            candidates(F.col(text)).alias("hits"),
        ),
        "secret-docs",
    )
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cuts = (
        locate(kept.select("row", "owner", "repository", "hits"))
        .withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
        .where(F.col("end") > F.col("from"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("from", "start", "end", "live"))).alias("cuts"))
    )
    old = F.col(f"doc.`{text}`")
    mark = lambda c: F.when(c["live"], F.lit("<SECRET>")).otherwise(F.lit("<EXAMPLE_SECRET>"))
    pieces = F.transform(
        F.col("cuts"),
        lambda c: F.concat(
            F.substring(old, c["from"] + 1, F.greatest(c["start"] - c["from"], F.lit(0))), mark(c)
        ),
    )
    last = F.element_at("cuts", -1)["end"]
    masked = F.concat(F.array_join(pieces, ""), F.substring(old, last + 1, F.length(old)))
    found, clean = kept.where(F.size("hits") > 0), kept.where(F.size("hits") == 0)
    changed = found.join(cuts, "row", "left").withColumn(
        "new", F.when(F.col("cuts").isNull(), old).otherwise(masked)
    )

    def column(c: str) -> Column:
        if c == text:
            return F.col("new").alias(c)
        if c == "n_chars":
            return F.when(F.col("cuts").isNull(), F.col("doc.n_chars")).otherwise(
                F.length("new").cast(docs.schema[c].dataType)
            ).alias(c)
        return F.col(f"doc.`{c}`").alias(c)

    return clean.select("doc.*").unionByName(changed.select(*[column(c) for c in columns]))


def secret_ownership(spark, data_dir: str) -> DataFrame:
    """Secrets of every document; its source is the owner, the document the repository."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
