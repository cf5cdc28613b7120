"""Headed CSV files whose quoted fields may hold line breaks, read by as many tasks as they fill.

A line break ends a record only outside quotes, so a split of a file has to know whether it begins
inside them. A first pass counts the quotes of each split; the parity of all splits before it is
what a split needs. The second pass then joins lines to records within each split. Only a record
that crosses from one split to the next takes a shuffle.

Quotes stand around fields and are doubled inside, as in RFC 4180; a single quote between other characters is
text. Lines end with a line feed, or with a carriage return before it. Text is UTF-8.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RECORDS = "file bigint, start bigint, began boolean, ended boolean, header boolean, record string"


def _quotes(line: Column) -> Column:
    """Quotes that open, close or escape; not those within words."""
    kept = F.when(line.contains('"'), F.regexp_replace(line, r'(?<=[^,"])"(?=[^,"\r])', "")).otherwise("")
    return F.length(kept) - F.length(F.replace(kept, F.lit('"'), F.lit("")))


def _join_lines(batches, inside: set[int]):
    """Records from lines that come in order, split by split; ``inside``: splits that begin within quotes."""
    block, odd, held = None, 0, []
    out: list[tuple] = []

    def flush(ended: bool):
        nonlocal first, began, held
        if held:
            out.append((file, start, began, ended, first and start == 0, "\n".join(held)))
            first, held = False, []
        began = True

    for b in batches:
        blocks, quotes = b.column("block").to_numpy(), b.column("quotes").to_numpy()
        edges = np.r_[0, np.flatnonzero(np.diff(blocks)) + 1, len(blocks)]
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if low == high:
                continue
            if blocks[low] != block:
                if block is not None:
                    flush(not odd)
                block, first = int(blocks[low]), True
                odd = int(block in inside)
                began = not odd
                file, start = b.column("file")[low].as_py(), b.column("start")[low].as_py()
            before = (odd + np.cumsum(quotes[low:high]) - quotes[low:high]) % 2
            odd = int((odd + quotes[low:high].sum()) % 2)
            for line, within in zip(b.column("value").slice(low, high - low).to_pylist(), before.tolist(), strict=True):
                if not within:
                    flush(True)
                held.append(line)
        yield _batch(out)
        out = []
    if block is not None:
        flush(not odd)
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file", "start", "began", "ended", "header", "record"])


def csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Data records as text (``file``, ``record``), and each file's first line (``file``, ``header``).

    Blank lines are no records. A quote that is never closed makes the rest of its file one record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("block"), _quotes(F.col("value")).alias("quotes"),
    )
    # A row for each split, as Spark's own list of tasks has.
    splits = lines.withColumn("line", F.monotonically_increasing_id()).groupBy("file", "start", "block").agg(
        F.sum("quotes").alias("quotes"), F.min_by(F.when(F.col("start") == 0, F.col("value")), "line").alias("header")
    ).collect()
    inside, odd, last = set(), 0, None
    for s in sorted(splits, key=lambda s: (s["file"], s["start"])):
        odd = 0 if s["file"] != last else odd
        if odd:
            inside.add(s["block"])
        odd, last = (odd + s["quotes"]) % 2, s["file"]
    headers = spark.createDataFrame([(s["file"], s["header"]) for s in splits if s["start"] == 0], "file bigint, header string")

    found = lines.mapInArrow(lambda batches: _join_lines(batches, inside), _RECORDS)
    records = found.where("began and ended and not header").select("file", "record")
    if inside:
        parts = found.where("not (began and ended)")
        number = F.sum(F.col("began").cast("int")).over(Window.partitionBy("file").orderBy("start", "began"))
        joined = parts.withColumn("number", number).groupBy("file", "number").agg(
            F.sort_array(F.collect_list(F.struct("start", "began", "record"))).alias("parts")
        )
        records = records.unionByName(joined.select("file", F.array_join("parts.record", "\n").alias("record")))
    records = records.withColumn("record", F.regexp_replace("record", r"\r$", ""))
    return records.where("record <> ''"), headers


def csv_fields(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Texts of the columns ``names``, found by each file's own header; null where a file lacks one."""
    records, headers = csv_records(spark, path)
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}
    widths = headers.select(F.length("header") - F.length(F.replace("header", F.lit(","), F.lit(""))) + 1)
    width = widths.agg(F.max(widths.columns[0])).first()[0] or 1
    kind = ", ".join(f"c{i} string" for i in range(width))
    split = lambda c: F.from_csv(c, kind, options)
    fields = lambda c: F.array(*[F.col(c)[f"c{i}"] for i in range(width)])
    header = F.regexp_replace("header", "^\ufeff|\r$", "")
    named = headers.select("file", split(header).alias("h")).select("file", F.transform(fields("h"), lambda n: F.trim(F.replace(n, F.lit("\t"), F.lit(" ")))).alias("names"))
    # A row for each file: joined where the records are, so that a large file stays spread over its tasks.
    joined = records.select("file", split(F.col("record")).alias("r")).join(F.broadcast(named), "file")
    joined = joined.select(fields("r").alias("fields"), "names")
    at = lambda n: F.array_position("names", F.lit(n)).cast("int")
    return joined.select(*[F.when(at(n) > 0, F.try_element_at("fields", at(n))).alias(n) for n in names])
