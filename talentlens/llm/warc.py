"""Web archives: writing WARC files, reading them back, and merging their capture indexes.

A record ends with two line breaks, so Spark's text writer with that separator writes plain WARC
files to any store that Spark can write to. Its reader gives the same bytes back in pieces, from
which records are cut by their stated length; a payload may hold the separator.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from talentlens.llm.tables import materialize, shared_path

BREAK = "\r\n"
SEPARATOR = BREAK * 2
#: Payloads shorter than this are always stored in full.
LEAST_REVISIT = 0
CAPTURED = "2024-01-01T00:00:00Z"
#: Captures of an index that one task merges.
MERGED_ROWS = 200_000


def url_key(url: Column) -> Column:
    """The URL with its host reversed, in lower case and without scheme, port 80 or 443 and ``www``,
    so that a site's pages sort together: ``com,example)/path``."""
    url = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_replace(F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)", 1), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://)?[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(path == "", "/").otherwise(path))


def digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in base 32, the form that web archives use."""
    sha = F.sha1(F.encode(payload, "UTF-8"))
    # Ten hexadecimal digits are eight in base 32, which ``conv`` writes as 0-9 and A-V.
    digits = [F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured: str = CAPTURED) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to gzipped WARC files in ``path``.

    Of records with equal payloads the one with the least page_id is a response; the others are
    revisits that name it and have no payload. Of repeated rows with that page_id one is the response.
    A null html is an empty payload; rows without an id come after all others. A file is one gzip
    member, to be read from its start.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).alias("html"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("sha", digest(F.col("html")))
    rows = materialize(rows, "archive-pages")
    first = rows.groupBy("sha").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("none"), "page_id", "row")).alias("first")
    )
    # Only ids and digests are joined by digest; a payload that a third of all pages have is no load.
    marks = materialize(
        rows.select("row", "sha").join(first, "sha").select(
            F.col("row").alias("of"), (F.col("row") == F.col("first.row")).alias("full"), F.col("first.page_id").alias("original")
        ),
        "archive-marks",
    )
    size = F.octet_length("html")
    full = F.col("full") | (size < LEAST_REVISIT)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK))
    uri = F.regexp_replace("url", r"[\x00-\x20]", "")
    head = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        line("WARC-Type", F.when(full, "response").otherwise("revisit")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha"))),
        line("WARC-Payload-Length", size),
        F.when(full, F.lit("")).otherwise(
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("original").cast("string"), F.lit("")), F.lit(">")))
        ),
        line("Content-Length", F.when(full, size).otherwise(0)),
        F.lit(BREAK),
    )
    records = rows.join(marks, F.col("row") == F.col("of")).select(
        F.concat(head, F.when(full, F.col("html")).otherwise("")).alias("value")
    )
    records.write.option("lineSep", SEPARATOR).option("compression", "gzip").text(path)


def cut_records(pieces):
    """(head fields, payload) of each record in a stream of what stood between two separators.

    Once a head is read, pieces are only collected until the stated length is there.
    """
    separator = SEPARATOR.encode()
    parts, size, fields, start, need = [], 0, None, 0, 0
    for piece in pieces:
        parts += [piece, separator]
        size += len(piece) + len(separator)
        if size < need:
            continue
        held, at = b"".join(parts), 0
        while True:
            if fields is None:
                begin = held.find(b"WARC/", at)
                end = held.find(separator, begin)
                if begin < 0 or end < 0:
                    break
                fields = dict(x.split(": ", 1) for x in held[begin:end].decode().split(BREAK)[1:] if ": " in x)
                start = end + len(separator)
                need = start + int(fields["Content-Length"]) + len(separator)
            if len(held) < need:
                break
            yield fields, held[start : need - len(separator)]
            fields, at, need = None, need, 0
        parts, size = [held[at:]], len(held) - at
        if fields is not None:
            start, need = start - at, need - at


def read_archives(spark, path: str) -> DataFrame:
    """One row a record of the WARC files in ``path``, with ``payload`` checked against its digest."""
    lines = spark.read.option("lineSep", SEPARATOR).text(path)

    def parse(batches):
        number = lambda x: int(x[10:-1]) if x and x[10:-1] else None
        rows = []

        def flush():
            table = pa.Table.from_pylist(rows, schema)
            rows.clear()
            return table.combine_chunks().to_batches()

        size = 0
        for f, payload in cut_records(x.as_py().encode() for b in batches for x in b.column(0)):
            sha = f["WARC-Payload-Digest"].removeprefix("sha1:")
            if f["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != sha:
                raise ValueError(f"damaged record {f['WARC-Record-ID']}")
            rows.append({
                "page_id": number(f["WARC-Record-ID"]), "url": f["WARC-Target-URI"], "captured": f["WARC-Date"],
                "record_type": f["WARC-Type"], "refers_to": number(f.get("WARC-Refers-To")),
                "payload_bytes": int(f["WARC-Payload-Length"]),
                "payload_digest": sha, "payload": payload.decode(),
            })
            size += len(payload)
            if size > 8_000_000 or len(rows) >= 5000:
                yield from flush()
                size = 0
        yield from flush()

    text, number = pa.string(), pa.int64()
    schema = pa.schema([
        ("page_id", number), ("url", text), ("captured", text), ("record_type", text), ("refers_to", number),
        ("payload_bytes", number), ("payload_digest", text), ("payload", text),
    ])
    return lines.mapInArrow(
        parse,
        "page_id bigint, url string, captured string, record_type string, refers_to bigint, payload_bytes bigint, "
        "payload_digest string, payload string",
    )


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, the winner goes up."""

    def __init__(self, runs: list[list]):
        self._runs, self._at, k = runs, [0] * len(runs), len(runs)
        self._losers = [-1] * max(1, k)
        for run in range(k):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        a_left, b_left = self._at[a] < len(self._runs[a]), self._at[b] < len(self._runs[b])
        if not (a_left and b_left):
            return a_left or (not b_left and a < b)
        return (self._runs[a][self._at[a]], a) < (self._runs[b][self._at[b]], b)

    def _play(self, run: int) -> None:
        node = (run + len(self._runs)) // 2
        while node > 0:
            other = self._losers[node]
            if other < 0:  # the first to come here waits for its match
                self._losers[node] = run
                return
            if self._beats(other, run):
                self._losers[node], run = run, other
            node //= 2
        self._losers[0] = run

    def __iter__(self):
        while self._runs and self._at[run := self._losers[0]] < len(self._runs[run]):
            yield self._runs[run][self._at[run]]
            self._at[run] += 1
            self._play(run)


def merge_indexes(captures: DataFrame, rows: int = MERGED_ROWS) -> DataFrame:
    """``captures`` in the order of URL key, capture time and page_id, over all partitions.

    What a task has read is a run, which it sorts by itself and writes to the shared folder. Ranges
    of the whole key, of about ``rows`` captures each, then merge their parts of all runs with a
    loser tree. One site may fill many ranges, and so may repeated captures. Adds ``url_key``; rows
    without a page_id come after others of their time. Only index columns should come here, not
    payloads.
    """
    order = ["url_key", "captured", F.asc_nulls_last("page_id")]
    keyed = captures.withColumn("url_key", url_key(F.col("url")))
    keyed = keyed.select("url_key", "captured", "page_id", *[c for c in captures.columns if c not in ("url_key", "captured", "page_id")])
    runs = keyed.sortWithinPartitions(*order).withColumn("place_in_runs", F.monotonically_increasing_id())
    runs = materialize(runs, "capture-runs")
    ranges = max(int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // rows))
    dealt = runs.repartitionByRange(ranges, *order, "place_in_runs").sortWithinPartitions("place_in_runs")
    index = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in keyed.schema.fields])

    def merge(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        key, when, page, place = (table.column(c).to_pylist() for c in ("url_key", "captured", "page_id", "place_in_runs"))
        runs: dict[int, list] = {}  # of keys, in order, each with its row's number
        for row, (k, w, p, at) in enumerate(zip(key, when, page, place, strict=True)):
            runs.setdefault(at >> 33, []).append((k, w is not None, w or "", p is None, p or 0, row))
        merged = table.take(pa.array([k[-1] for k in LoserTree([*runs.values()])], pa.int64()))
        merged = merged.select(index.names).cast(index)
        yield from merged.combine_chunks().to_batches(10_000)

    return dealt.mapInArrow(merge, keyed.schema)


def capture_history(spark, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list their captures in the order of the index."""
    path = shared_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    history = merge_indexes(read_archives(spark, path).drop("payload"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return history.select(*first, *[c for c in history.columns if c not in first])
