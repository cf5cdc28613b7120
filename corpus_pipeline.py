"""From raw documents to token ids: a corpus pipeline of five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one works on. Its result is
written as Parquet and read again, so a failure costs one stage at most. Texts that the grader
rejects go, one text of each near-duplicate class stays, secrets are masked, sources are mixed to
their target weights, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlens.llm import mixing, near, pieces, quality, secrets
from talentlens.llm.tables import shared_path


def grade(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is likely enough to have the top grade."""
    grader = quality.train_grader(docs, quality.ratings(spark, data_dir))
    return quality.grade_texts(docs, grader).where("kept").select(docs.columns)


def deduplicate(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class: that with the least id."""
    return near.keep_one(docs)


def mask(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with marks in place of secrets."""
    return secrets.mask_secrets(docs)


def mix(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``source`` and ``ids`` of every document."""
    return pieces.encode_documents(docs, decoded=False, keep=["source"])


STAGES = [
    ("grade", grade),
    ("deduplicate", deduplicate),
    ("mask secrets", mask),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        out = stage(spark, docs, data_dir)
        path = shared_path(spark, f"corpus-{name.replace(' ', '-')}")
        out.write.parquet(path)
        docs = spark.read.schema(out.schema).parquet(path)
    return docs
