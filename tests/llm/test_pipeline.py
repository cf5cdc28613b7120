"""The corpus pipeline from a small corpus to token ids. Texts, ratings and credentials are made up."""

from __future__ import annotations

import random

import sentencepiece

import corpus_pipeline
from talentlens.llm import pieces

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "pa", "ri") for b in ("n", "st", "ra", "lo", "mi", "t")]


def _text(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    good = {i: _text(i) for i in range(300)}
    bad = {i: " ".join("awful!!" if k % 4 == 0 else w for k, w in enumerate(_text(i).split())) for i in range(300, 450)}
    copies = {i: good[i - 500] for i in range(500, 520)}
    secret = {600: _text(600) + " password=made_up_value_1"}
    texts = good | bad | copies | secret | {700: None}
    rows = [(i, t, "en", "web" if i % 3 else "books", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1 if i in good else 0, int(i in bad)) for i in [*range(250), *range(300, 420)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id for r in got}
    assert not found & (set(bad) | set(copies))
    assert len(found & set(good)) > 240
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    assert all(r.ids == library.encode(good[r.doc_id]) for r in got if r.doc_id in good)
    assert all("made_up_value_1" not in library.decode(r.ids) for r in got)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["grade", "deduplicate", "mask secrets", "mix sources", "encode"]
