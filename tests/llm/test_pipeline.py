"""Stages of the corpus pipeline."""

import base64
import re
import struct

import corpus_pipeline
from tallyroom.llm.bpe import encode
from tallyroom.llm.language import identify, train


def test_token_ids_decode_to_their_text(spark):
    docs = spark.createDataFrame([(1, "Two words, 漢字"), (2, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in corpus_pipeline.encoded(spark, docs, "").collect()}
    assert rows[1].n_tokens == len(struct.unpack(f"<{len(rows[1].ids) // 4}I", rows[1].ids)) > 0
    assert rows[2].n_tokens == 0
    assert rows[1].decodes and rows[2].decodes


def test_texts_go_to_python_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Some text")], "doc_id long, Text string")
    (tmp_path / "ranks").write_text("".join(f"{base64.b64encode(bytes([b])).decode()} {b}\n" for b in range(256)))
    model = train([("some text", "en"), ("etwas Text", "de")], steps=1)
    for step in (identify(docs, model), encode(docs, str(tmp_path / "ranks"), keep=False)):
        plan = step._jdf.queryExecution().optimizedPlan().toString()
        assert re.search(r"MapInArrow \w+\(row#\d+\)", plan), plan
        assert step.first()["Text"] == "Some text"
