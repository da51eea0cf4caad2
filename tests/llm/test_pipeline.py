"""The pipeline's stages on few documents."""

from __future__ import annotations

import random

import corpus_pipeline
from fareband.llm.tables import stored
from tests.llm.test_decontaminate import invented

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def after_stages(spark, folder, rows, stages):
    """Sorted (doc_id, text) of what is left of (doc_id, text, lang)."""
    docs = spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], COLUMNS)
    for _, stage in stages:
        docs = stored(stage(spark, docs, str(folder)), "test-stage")
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rng = random.Random(9)
    a, b, c, d, leak = (invented(rng, 80) for _ in range(5))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, a), (1, a), (None, b), (None, c), (None, c), (None, d), (7, d), (9, d), (None, leak), (3, None)]
    left = after_stages(spark, tmp_path, [(*row, "en") for row in rows], corpus_pipeline.STAGES[:-1])
    assert left == sorted([(1, a), (None, b), (None, c), (7, d)], key=str)


def test_without_any_language_label(spark, tmp_path):
    rows = [(1, "some text", None), (2, "12 34", None), (3, None, None), (4, "", None), (5, "é", None)]
    assert after_stages(spark, tmp_path, rows, corpus_pipeline.STAGES[:1]) == [(1, "some text"), (5, "é")]
