"""Choosing labelled rows."""

from __future__ import annotations

from fareband.llm.learning import balanced_sample


def test_copies_of_a_text_count_once(spark):
    rows = [("copied", 1)] * 50 + [("other", 1), ("copied", 0), (None, 0), (None, 0), ("left out", None)]
    sample, totals = balanced_sample(spark.createDataFrame(rows, "text string, label int"), "label", "text", 3)
    assert sorted(((r.text, r.label) for r in sample.collect()), key=str) == sorted(
        [("copied", 1), ("other", 1), ("copied", 0), (None, 0)], key=str)
    assert totals == {1: 51, 0: 3}
