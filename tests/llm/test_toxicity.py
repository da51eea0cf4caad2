"""A lexicon learned from few texts."""

from __future__ import annotations

from fareband.llm import toxicity


def test_few_toxic_texts_give_entries(spark):
    # Made-up texts with a harmless word in place of an insult.
    rows = [(f"you grumbler number{i}", 1) for i in range(6)] + [(f"a quiet garden{i} by the river", 0) for i in range(60)]
    lexicon = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert any(entry.startswith(" grum") for entry in lexicon.weights)
