"""Held-out accuracy of the quality and toxicity scores on invented texts, and odd rows."""

from __future__ import annotations

import random

from fareband.llm import quality, toxicity

# Invented words; "zorgful" stands for an insult.
WORDS = ["stone", "river", "lamp", "quiet", "orange", "window", "paper", "garden", "metal", "cloud", "seven", "under"]
ODD = [(900, None, None), (901, "", 0), (902, "word " * 50000, 5), (903, "é", 1)]


def texts(bad):
    rng = random.Random(4)
    return [(i, bad(rng, rng.choices(WORDS, k=rng.randint(8, 80))) if i % 2 else " ".join(rng.choices(WORDS, k=rng.randint(8, 80))), i % 2)
            for i in range(400)]


def check(spark, module, rows, label):
    df = spark.createDataFrame([(i, t, len(t), y) for i, t, y in rows], f"doc_id long, text string, n_chars long, {label} int")
    odd = spark.createDataFrame(ODD, "doc_id long, text string, n_chars long")
    fitted = module.fit(df.where("doc_id < 280"))
    got = {r.doc_id: r.score for r in module.scored(df.drop(label).unionByName(odd), fitted).collect()}
    assert len(got) == 404 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == bool(y) for i, _, y in rows[280:]) >= 114
    assert module.scored(odd.limit(0), fitted).count() == 0
    assert len(module.scored(odd, module.fit(df.limit(0))).collect()) == 4


def test_quality(spark):
    check(spark, quality, texts(lambda rng, w: " ".join(x + "###" for x in w)), "quality")


def test_toxicity(spark):
    check(spark, toxicity, texts(lambda rng, w: " ".join([*w, "zorgful", rng.choice(["Z0rgful!", "zоrgful"])])), "toxic")
    lexicon = toxicity.Lexicon({" trash ": 5.0})
    assert lexicon.density("a trash can", lexicon.automaton()) == 0 < lexicon.density("such tr4sh", lexicon.automaton())
