"""Language identification: gradients, held-out accuracy and odd texts."""

from __future__ import annotations

import random

import numpy as np

from fareband.llm import langid

# Invented languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["str", "ung", "ach", "el"], "cc": ["é", "ou", "que", "ai"]}


def invented(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang] + ["a", "n"], k=rng.randint(1, 4))) for _ in range(words))


def test_gradients():
    rng = np.random.default_rng(0)
    network = langid.Network(["a", "b", "c"], hidden=3)
    codes, answer = rng.integers(0, 256, (9, 4)), np.array([0, 1, 2, 1])
    _, found = network.gradients(codes, answer)
    for weight, gradient in zip(network.weights(), found):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, losses = weight[at], []
        for step in (0.01, -0.01):
            weight[at] = before + step
            losses.append(network.gradients(codes, answer)[0])
        weight[at] = before
        assert np.isclose((losses[0] - losses[1]) / 0.02, gradient[at], rtol=0.02, atol=1e-4)


def test_languages(spark):
    rng = random.Random(8)
    rows = [(i, invented(rng, lang, rng.randint(3, 200)), lang) for i in range(240) for lang in [list(SYLLABLES)[i % 3]]]
    learn = spark.createDataFrame([*rows[:150], (900, None, "aa"), (901, "12", "bb"), (902, "ka to", None)], "doc_id long, text string, lang string")
    network = langid.fit(learn, per_language=40, steps=120)
    odd = [(500, None, None), (501, "", None), (502, "12 !?", None), (503, "x", None), (504, rows[151][1] * 200, rows[151][2])]
    test = spark.createDataFrame([*rows[150:], *odd], "doc_id long, text string, f string")
    got = {r.doc_id: r for r in langid.languages_of(test, network).collect()}
    assert len(got) == 95 and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3
    assert got[503].lang_pred in SYLLABLES and got[504].lang_pred == got[504].f
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[150:]]) > 0.95
    assert langid.languages_of(test.limit(0), network).count() == 0
    assert langid.fit(learn.limit(0)) is None
    assert {r.lang_pred for r in langid.languages_of(test, None).collect()} == {"und"}
