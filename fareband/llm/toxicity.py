"""Toxicity by a weighted lexicon.

Texts are folded first, so that look-alike letters and digits in place of letters don't hide a word.
An Aho-Corasick automaton then finds all entries of the lexicon in one pass; hits inside an
exception phrase don't count. The summed weights, divided by the root of the text's length, give the score.

The lexicon's entries are words and beginnings of words that are much more frequent in texts
labelled toxic; their weights are the logarithms of how much more frequent they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.llm.learning import balanced_sample, prior_shift

#: Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {"а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
              "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
              "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i"}
#: Digits and signs written for letters.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Harmless phrases with words that are often insults.
EXCEPTIONS = ["trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown", "loser bracket"]
_SPLIT = {c: " " for c in "\t\n\r\v\f!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~ ​"}
_WIDE = {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
TABLE = str.maketrans(HOMOGLYPHS | SUBSTITUTIONS | _SPLIT | _WIDE)
SHORTEST_STEM, LONGEST_STEM = 4, 8


def folded(text: str | None) -> str:
    """Lower case, without disguises, with a space around every word."""
    return f" {(text or '').lower().translate(TABLE)} "


class Lexicon:
    """Entries like ``" word "`` or ``" stem"`` with their weights."""

    def __init__(self, weights: dict[str, float], exceptions: list[str] = EXCEPTIONS):
        self.weights, self.exceptions = weights, [folded(e) for e in exceptions]
        self.slope, self.shift = 1.0, -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), -1.0))
        if len(found):
            found.make_automaton()
        return found

    @staticmethod
    def density(text: str | None, automaton: ahocorasick.Automaton) -> float:
        """Weights of the entries found, by the root of the number of words."""
        text = folded(text)
        if not len(automaton):
            return 0.0
        best: dict[int, float] = {}  # a word counts once, with its heaviest entry
        spared: list[tuple[int, int]] = []
        for end, (size, weight) in automaton.iter(text):
            start = end - size + 1
            if weight < 0:
                spared.append((start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
        total, upto, phrases = sum(best.values()), 0, iter(sorted(spared))
        if spared:  # one sweep over words and phrases, both by their start
            phrase = next(phrases, None)
            for at in sorted(best):
                while phrase and phrase[0] <= at:
                    upto, phrase = max(upto, phrase[1]), next(phrases, None)
                total -= best[at] if at < upto else 0.0
        return total / (text.count(" ") + 10) ** 0.5


def _terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts of each label have each word and each beginning of a word."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for frame in frames:
        for text, label in zip(frame["text"], frame["label"]):
            words = set(folded(text).split())
            stems = {f" {w[:n]}" for w in words for n in range(SHORTEST_STEM, min(LONGEST_STEM, len(w)) + 1)}
            counts[int(label)].update(stems | {f" {w} " for w in words})
    terms = sorted(counts[0].keys() | counts[1].keys())
    for at in range(0, len(terms), 50_000):
        part = terms[at : at + 50_000]
        yield pd.DataFrame({"term": part, "clean": [counts[0][t] for t in part], "toxic": [counts[1][t] for t in part]})


def fit(labelled: DataFrame, label_col: str = "toxic", text_col: str = "text", per_label: int = 4000,
        entries: int = 2000, least_weight: float = 2.5, enough: float = 3.5, exceptions: list[str] = EXCEPTIONS,
        totals: dict[int, int] | None = None) -> Lexicon:
    """A lexicon of at most ``entries`` entries, learned from at most ``per_label`` texts of each label.

    Half of the texts give the entries, the other half how the score depends on them. Without labelled
    texts the lexicon is empty and every score is low. ``totals``: how many rows each label has, where
    ``labelled`` is itself a sample.
    """
    sample, counted = balanced_sample(labelled.select(label_col, text_col), label_col, text_col, per_label)
    rows = sample.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"), F.pmod("_tie", F.lit(2)).alias("half"))
    of = {int(r[0]): int(r[1]) for r in rows.where("half = 0").groupBy("label").count().collect()}
    toxic, clean = of.get(1, 0), of.get(0, 0)
    # Few toxic texts can't repeat a word often; then the weight alone has to tell.
    least_texts = max(min(4, 2 + toxic // 10), toxic // 200)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = (rows.where("half = 0").mapInPandas(_terms, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= least_texts).withColumn("weight", weight)
             .where(F.col("weight") >= least_weight)
             .orderBy(F.desc("weight"), F.desc("toxic"), "term").limit(entries).collect())
    weights: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (len(r.term.rstrip()), r.term)):
        word = r.term.rstrip()
        if not any(weights.get(word[:n], 0.0) >= min(r.weight - 0.7, enough) for n in range(SHORTEST_STEM + 1, len(word) + 1)):
            weights[r.term] = float(r.weight)
    lexicon = Lexicon(weights, exceptions)
    other = rows.where("half = 1").select("label", _density(lexicon)("text").alias("x")).collect()
    if other:
        x, y = np.array([r.x for r in other]), np.array([float(r.label) for r in other])
        lexicon.slope, lexicon.shift = _logistic(x, y)
        lexicon.shift += prior_shift(y, totals or counted)
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a weak pull towards zero."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.05
        step = np.linalg.solve(hessian, design.T @ (y - p) - 0.05 * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def _density(lexicon: Lexicon):
    def density(texts: pd.Series) -> pd.Series:
        automaton = lexicon.automaton()
        return texts.map(lambda t: lexicon.density(t, automaton), na_action=None).astype("float64")

    return F.pandas_udf(density, "double")


def scored(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``: how likely a text is toxic, from 0 to 1. NULL counts as an empty text.
    Only the text is read; ``docs`` must not have a column named score."""
    log_odds = _density(lexicon)(text_col) * lexicon.slope + lexicon.shift
    return docs.withColumn("score", 1 / (1 + F.exp(-log_odds)))
