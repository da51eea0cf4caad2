"""Text quality by a factorisation machine.

Features are a text's distinct words, hashed, and ranges of statistics about its structure and size. The
score adds up the features' weights and, for every pair of features, the product of their short
vectors. All pairs are summed in linear time: half of the squared sum minus the sum of squares.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.llm.learning import balanced_sample, prior_shift

WORD_SLOTS, STATISTICS, RANGES = 1 << 16, 8, 12
LETTERS = bytes(b for b in range(256) if chr(b).isalpha() and b < 128 or b >= 128)
UPPER, SPACE = bytes(range(65, 91)), b" \t\n\r"


class Hashed(dict):
    """Slots of words seen before."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        found = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORD_SLOTS
        return found


def features(text: str, n_chars: float | None, slots: Hashed) -> tuple[list[int], list[int]]:
    """(word slots, statistics' slots) of one text; ``n_chars`` is the size its metadata state."""
    words, data = text.split(), text.encode("utf-8", "surrogatepass")
    distinct, lines, size = set(words), text.split("\n"), max(1, len(data))
    letters = size - len(data.translate(None, LETTERS))
    spaces = len(data) - len(data.translate(None, SPACE))
    share = [
        len(distinct) / max(1, len(words)),
        len(set(lines)) / len(lines),
        letters / size,
        (len(data) - len(data.translate(None, UPPER))) / max(1, letters),
        (size - letters - spaces) / size * 3,
        len(text) / max(1, len(words)) / 24,
        math.log1p(len(text)) / 14,
        1.0 if n_chars is None or n_chars != n_chars else math.log1p(max(0.0, n_chars)) / 14,
    ]
    ranges = [WORD_SLOTS + i * RANGES + min(RANGES - 1, int(s * (RANGES - 1))) for i, s in enumerate(share)]
    return [slots[w] for w in distinct], ranges


class Machine:
    def __init__(self, rank: int = 4, seed: int = 1):
        rng = np.random.default_rng(seed)
        size = WORD_SLOTS + STATISTICS * RANGES
        self.bias, self.weight = 0.0, np.zeros(size, dtype=np.float32)
        self.vector = rng.normal(0, 0.05, (size, rank)).astype(np.float32)

    @staticmethod
    def joined(rows: Sequence[tuple[list[int], list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(slots, values, first slot of each row); the words of a row together have length one."""
        slots = np.concatenate([np.array(w + s, dtype=np.int64) for w, s in rows])
        sizes = np.array([len(w) for w, _ in rows])
        own = np.stack([1 / np.sqrt(np.maximum(1, sizes)), np.ones(len(rows))], axis=1).astype(np.float32)
        values = np.repeat(own.ravel(), np.stack([sizes, np.full(len(rows), STATISTICS)], axis=1).ravel())
        return slots, values, np.cumsum(sizes + STATISTICS) - sizes - STATISTICS

    def log_odds(self, slots: np.ndarray, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(score, summed vectors) of each row."""
        vectors = self.vector[slots] * values[:, None]
        total = np.add.reduceat(vectors, first)
        squares = np.add.reduceat((vectors**2).sum(axis=1), first)
        return self.bias + np.add.reduceat(self.weight[slots] * values, first) + ((total**2).sum(axis=1) - squares) / 2, total

    def train(self, rows: list, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.08, decay: float = 1e-4) -> None:
        """Logistic loss with AdaGrad."""
        rng = np.random.default_rng(2)
        seen_w, seen_v = np.full_like(self.weight, 1e-3), np.full_like(self.vector, 1e-3)
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                slots, values, first = self.joined([rows[i] for i in chosen])
                score, total = self.log_odds(slots, values, first)
                error = ((1 / (1 + np.exp(-score)) - labels[chosen]) / len(chosen)).astype(np.float32)
                row = np.repeat(np.arange(len(chosen)), np.diff(np.append(first, len(slots))))
                used, where = np.unique(slots, return_inverse=True)
                by_w, by_v = np.zeros(len(used), np.float32), np.zeros((len(used), self.vector.shape[1]), np.float32)
                step = error[row] * values
                np.add.at(by_w, where, step)
                np.add.at(by_v, where, step[:, None] * (total[row] - self.vector[slots] * values[:, None]))
                by_w, by_v = by_w + decay * self.weight[used], by_v + decay * self.vector[used]
                seen_w[used] += by_w**2
                seen_v[used] += by_v**2
                self.weight[used] -= rate * by_w / np.sqrt(seen_w[used])
                self.vector[used] -= rate * by_v / np.sqrt(seen_v[used])
                self.bias -= rate * float(error.sum())


def fit(labelled: DataFrame, label_col: str = "quality", text_col: str = "text", size_col: str = "n_chars",
        per_label: int = 2500, totals: dict[int, int] | None = None) -> Machine:
    """A machine learned from at most ``per_label`` rows of each label (0 and 1). Without any labelled
    row every text gets the score 0.5. ``totals``: how many rows each label has, where ``labelled`` is itself a
    sample."""
    sample, counted = balanced_sample(labelled.select(label_col, text_col, size_col), label_col, text_col, per_label)

    def extracted(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        slots = Hashed()
        pairs = (features(t or "", n, slots) for t, n in zip(texts, sizes))
        return pd.Series([np.array(w + s, dtype="<i4").tobytes() for w, s in pairs], dtype=object)

    rows = sorted((bytes(r.f), int(r.label)) for r in sample.select(
        F.pandas_udf(extracted, "binary")(text_col, F.col(size_col).cast("double")).alias("f"),
        F.col(label_col).alias("label")).collect())
    machine = Machine()
    if rows:
        slots, labels = [np.frombuffer(f, "<i4").tolist() for f, _ in rows], np.array([label for _, label in rows])
        machine.train([(s[:-STATISTICS], s[-STATISTICS:]) for s in slots], labels)
        machine.bias += prior_shift(labels, totals or counted)
    return machine


def scored(docs: DataFrame, machine: Machine, text_col: str = "text", size_col: str = "n_chars") -> DataFrame:
    """``docs`` with ``score``: how likely label 1 is, from 0 to 1.

    Only the text and its stated size are read. NULL and empty texts are scored by their statistics;
    a NULL size counts as very large. ``docs`` must not have a column named score.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)  # of fixed size, about a megabyte

    def score(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        slots, out = Hashed(), []
        rows, held = [], 0
        for text, size in zip(texts, sizes):
            rows.append(features(text or "", size, slots))
            held += len(rows[-1][0])
            if held > 500_000:
                out.append(sent.value.log_odds(*Machine.joined(rows))[0])
                rows, held = [], 0
        if rows:
            out.append(sent.value.log_odds(*Machine.joined(rows))[0])
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30))) if out else np.zeros(0))

    return docs.withColumn("score", F.pandas_udf(score, "double")(text_col, F.col(size_col).cast("double")))
