"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes forwards and backwards and gives every byte position a
probability for each language; a document's probabilities are the mean over all its positions. It is
trained here by backpropagation through time. Whole texts are scored: they are cut into windows of
``WINDOW`` bytes, which are read side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW, PARTS = 64, 64
FOLD = np.frombuffer(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)), dtype=np.uint8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Reader:
    """A gated recurrent unit that reads columns of bytes; gates in rows: update, reset, candidate."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.byte = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)
        self.state = rng.normal(0, 0.3, (3 * hidden, hidden)).astype(np.float32)

    def forward(self, codes: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """The state after each row of ``codes`` (positions, texts)."""
        n, h = self.hidden, np.zeros((self.hidden, codes.shape[1]), dtype=np.float32)
        for row in codes:
            x, u = np.take(self.byte, row, axis=1), self.state @ h
            gates = sigmoid(x[: 2 * n] + u[: 2 * n])
            z, r = gates[:n], gates[n:]
            c = np.tanh(x[2 * n :] + r * u[2 * n :])
            if keep is not None:
                keep.append((row, h, z, r, c, u[2 * n :]))
            h = c + z * (h - c)
            yield h

    def backward(self, kept: list, into: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weights, given the loss's gradient by each state (``into``)."""
        n, dh = self.hidden, np.zeros_like(into[0])
        by_byte, by_state = np.zeros_like(self.byte.T), np.zeros_like(self.state)
        for (row, h, z, r, c, uc), d in zip(reversed(kept), reversed(into)):
            dh = dh + d
            dc = dh * (1 - z) * (1 - c * c)
            du = np.concatenate([dh * (h - c) * z * (1 - z), dc * uc * r * (1 - r), dc * r])
            dx = np.concatenate([du[: 2 * n], dc])
            np.add.at(by_byte, row, dx.T)
            by_state += du @ h.T
            dh = dh * z + self.state.T @ du
        return by_byte.T, by_state


class Network:
    """Both readers and the layer that turns their states into languages."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = [Reader(rng, hidden), Reader(rng, hidden)]
        self.out = [rng.normal(0, 0.3, (len(languages), hidden)).astype(np.float32) for _ in range(2)]
        self.bias = np.zeros((len(languages), 1), dtype=np.float32)

    def weights(self) -> list[np.ndarray]:
        return [w for r, o in zip(self.readers, self.out) for w in (r.byte, r.state, o)] + [self.bias]

    def positions(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Probabilities (position, language, text) for ``codes`` (position, text)."""
        scores = np.empty((len(codes), len(self.languages), codes.shape[1]), dtype=np.float32)
        kept: list[list] = [[], []]
        states: list[list] = [[], []]
        for at, h in enumerate(self.readers[0].forward(codes, kept[0] if keep is not None else None)):
            np.matmul(self.out[0], h, out=scores[at])
            states[0].append(h) if keep is not None else None
        for back, h in enumerate(self.readers[1].forward(codes[::-1], kept[1] if keep is not None else None)):
            scores[len(codes) - 1 - back] += self.out[1] @ h + self.bias
            states[1].append(h) if keep is not None else None
        if keep is not None:
            keep += [kept, states]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Loss and its gradients by ``weights()``; every position should name the text's language."""
        keep: list = []
        p = self.positions(codes, keep)
        kept, states = keep
        texts = np.arange(codes.shape[1])
        loss = -float(np.log(p[:, language, texts] + 1e-9).mean())
        p[:, language, texts] -= 1
        p /= codes.size
        found, errors = [], [list(p), list(p[::-1])]
        for reader, out, k, s, e in zip(self.readers, self.out, kept, states, errors):
            by_byte, by_state = reader.backward(k, [out.T @ d for d in e])
            found += [by_byte, by_state, sum(d @ h.T for d, h in zip(e, s))]
        return loss, [*found, p.sum(axis=(0, 2))[:, None]]

    def train(self, codes: np.ndarray, language: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02) -> None:
        """Adam over random batches of texts."""
        rng = np.random.default_rng(3)
        first, second = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, codes.shape[1], batch)
            _, found = self.gradients(codes[:, chosen], language[chosen])
            for w, g, m, v in zip(self.weights(), found, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)

    def documents(self, texts: list[bytes], at_once: int = 4096) -> np.ndarray:
        """Mean probabilities (text, language) over all bytes of each text."""
        data = FOLD[np.frombuffer(b"".join(texts), dtype=np.uint8)]
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        windows = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(texts)), windows)
        inside = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = np.repeat(np.cumsum(sizes) - sizes, windows) + inside * WINDOW
        filled = np.minimum(np.repeat(sizes, windows) - inside * WINDOW, WINDOW)
        total = np.zeros((len(texts), len(self.languages)))
        steps = np.arange(WINDOW)[:, None]
        for at in range(0, len(text), at_once):
            part = slice(at, at + at_once)
            within = steps < filled[part]
            codes = data[starts[part] + steps % filled[part]]  # a short window repeats its text
            np.add.at(total, text[part], np.einsum("plt,pt->tl", self.positions(codes), within.astype(np.float32)))
        return total / np.maximum(sizes, 1)[:, None]


def training_windows(docs: DataFrame, text: Column, lang: Column, per_language: int, windows: int) -> pd.DataFrame:
    """At most ``per_language`` documents of each language, the first by a hash of their text, each as
    ``windows`` evenly spaced pieces: a sample of bounded size.

    The first are chosen within ``PARTS`` groups of scan tasks before they are chosen among all rows, so
    that no task ranks what all scan tasks found. How rows are grouped doesn't change the choice."""
    step = F.greatest(F.lit(1), F.floor(F.char_length(text) / windows)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(windows - 1)), lambda i: F.substring(text, i * step + 1, F.lit(WINDOW)))

    def first(rows: DataFrame, *group: str) -> DataFrame:
        order = F.row_number().over(Window.partitionBy(*group).orderBy("tie", "pieces"))
        return rows.withColumn("place", order).where(F.col("place") <= per_language)

    rows = (docs.where(lang.isNotNull() & text.rlike(r"\p{L}"))
            .select(lang.alias("lang"), F.xxhash64(text).alias("tie"), pieces.alias("pieces"))
            .withColumn("part", F.pmod(F.spark_partition_id(), F.lit(PARTS))))
    return (first(first(rows, "lang", "part"), "lang")
            .select("lang", "tie", F.explode("pieces").alias("piece")).toPandas()
            .sort_values(["lang", "tie", "piece"], ignore_index=True))


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400, windows: int = 6,
        hidden: int = 6, steps: int = 200) -> Network | None:
    """A network for the languages in ``labelled``; None if no row has both a language and a letter.

    It learns from a sample of at most ``per_language`` documents a language, in windows."""
    sample = training_windows(labelled, F.col(text_col), F.col(lang_col), per_language, windows)
    coded = [piece.encode() for piece in sample["piece"]]
    long = np.array([len(c) >= WINDOW // 2 for c in coded], dtype=bool)
    if long.any():
        usable = long
    else:
        usable = np.array([len(c) > 0 for c in coded], dtype=bool)
    if not usable.any():
        return None
    languages = sorted(set(sample["lang"]))
    repeated = [(c * (WINDOW // len(c) + 1))[:WINDOW] for c, u in zip(coded, usable) if u]
    codes = FOLD[np.frombuffer(b"".join(repeated), dtype=np.uint8)].reshape(-1, WINDOW).T
    answer = np.searchsorted(languages, sample["lang"][usable])
    # Every language is equally likely in a batch, however many documents it has.
    rng, groups = np.random.default_rng(5), [np.flatnonzero(answer == i) for i in range(len(languages))]
    even = np.concatenate([rng.choice(g, max(map(len, groups))) for g in groups if len(g)])
    network = Network(languages, hidden)
    network.train(codes[:, even], answer[even], steps)
    return network


def languages_of(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's mean probability over all positions.

    A NULL text, or one without a letter, is ``und`` with score 0; so is everything if there is no
    network. Only the text is read. ``docs`` must not have columns of these names.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})

    def best(texts: pd.Series) -> pd.DataFrame:
        coded = [t.encode() if t else b"" for t in texts]
        rows, at = [], 0
        while at < len(coded):  # some megabytes at a time, to bound memory
            to, size = at, 0
            while to < len(coded) and size < 1 << 22:
                size += len(coded[to])
                to += 1
            rows.append(network.documents(coded[at:to]))
            at = to
        p = np.concatenate(rows) if rows else np.zeros((0, len(network.languages)))
        return pd.DataFrame({"lang": np.array(network.languages, dtype=object)[p.argmax(axis=1)],
                             "score": np.clip(p.max(axis=1), 0.0, 1.0)})

    read = F.col(text_col).rlike(r"\p{L}")
    found = F.pandas_udf(best, "lang string, score double")(F.when(read, F.col(text_col)))
    return (docs.withColumn("_found", F.struct(found.alias("f"), F.coalesce(read, F.lit(False)).alias("read")))
            .withColumns({"lang_pred": F.when(F.col("_found.read"), F.col("_found.f.lang")).otherwise("und"),
                          "score": F.when(F.col("_found.read"), F.col("_found.f.score")).otherwise(0.0)})
            .drop("_found"))
