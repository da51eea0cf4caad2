"""Benchmark passages against an edit distance over all substrings."""

from __future__ import annotations

import random

import numpy as np

from fareband.llm import decontaminate

# Invented filler text.
WORDS = ["stone", "river", "lamp", "quiet", "orange", "window", "paper", "seven", "garden", "metal", "under", "cloud"]


def invented(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(words))


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "z", text[at] + "q"]) + text[at + 1 :]
    return text


def test_alignment_counts_edits():
    rng = random.Random(2)
    for _ in range(200):
        segment, text = (np.frombuffer(bytes(rng.choices(b"ab", k=n)), np.uint8) for n in (rng.randint(4, 9), rng.randint(0, 14)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(segment, 1):
            row, old = [i], row
            for j, b in enumerate(text, 1):
                row.append(min(old[j - 1] + (a != b), old[j] + 1, row[j - 1] + 1))
        edits, _ = decontaminate.align(segment, text, -len(segment), len(text) + 2 * len(segment))
        assert edits == min(row)


def test_passages(spark):
    rng = random.Random(1)
    items = [(i, invented(rng, 30 + 10 * i)) for i in range(6)] + [(6, "too short"), (7, None), (None, invented(rng, 40)), (2, None)]
    docs, want = [], set()
    for n in range(60):
        text, item = invented(rng, rng.randint(5, 300)), n % 6
        passage = items[item][1]
        if n % 3 == 0:
            at = rng.randrange(len(text))
            text = text[:at] + " é " + edited(rng, passage.upper().replace(" ", "\n"), n % 5) + " " + text[at:]
            want.add((n, item))
        elif n % 3 == 1 and item > 2:  # a part of a long item
            text += " " + passage[60:230]
            want.add((n, item))
        docs.append((n, text, "x"))
    docs += [(60, None, "x"), (61, "", "x"), (62, items[0][1], "x"), (62, items[0][1], "x"), (63, "stone " * 500, "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (4 << 20, 400):
        got = decontaminate.benchmark_passages(df, bench, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want | {(62, 0)}
        assert sum(r.doc_id == 62 for r in got) == 2
        assert all(r.end - r.start == len(items[0][1]) and r.edits == 0 for r in got if r.doc_id == 62)
    assert decontaminate.benchmark_passages(df, bench.limit(0)).count() == 0
    assert decontaminate.benchmark_passages(df.limit(0), bench).count() == 0


def test_short_quotes_from_every_start(spark):
    rng = random.Random(4)
    item, size = invented(rng, 60), decontaminate.SHORTEST
    starts = range(len(item) - size + 1)
    docs = [(at, f"0123456789 {item[at : at + size]} 9876543210") for at in starts]
    docs += [(-1 - at, f"0123456789 {item[at : at + size - 6]} 9876543210") for at in starts]  # too short to count
    got = decontaminate.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                           spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(starts)
    # Segments that begin or end just outside the quote match with an edit or two.
    assert all(8 <= r.start <= 11 and 11 + size <= r.end <= 14 + size for r in got)
