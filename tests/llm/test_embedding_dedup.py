"""Near-duplicate vectors against the cosines of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fareband.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, node int"


def by_all_pairs(rows, least):
    """{row number: (links, smallest id reached)}."""
    def usable(e, label):
        return label is not None and e and all(x is not None and math.isfinite(x) for x in e) and any(e)

    n = len(rows)
    root, links = list(range(n)), [0] * n
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    good = [i for i, (_, e, label) in enumerate(rows) if usable(e, label)]
    unit = {i: np.array(rows[i][1], float) / np.linalg.norm(np.array(rows[i][1], float)) for i in good}
    for at, i in enumerate(good):
        for j in good[at + 1 :]:
            if rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least:
                links[i], links[j] = links[i] + 1, links[j] + 1
                root[find(i)] = find(j)
    lowest = {}
    for i in range(n):
        lowest[find(i)] = min(lowest.get(find(i), rows[i][0]), rows[i][0])
    return sorted((rows[i][0], links[i], lowest[find(i)]) for i in range(n))


@pytest.mark.parametrize("cell", [16_000, 60])
def test_against_all_pairs(spark, cell):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(700):
        e = rng.normal(size=32)
        if i % 3 and rows:  # a copy at a cosine around the threshold, or one much nearer
            e = np.array(rows[rng.integers(len(rows)) if i % 6 else 0][1]) + rng.normal(size=32) * (0.38 if i % 5 else 0.1)
        rows.append((i, (e * (1 + i % 4)).astype(np.float32).tolist(), int(rng.integers(3)) if i % 7 else 0))
    rows += [(700 + i, rows[5][1], rows[5][2]) for i in range(80)]  # one common vector
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 32, 1), (903, [None] + [1.0] * 31, 1), (904, [math.nan] * 32, 1),
             (905, rows[9][1], None), (906, [1.0, 2.0], 1), (907, [1.0, 2.1], 1), (908, rows[8][1][:31], rows[8][2]), (8, rows[8][1], rows[8][2])]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = embedding_dedup.near_duplicates(df, cell=cell, per_list=100)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got.collect()) == by_all_pairs(rows, 0.93)


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None, 1, 1)], SCHEMA)
    assert embedding_dedup.near_duplicates(df.limit(0)).count() == 0
    assert [tuple(r) for r in embedding_dedup.near_duplicates(df).collect()] == [(1, 0, 1)]
