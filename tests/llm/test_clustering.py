"""Clusters against a plain implementation that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from fareband.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, v int"


def plain(rows, clusters, rounds, size, scale):
    """{id: (cluster, distance)} and the centroids, by definition."""
    kept = [(i, [math.floor(scale * x) for x in e]) for i, e in rows
            if e is not None and len(e) == size and all(x is not None and math.isfinite(x) for x in e)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [near(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own) if o == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((str(i), *near(v)[::-1]) for i, v in kept), centroids


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_against_every_distance(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 4))
    rows = [(i, (centres[i % 6] + spread * rng.normal(size=4)).astype(np.float32).tolist()) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(60)]  # one common vector
    rows += [(500, None), (501, []), (502, [1.0, None, 0.0, 0.0]), (503, [1.0, math.nan, 0.0, 0.0]), (504, [math.inf, 0.0, 0.0, 0.0]),
             (505, [1.0] * 5), (None, [0.5] * 4), (3, rows[3][1]), (3, rows[9][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(5)
    for clusters in (1, 12, 900):
        got, centroids = clustering.cluster_vectors(df, clusters=clusters, rounds=4, size=4, scale=16.0)
        want, expected = plain(rows, clusters, 4, 4, 16.0)
        assert centroids.tolist() == expected
        assert sorted((str(r.vec_id), r.cluster, r.distance) for r in got.collect()) == want


def test_bounds_save_comparisons():
    rng = np.random.default_rng(1)
    centres = rng.integers(-2000, 2000, (40, 8))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-20, 20, (2000, 8))
    unknown = np.zeros(2000, int), np.ones(2000, int), np.full(2000, np.inf), np.zeros(2000)
    known = clustering.Search(centres).nearest(vectors, *unknown)
    again = clustering.Search(centres + 1, centres)
    assert (again.nearest(vectors, *known)[0] == known[0]).all() and (known[0] == np.repeat(np.arange(40), 50)).all()
    assert again.compared < 100


def test_no_vectors_and_large_components(spark):
    df = spark.createDataFrame([(1, [1e30], 1)], SCHEMA)
    assert clustering.cluster_vectors(df.limit(0), size=1)[0].count() == 0
    with pytest.raises(Exception, match="or more"):
        clustering.cluster_vectors(df, size=1)
