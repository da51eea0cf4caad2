"""Centroid clustering with exact integer arithmetic, skipping most distances by bounds.

Vectors become integers, so sums, means and comparisons are exact and don't depend on how the rows are
spread. Between rounds every vector remembers its nearest and second-nearest centroid and how far they
are at most and at least. After the centroids have moved, most vectors are provably still nearest to
their own. For the others the search starts at the closer of the two remembered centroids and visits
that one's neighbours by distance. It stops at the edge of a ball that shrinks whenever a nearer
centroid turns up. Survivors are compared by their integer distances, equal ones by their number.

Only the centroids, of which there are a fixed number, come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.llm.tables import stored

#: Largest integer component: squared distances of up to 64 components then fit a long.
LARGEST = 1 << 27
#: Room for rounding in bounds, which are floating-point numbers.
SLACK = 1e-9
STATE = "id {id}, v array<int>, cluster int, second int, upper double, lower double, distance long"


def integers(vector: Column, size: int, scale: float) -> Column:
    """floor(scale * component) of a vector with exactly ``size`` finite components, else NULL."""
    known = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    too_large = F.raise_error(F.lit(f"a scaled component is {LARGEST} or more")).cast("array<int>")
    return F.when((F.size(vector) == size) & known, F.when(fits, scaled.cast("array<int>")).otherwise(too_large))


class Search:
    """Finds the nearest and second-nearest of some centroids for many vectors at once."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.at = centroids
        apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=-1)
        self.apart = np.sqrt(apart.astype(float))
        self.order = np.argsort(self.apart, axis=1, kind="stable")
        self.half = np.sort(self.apart, axis=1)[:, 1] / 2 if len(centroids) > 1 else np.full(1, np.inf)
        self.moved = np.zeros(len(centroids)) if before is None else np.sqrt(((centroids - before) ** 2).sum(axis=1).astype(float))
        self.compared = 0

    def distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        self.compared += len(vectors)
        return ((vectors - self.at[numbers]) ** 2).sum(axis=1)

    def nearest(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray,
                lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(nearest, second-nearest, upper, lower) from those of the round before."""
        first, second, upper = first.copy(), second.copy(), upper + self.moved[first]
        if len(self.at) == 1:
            return first, second, upper, lower
        # Any other centroid came nearer by no more than the largest move among the others.
        fastest = np.argsort(-self.moved, kind="stable")[:2]
        lower = lower - np.where(first == fastest[0], self.moved[fastest[1]], self.moved[fastest[0]])
        open_ = np.flatnonzero(upper * (1 + SLACK) + SLACK >= np.maximum(lower, self.half[first]))
        own = self.distances(vectors[open_], first[open_])
        upper[open_] = np.sqrt(own)
        still = upper[open_] * (1 + SLACK) + SLACK >= np.maximum(lower[open_], self.half[first[open_]])
        open_, own = open_[still], own[still]
        v, a, b = vectors[open_], first[open_], second[open_]
        other = self.distances(v, b)
        swap = (other < own) | ((other == own) & (b < a))
        a, b, near, far = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, other, own), np.where(swap, own, other)
        start, reach = a.copy(), np.sqrt(near)
        left = np.arange(len(open_))
        for place in range(len(self.at)):
            number = self.order[start[left], place]
            # A centroid further from the start than this is further from the vector than its second-nearest.
            inside = self.apart[start[left], number] <= (reach[left] + np.sqrt(far[left])) * (1 + SLACK) + SLACK
            left, number = left[inside], number[inside]
            if not len(left):
                break
            new = (number != a[left]) & (number != b[left])
            rows, number = left[new], number[new]
            found = self.distances(v[rows], number)
            best = (found < near[rows]) | ((found == near[rows]) & (number < a[rows]))
            next_ = ~best & ((found < far[rows]) | ((found == far[rows]) & (number < b[rows])))
            r = rows[best]
            b[r], far[r], a[r], near[r] = a[r], near[r], number[best], found[best]
            r = rows[next_]
            b[r], far[r] = number[next_], found[next_]
        first[open_], second[open_] = a, b
        upper[open_], lower[open_] = np.sqrt(near), np.sqrt(far)
        return first, second, upper, lower


def _assign(centroids: np.ndarray, before: np.ndarray | None):
    def over(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = Search(centroids, before)
        for frame in frames:
            if not len(frame):
                continue
            vectors = np.stack(frame["v"].to_numpy()).astype(np.int64)
            state = search.nearest(vectors, *(frame[c].to_numpy() for c in ("cluster", "second", "upper", "lower")))
            distance = ((vectors - centroids[state[0]]) ** 2).sum(axis=1)
            yield frame.assign(cluster=state[0], second=state[1], upper=state[2], lower=state[3], distance=distance)

    return over


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40,
                    rounds: int = 5, size: int = 64, scale: float = 256.0, seed: str = "2") -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) for every vector kept, and the integer centroids.

    Kept are vectors with exactly ``size`` components, none NULL or non-finite; ``distance`` is the squared one to
    the vector's centroid. The first centroids are the vectors whose ids have the smallest SHA-256 after the
    seed and a colon, the smaller vector first where an id is repeated; a NULL id counts as empty text. With fewer
    vectors there are fewer clusters, and an empty table gives an empty result. A centroid left
    without vectors stays where it is. Rows that repeat an id or a vector are returned as often as they occur;
    other columns are not read. Components of 2^27 or more after scaling stop the job.
    """
    kept = stored(vectors.select(F.col(id_col).alias("id"), integers(F.col(vector_col), size, scale).alias("v"))
                  .where("v is not null"), "vectors")
    drawn = F.sha2(F.concat(F.lit(seed + ":"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = kept.select("v", drawn.alias("drawn")).orderBy("drawn", "v").limit(clusters).collect()
    if not start:
        return kept.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, size), np.int64)
    centroids, before = np.array([r.v for r in start], dtype=np.int64), None
    unknown = {"cluster": F.lit(0), "second": F.lit(min(1, len(start) - 1)), "upper": F.lit(float("inf")),
               "lower": F.lit(0.0), "distance": F.lit(0).cast("long")}
    state = kept.withColumns(unknown)
    schema = STATE.format(id=kept.schema["id"].dataType.simpleString())
    for turn in range(rounds + 1):
        state = stored(state.mapInPandas(_assign(centroids, before), schema), "clusters")
        if turn < rounds:
            sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(size)])
            before, centroids = centroids, centroids.copy()
            for r in sums.collect():  # one row per cluster
                centroids[r.cluster] = [r[f"s{i}"] // r.n for i in range(size)]
    return state.select(F.col("id").alias(id_col), "cluster", "distance"), centroids
