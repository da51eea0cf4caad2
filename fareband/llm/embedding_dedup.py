"""Near-duplicate vectors by product quantisation.

Vectors of unit length are near duplicates when their distance is small. A coarse quantiser, fitted on a
bounded sample, puts every vector into an inverted list; what is left of it after its list's centre is
coded by subspaces, one byte for each. The distance between a vector and a code is a sum of table
look-ups. As the error of every code is known and stored, a look-up distance above the threshold plus that error
rules a pair out for certain; the cosine of the remaining pairs is then computed exactly.

A vector looks into its own list and into those whose border it is near to. A near duplicate lies beyond a border
only if its difference points there; differences spread over all dimensions, so ``margin`` standard
deviations of such a difference suffice.

Equal vectors are compared once. Vectors of a label are compared in cells: all together while they fit one
cell, else by list and part of a list. Of the links in a cell only their number for each vector and a
spanning forest leave it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareband.llm.components import connected_components
from fareband.llm.heavy import join_groups
from fareband.llm.simhash import spanning_links
from fareband.llm.tables import stored

SUBSPACES, CODES = 8, 256


def _means(points: np.ndarray, count: int, turns: int = 6) -> np.ndarray:
    """Centres of ``count`` groups of points, by a few rounds of averaging."""
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(turns):
        own = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        size = np.bincount(own, minlength=count)
        for d in range(points.shape[1]):
            centres[:, d] = np.where(size, np.bincount(own, points[:, d], count) / np.maximum(1, size), centres[:, d])
    return centres


class Quantiser:
    """Inverted lists and subspace codes for vectors of unit length."""

    def __init__(self, sample: np.ndarray, lists: int, reach: float):
        self.size, self.reach = sample.shape[1], reach
        self.width = -(-self.size // SUBSPACES)
        self.lists = _means(sample, min(lists, len(sample)))
        self.apart = np.sqrt(((self.lists[:, None] - self.lists[None]) ** 2).sum(axis=-1)) + 1e-12
        rest = self.split(sample - self.lists[self.own(sample)[0]])
        self.books = np.stack([_means(rest[:, s], min(CODES, len(sample))) for s in range(SUBSPACES)])

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors by subspace, the last one filled up with zeros."""
        return np.pad(vectors, ((0, 0), (0, self.width * SUBSPACES - self.size))).reshape(len(vectors), SUBSPACES, self.width)

    def own(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's list, and into which lists it looks: those whose border is within reach."""
        squares = (self.lists**2).sum(axis=1) - 2 * vectors @ self.lists.T
        own = squares.argmin(axis=1)
        return own, squares - squares[np.arange(len(own)), own][:, None] <= 2 * self.apart[own] * self.reach

    def encode(self, vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what the lists' centres leave, and the length of what the codes leave."""
        rest = self.split(vectors - self.lists[own])
        codes = np.stack([((b**2).sum(axis=1) - 2 * rest[:, s] @ b.T).argmin(axis=1) for s, b in enumerate(self.books)], axis=1)
        return codes.astype(np.uint8), np.sqrt(((rest - self.books[np.arange(SUBSPACES), codes]) ** 2).sum(axis=(1, 2)))

    def distances(self, vectors: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances from every vector to every code of one list, from tables."""
        rest, out = self.split(vectors - self.lists[number]), np.zeros((len(vectors), len(codes)), np.float32)
        for s, book in enumerate(self.books):
            table = (rest[:, s] ** 2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * rest[:, s] @ book.T
            out += table.astype(np.float32)[:, codes[:, s]]
        return out


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(float)
    found /= np.abs(found).max(axis=1, keepdims=True)  # very large or small components keep their precision
    return found / np.sqrt((found**2).sum(axis=1, keepdims=True))


def _listed(models: dict[int, Quantiser]):
    """Adds each vector's own list and the lists it looks into."""
    def over(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby("size"):
                own, looks = models[int(size)].own(_unit(part["vector"]))
                probes = [np.flatnonzero(row).astype(np.int32) for row in looks]
                yield part.assign(list=own.astype(np.int32), probes=probes)

    return over


def _linked(models: dict[int, Quantiser], least: float, at_once: int = 1024):
    """Links in each cell. Rows come sorted by cell, a cell's members before the vectors that only look in."""
    radius = np.sqrt(max(0.0, 2 - 2 * least))

    def compare(model: Quantiser, looking: pd.DataFrame, members: dict) -> Iterator[pd.DataFrame]:
        for at in range(0, len(looking), at_once):
            part = looking.iloc[at : at + at_once]
            vectors, nodes, copies = _unit(part["vector"]), part["node"].to_numpy(), part["copies"].to_numpy()
            looks = model.own(vectors)[1]
            for number, (unit, codes, error, node, count) in members.items():
                rows = np.flatnonzero(looks[:, number])
                if not len(rows):
                    continue
                close = np.maximum(0, model.distances(vectors[rows], number, codes)) <= ((radius + error) * (1 + 1e-4) + 1e-4) ** 2
                x, y = np.nonzero(close & (nodes[rows][:, None] < node[None, :]))  # each pair once
                for first in range(0, len(x), 100_000):
                    i, j = rows[x[first : first + 100_000]], y[first : first + 100_000]
                    near = np.einsum("ij,ij->i", vectors[i], unit[j]) >= least
                    i, j = i[near], j[near]
                    a, b = spanning_links(nodes[i], node[j])
                    counted = pd.DataFrame({"a": np.concatenate([nodes[i], node[j]]), "n": np.concatenate([count[j], copies[i]])})
                    counted = counted.groupby("a", as_index=False)["n"].sum()
                    yield pd.DataFrame({"a": a, "b": b, "n": 0})
                    yield counted.assign(b=counted["a"])[["a", "b", "n"]]

    def ready(model: Quantiser, members: pd.DataFrame) -> dict:
        unit, out = _unit(members["vector"]), {}
        for number, at in members.reset_index().groupby("list").indices.items():
            codes, error = model.encode(unit[at], np.full(len(at), number))
            out[number] = unit[at], codes, error, members["node"].to_numpy()[at], members["copies"].to_numpy()[at]
        return out

    def over(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, waiting, members = None, [], None
        def settle() -> Iterator[pd.DataFrame]:
            nonlocal members, waiting
            if waiting:
                own = pd.concat(waiting)
                members, waiting = ready(models[int(own["size"].iloc[0])], own), []
                yield from compare(models[int(own["size"].iloc[0])], own, members)

        for frame in frames:
            for (key, guest), part in frame.groupby(["cell", "guest"], sort=False):
                if key != cell:
                    yield from settle()
                    cell, members = key, None
                if guest:
                    yield from settle()
                    if members:
                        yield from compare(models[int(part["size"].iloc[0])], part, members)
                else:
                    waiting.append(part)
        yield from settle()

    return over


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    least: float = 0.93, margin: float = 4.0, cell: int = 16_000, per_list: int = 1000, most_lists: int = 1024,
                    sample: int = 20_000) -> DataFrame:
    """(id, n_links, component_id) for every row: how many other rows have the same label and a cosine of at
    least ``least``, and the smallest id that such links reach, the row's own included.

    Rows link with nothing if the label is NULL or the vector is NULL, empty, zero or holds NULL or non-finite
    components; vectors of different length don't link either. Rows that repeat an id or a vector count as
    often as they occur; an empty table gives an empty result; other columns are not read.

    ``margin``: how many standard deviations beyond a border near duplicates are looked for. ``cell``: vectors compared in
    one task. ``per_list``, ``most_lists``: size aimed at for an inverted list, and the largest number of lists.
    ``sample``: vectors on which the quantiser is fitted; all are indexed.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col(label_col).isNotNull() & (F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0)
    key = F.when(F.coalesce(usable, F.lit(False)), F.concat_ws("-", *[F.xxhash64(F.lit(seed), label_col, v) for seed in (1, 2)]))
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), v.alias("vector"), key.alias("key")), "vectors")
    keyed = rows.where("key is not null")
    distinct = stored(keyed.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("label").alias("label"),
                                               F.first("vector").alias("vector"))
                      .select("*", F.size("vector").alias("size"), F.monotonically_increasing_id().alias("node")), "distinct-vectors")
    models = {}
    for r in distinct.groupBy("size").count().collect():  # one row per length of a vector
        drawn = distinct.where(F.col("size") == r["size"]).select("vector", "key").orderBy(F.xxhash64("key"), "key").limit(sample).toPandas()
        spread = float(np.sqrt(max(0.0, 2 - 2 * least) / r["size"]))  # of a near duplicate's difference, in one direction
        models[r["size"]] = Quantiser(_unit(drawn["vector"]), int(min(most_lists, max(4, r["count"] // per_list))), margin * spread)
    links = _links(distinct, models, least, cell) if models else None
    alone = rows.where("key is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if links is None:
        return alone.withColumnRenamed("id", id_col)
    roots = connected_components(links.select("a", "b"))
    near = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    rooted = (distinct.select("key", "node", "copies", "first_id").join(near, "node", "left").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(lowest, "root").select(
        "key", "copies", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id"), "vector-groups")
    found = join_groups(keyed.select("id", "key"), groups, "key", "copies").select("id", "n_links", "component_id")
    return found.unionByName(alone).withColumnRenamed("id", id_col)


def _links(distinct: DataFrame, models: dict[int, Quantiser], least: float, cell: int) -> DataFrame:
    """(a, b, n): links between nodes that connect all near duplicates; where a = b, n of its links."""
    read = distinct.select("node", "copies", "label", "vector", "size")
    schema = T.StructType([*read.schema.fields, T.StructField("list", T.IntegerType()), T.StructField("probes", T.ArrayType(T.IntegerType()))])
    listed = stored(read.mapInPandas(_listed(models), schema), "listed")
    lists = listed.groupBy("label", "size", "list").agg(F.count("*").alias("members"))
    large = lists.groupBy("label", "size").agg(F.sum("members").alias("all")).where(F.col("all") > cell)
    # Labels that fit one cell stay together; of the others each part of a list is a cell.
    small = listed.join(large, ["label", "size"], "left_anti").select(
        F.xxhash64("label", "size").alias("cell"), F.lit(False).alias("guest"), "node", "copies", "vector", "size", "list")
    parts = lists.join(large, ["label", "size"], "left_semi").select(
        "label", "size", F.col("list").alias("probe"), F.ceil(F.col("members") / cell).alias("parts"))
    looking = (listed.join(large, ["label", "size"], "left_semi").withColumn("probe", F.explode("probes"))
               .join(parts, ["label", "size", "probe"])
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    home = (F.col("probe") == F.col("list")) & (F.pmod(F.xxhash64("node"), F.col("parts")) == F.col("part"))
    split = looking.select(F.xxhash64("label", "size", "probe", "part").alias("cell"), (~home).alias("guest"), "node", "copies",
                           "vector", "size", "list")
    cells = small.unionByName(split).repartition("cell").sortWithinPartitions("cell", "guest")
    return stored(cells.mapInPandas(_linked(models, least), "a long, b long, n long"), "vector-links")
