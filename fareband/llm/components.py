"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.llm.tables import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b: longs), root being the component's
    smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to its smallest
    neighbour, until only stars remain; the number of rounds grows with the logarithm of the graph.
    A node's minimum is aggregated before the shuffle, so a node with very many neighbours stays
    cheap. Every round's edges are written to the shared folder, which keeps the lineage short.
    """
    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = _signature(current)
    for _ in range(rounds):
        both = current.union(current.select("v", "u").toDF("u", "v"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        current = stored(smaller.union(smallest).distinct(), "links")
        after = _signature(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle within {rounds} rounds")
    roots = current.select("v").distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots.select("v", "v"))
