"""Exact deduplication by recipes of content-defined chunks.

A text without white space is cut where its own content says so: after the first sentence end that
follows ``CHUNK_MIN`` characters. Every chunk gets an identifier; a document is then the ordered
list of its chunks' identifiers, and documents are equal when their lists are. The long texts are
moved once, as distinct chunks, to verify that no identifier stands for two different chunks; all
later steps group and join the short lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.llm.heavy import join_groups
from fareband.llm.tables import stored

CHUNK_MIN, CHUNK_MAX = 1024, 16384
CHUNKS = rf"(?s).{{{CHUNK_MIN},{CHUNK_MAX}}}?[.!?]|.{{1,{CHUNK_MAX}}}"
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def identifier(chunk: Column, hashes: int, bits: int = 64) -> Column:
    """``hashes`` differently seeded hashes of a chunk, of ``bits`` bits each."""
    return F.array(*[F.shiftrightunsigned(F.xxhash64(F.lit(seed), chunk), 64 - bits) for seed in range(hashes)])


def _verified(chunks: DataFrame, hashes: int, bits: int) -> bool:
    """Whether every identifier stands for one chunk only, by comparing the distinct chunks."""
    distinct = chunks.select(identifier(F.col("chunk"), hashes, bits).alias("key"), "chunk").distinct()
    return distinct.groupBy("key").count().where("count > 1").isEmpty()


def dedup_by_recipe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    hashes: int = 2, bits: int = 64) -> DataFrame:
    """One row per input row: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical without ASCII white space; NULL counts as empty. Of
    equal texts the row with the most code points in its original text stays, then the one with the
    smallest id; of rows that also repeat the id, exactly one is marked as kept. An empty table
    gives an empty result. Other columns of ``docs`` are not read.

    Identifiers start with ``hashes`` hashes of ``bits`` bits. Should the comparison of all chunks
    find one that two chunks share, identifiers get one hash more and are verified again.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.char_length(F.coalesce(text_col, F.lit(""))).alias("points"),
                        normalised(F.col(text_col)).alias("norm"))
    chunked = texts.withColumn("chunks", F.regexp_extract_all("norm", F.lit(CHUNKS), F.lit(0)))
    while not _verified(chunked.select(F.explode("chunks").alias("chunk")), hashes, bits):
        hashes += 1
    recipes = stored(chunked.select(
        "id", "points", F.monotonically_increasing_id().alias("row"), F.sha2("norm", 256).alias("text_sha256"),
        F.flatten(F.transform("chunks", lambda c: identifier(c, hashes, bits))).alias("recipe"),
    ), "recipes")
    best = F.min(F.struct((-F.col("points")).alias("points"), "id", "row")).alias("best")
    groups = stored(recipes.groupBy("recipe").agg(best, F.count("*").alias("group_size")), "recipe-groups")
    return join_groups(recipes, groups, "recipe", "group_size").select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
