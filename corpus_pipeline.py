"""Token ids for training from raw documents, in stages.

``run`` writes every stage's result below the shared work folder and reads it back for the next one,
so a lost executor repeats part of one stage only. The first stage gives every row a ``row_key``, by which
the others tell rows apart: a doc_id can be NULL or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.llm import bpe, decontaminate, exact_dedup, langid, simhash
from fareband.llm.tables import read_table, stored


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents go that have no text to read: NULL, empty or without a letter. The others get a row_key."""
    network = langid.fit(docs)
    if network is None:  # no document names its language
        known = docs.where(F.col("text").rlike(r"\p{L}"))
    else:
        known = langid.languages_of(docs, network).where("lang_pred <> 'und'")
    return known.select(*docs.columns, F.monotonically_increasing_id().alias("row_key"))


def by_id(docs: DataFrame) -> DataFrame:
    """``docs`` with ``place``, unique and in the order of doc_id, rows without one last."""
    return docs.withColumn("place", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are equal but for white space, the longest stays."""
    kept = exact_dedup.dedup_by_recipe(by_id(docs), "place").where("kept").select("place.row_key")
    return docs.join(kept, "row_key", "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    groups = simhash.near_duplicates(by_id(docs), "place")
    kept = groups.where("place.row_key = component_id.row_key").select("place.row_key")
    return docs.join(kept, "row_key", "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents go that contain a passage of the benchmark."""
    found = decontaminate.benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), "row_key").select("row_key").distinct()
    return docs.join(stored(found, "leaks"), "row_key", "left_anti")


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, token_ids, decodes): ids as little-endian 32-bit numbers, and
    whether they decode to the text."""
    codec = bpe.Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = docs.withColumn("t", codec.round_trip(F.col("text")))
    return coded.select("doc_id", "lang", "source", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
                        F.col("t.ids").alias("token_ids"), (F.col("t.decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", in_a_known_language),
    ("exact dedup", one_of_each_text),
    ("near dedup", one_of_each_group),
    ("decontamination", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs
