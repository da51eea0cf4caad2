"""One function per job over whole tables: each takes the session and the folder with the tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.llm import bpe, clustering, decontaminate, embedding_dedup, exact_dedup, langid, pii, quality, sharding, simhash, toxicity, url_filter
from fareband.llm.learning import labelled_texts
from fareband.llm.tables import bucket_of, new_folder, read_table

SHARDS = 8
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document after a random shuffle, read back from the written shards."""
    docs, path = read_table(spark, data_dir, "documents"), new_folder(spark, "shards")
    sharding.write_shuffled_shards(docs, path, SHARDS)
    text = F.coalesce("text", F.lit(""))
    return (spark.read.schema(sharding.written_schema(docs)).parquet(path)
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                    F.lit("key").alias("law"), "shard", "slot",
                    sharding.shard_of(F.col("doc_id"), SHARDS + 1, sharding.SEED).alias("grown_shard")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.dedup_by_recipe(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by explicit rules or its path template."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def tokenised_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document, as digests, and the digest of the text decoded from them.

    ``vocabulary``: a rank file; by default the one in the folder that TOKENIZER_DIR names.
    """
    codec = bpe.Codec(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return (read_table(spark, data_dir, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("t"))
            .select("doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that comes from the benchmark."""
    return decontaminate.benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", bucket_of("doc_id", 4) == 2)
    network = langid.fit(docs.where("not held_out"))
    return langid.languages_of(docs.select("doc_id", "held_out", "text"), network).drop("text")


def _scored_by_labels(spark: SparkSession, data_dir: str, model, label: str, per_label: int, folds: int, held_out: int) -> DataFrame:
    """All documents scored by a model learned from the labels of all but one fold."""
    docs = (read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
            .withColumn("held_out", bucket_of("doc_id", folds) == held_out))
    sample, totals = labelled_texts(docs.where("not held_out").drop("held_out"), read_table(spark, data_dir, "labels"), label, per_label)
    return (model.scored(docs, model.fit(sample, per_label=per_label, totals=totals))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def quality_scores(spark: SparkSession, data_dir: str, per_label: int = 2500) -> DataFrame:
    """How likely each document is of good quality, learned from at most ``per_label`` texts of each
    label in two of three folds."""
    return _scored_by_labels(spark, data_dir, quality, "quality", per_label, 3, 1)


def toxicity_scores(spark: SparkSession, data_dir: str, per_label: int = 4000) -> DataFrame:
    """How likely each document is toxic, learned from at most ``per_label`` texts of each label in
    four of five folds."""
    return _scored_by_labels(spark, data_dir, toxicity, "toxic", per_label, 5, 0)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = pii.personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long").alias("n_" + kind)
    return found.select("doc_id", *[count(kind) for kind in pii.KINDS],
                        F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with its squared distance and the clusters' inertia."""
    found, centroids = clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    # One row per cluster.
    sizes = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sizes.agg(F.sum("cluster_inertia").alias("inertia"))
    facts = (sizes.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").crossJoin(F.broadcast(total)))
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those with the same label; one of each group is kept."""
    groups = embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
