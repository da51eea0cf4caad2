"""Loading the partner feed into the typed listing store, in batches or as a stream.

Both paths apply the same parsing and quarantine rules (:mod:`fareband.operators.feed`) and load
each line id at most once, however often the partner redelivers it or the job restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.operators import feed as feed_ops
from fareband.session import compiled_parsing
from fareband.sources.schema import LISTING_FEED

ACCEPTED, QUARANTINE, LOADED = "accepted", "quarantine", "loaded_files"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(like.schema).parquet(path)
    return spark.createDataFrame([], like.schema)


def ingest_feed_batch(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Append new feed lines to the typed store under ``root``; return the whole accepted store.

    Files already recorded in ``loaded_files`` are skipped. Line ids already stored are
    anti-joined away, so a rerun after a stop between the appends adds no duplicates. Rejected
    lines go to ``quarantine`` with their reason. The file list is recorded last.
    """
    root = root.rstrip("/")
    loaded = _read_or_empty(spark, f"{root}/{LOADED}", spark.createDataFrame([], "feed_file string"))
    fresh = feed.join(loaded, "feed_file", "left_anti")
    accepted, rejected = feed_ops.listing_feed_ingest(fresh)
    have_acc = _read_or_empty(spark, f"{root}/{ACCEPTED}", accepted).select("line_id")
    have_rej = _read_or_empty(spark, f"{root}/{QUARANTINE}", rejected).select("line_id")
    accepted.join(have_acc, "line_id", "left_anti").write.mode("append").parquet(f"{root}/{ACCEPTED}")
    rejected.join(have_rej, "line_id", "left_anti").write.mode("append").parquet(f"{root}/{QUARANTINE}")
    fresh.select("feed_file").distinct().write.mode("append").parquet(f"{root}/{LOADED}")
    return spark.read.schema(accepted.schema).parquet(f"{root}/{ACCEPTED}").select(*feed_ops.FEED_COLUMNS)


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Feed files as they land, as a stream of all-text lines."""
    return (spark.readStream.schema(LISTING_FEED).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def start_feed_stream_ingest(spark: SparkSession, landing_dir: str, root: str,
                             files_per_batch: int = 1, available_now: bool = True):
    """Start the streaming ingest: parsed, deduplicated lines into ``accepted`` and ``quarantine``.

    Line-id deduplication is streaming state kept in the checkpoint, so a redelivered line is
    dropped even after a restart. File sinks commit each micro-batch exactly once. Returns the
    two running queries.
    """
    root = root.rstrip("/")
    parsed = feed_ops.parse_feed(feed_stream(spark, landing_dir, files_per_batch))
    accepted = parsed.where(F.col("reject_reason").isNull()).dropDuplicates(["line_id"]).select(
        *feed_ops.FEED_COLUMNS)
    rejected = parsed.where(F.col("reject_reason").isNotNull()).dropDuplicates(["line_id"]).select(
        "line_id", "feed_file", F.col("reject_reason").alias("reason"))
    queries = []
    for name, df in ((ACCEPTED, accepted), (QUARANTINE, rejected)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{root}/_checkpoints/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        with compiled_parsing(spark):
            queries.append(writer.start(f"{root}/{name}"))
    return queries
