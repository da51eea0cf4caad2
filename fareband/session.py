"""Spark session settings for running the jobs, and the shared work folder they write to."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins and aggregations at run
# time: it coalesces small shuffle partitions, splits skewed join partitions (a busy route holds a
# tenth of all rows) and turns a join into a broadcast only after measuring the smaller side.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (line ids already loaded, open hourly windows) lives in RocksDB on local disk
    # and in the checkpoint, not on the JVM heap, so it can grow with the feed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "fareband", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def compiled_parsing(spark: SparkSession) -> Iterator[None]:
    """Keep the code that Spark generates for parsing wide rows short enough to be compiled.

    The JVM interprets methods of more than 8,000 bytes, several times slower. With this limit Spark splits such a
    step into many methods instead. Jobs and streams started inside keep it; the session gets its own value back.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "8000")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write stage tables and streaming checkpoints below it, so every executor can read them
    back after a failure. A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fareband jobs")
    folder = tempfile.mkdtemp(prefix="fareband-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A named folder for one job's outputs under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fareband/{name}"
