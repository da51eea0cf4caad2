"""Streaming jobs end equal to their batch counterparts, whatever the batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from fareband.operators import feed as feed_ops
from fareband.operators import history
from fareband.session import compiled_parsing
from fareband.sources.schema import LISTING_FEED
from fareband.sources.tables import load_feed, load_listings
from fareband.streaming import feed as feed_stream
from tests.compare import limits_at_start


def _land(df, folder, parts, start=0):
    """Write ``df`` as ``parts`` files in row-id order, one write after another."""
    ids = df.agg(F.min("source_row_id"), F.max("source_row_id")).first()
    lo, hi = ids[0], ids[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col("source_row_id") >= lo + i * step) & (F.col("source_row_id") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(f"{folder}/part_{start + i:04d}")
    return f"{folder}/*/*.parquet"


def test_feed_stream_loads_each_line_once(spark, sf001):
    feed = load_feed(spark, sf001)
    root = tempfile.mkdtemp(prefix="feed-")
    landing = f"{root}/landing"
    feed.coalesce(1).write.parquet(f"{landing}/a")
    for q in feed_stream.start_feed_stream_ingest(spark, f"{landing}/*/*.parquet", root):
        q.awaitTermination()
    # A redelivery of lines already loaded arrives after a restart.
    feed.limit(50).coalesce(1).write.parquet(f"{landing}/b")
    for q in feed_stream.start_feed_stream_ingest(spark, f"{landing}/*/*.parquet", root):
        q.awaitTermination()
    got = spark.read.parquet(f"{root}/accepted")
    expected, _ = feed_ops.listing_feed_ingest(feed)
    assert got.count() == got.select("line_id").distinct().count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def test_batch_feed_ingest_skips_loaded_files_and_lines(spark, sf001):
    from fareband.streaming.feed import ingest_feed_batch

    feed = load_feed(spark, sf001)
    root = tempfile.mkdtemp(prefix="feedb-")
    first = ingest_feed_batch(spark, feed, root).count()
    again = ingest_feed_batch(spark, feed, root).count()
    expected, _ = feed_ops.listing_feed_ingest(feed)
    assert first == again == expected.count()


def _assert_same_rows(a, b):
    """Same multiset of rows; Spark's set difference treats NaN and NULL as equal to themselves."""
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parsing_setting_is_given_back(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    with compiled_parsing(spark):
        assert spark.conf.get(key) == "8000"
    assert spark.conf.get(key) == before


def test_feed_stream_starts_with_compiled_parsing(spark, monkeypatch):
    limits = limits_at_start(spark, monkeypatch)
    root = tempfile.mkdtemp(prefix="feed-")
    spark.createDataFrame([], LISTING_FEED).write.parquet(f"{root}/landing/a")
    for q in feed_stream.start_feed_stream_ingest(spark, f"{root}/landing/*/*.parquet", root):
        q.awaitTermination()
    assert limits == ["8000", "8000"]


def test_state_merge_in_batches_equals_one_pass(spark, sf001):
    raw = load_listings(spark, sf001)
    expected = history.latest_listing_state(raw)
    # Apply the rows in three arrival batches, the latest batch holding rows that arrived late.
    bounds = raw.approxQuantile("source_row_id", [0.33, 0.66], 0.0)
    state = history.latest_listing_state(raw.where(F.col("source_row_id") > bounds[1]))
    state = history.merge_state(state, raw.where(F.col("source_row_id") <= bounds[0]))
    state = history.merge_state(state, raw.where(
        (F.col("source_row_id") > bounds[0]) & (F.col("source_row_id") <= bounds[1])))
    _assert_same_rows(state, expected.select(*state.columns))
