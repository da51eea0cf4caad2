"""Stage entry points: all-or-nothing publishing, schema checks and the brief's file rule."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fareband.config import FlagConfig, MatchConfig
from fareband.operators import history
from fareband.plans import jobs, stages
from fareband.sources import schema as S
from fareband.sources.tables import TableStore, load_feed, load_listings
from tests.fixture_rows import FOCAL, ROWS, fixture_rows


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_uncommitted_run_is_invisible(spark):
    store = _store(spark)
    run = store.new_run_id()
    store.write(run, "summary", spark.range(3))
    assert store.latest_path("summary") is None
    store.commit(run)
    assert store.read("summary").count() == 3


def test_flag_stage_stops_without_a_summary(spark):
    store = _store(spark)
    with pytest.raises(FileNotFoundError):
        stages.flag_stage(spark, fixture_rows(spark), store, FOCAL)
    assert store.committed_runs() == []


def test_flag_job_stops_without_a_stored_summary(spark, sf001):
    with pytest.raises(FileNotFoundError):
        jobs.flag_stage(spark, sf001 + "/.")  # a folder name under which no summary was stored


def test_state_merges_only_new_snapshots(spark, sf001):
    raw, store = load_listings(spark, sf001), _store(spark)
    middle = raw.select(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    stages.state_stage(spark, raw.where(F.unix_micros("ingested_at") <= middle), store)
    # A run that stopped before its commit leaves nothing behind that counts.
    store.write(store.new_run_id(), "state", raw.limit(5))
    for _ in range(2):  # the second time nothing is new
        state = stages.state_stage(spark, raw, store)
        expected = history.latest_listing_state(raw).select(*state.columns)
        assert state.count() == expected.count()
        assert state.exceptAll(expected).count() == 0


def test_state_merges_rows_that_arrived_at_the_same_time(spark):
    store = _store(spark)
    raw = fixture_rows(spark).withColumn("ingested_at", F.lit("2026-01-05 10:00:00").cast("timestamp"))
    middle = raw.agg(F.percentile_approx("source_row_id", 0.5)).first()[0]
    stages.state_stage(spark, raw.where(F.col("source_row_id") <= middle), store)
    state = stages.state_stage(spark, raw, store)
    expected = history.latest_listing_state(raw).select(*state.columns)
    assert state.count() == expected.count()
    assert state.exceptAll(expected).count() == 0


def test_dates_are_written_in_few_files(spark):
    store = _store(spark)
    rows = spark.range(0, 20_000, numPartitions=16).withColumn("day", F.col("id") % 5)
    path = store.write(store.new_run_id(), "days", rows, partition_by=["day"])
    files = spark.read.parquet(path).select("day", F.input_file_name().alias("file")).distinct()
    assert files.count() == 5
    assert spark.read.parquet(path).count() == 20_000


def test_flag_stage_rejects_a_malformed_summary(spark):
    store = _store(spark)
    run = store.new_run_id()
    store.write(run, "summary", spark.range(3).withColumnRenamed("id", "source_row_id"))
    store.commit(run)
    with pytest.raises(ValueError, match="does not match its schema"):
        stages.flag_stage(spark, fixture_rows(spark), store, FOCAL)
    assert len(store.committed_runs()) == 1


def test_stages_round_trip_equals_one_job(spark):
    raw = fixture_rows(spark)
    store = _store(spark)
    stages.match_stage(spark, raw, store, MatchConfig(focal=FOCAL))
    stages.flag_stage(spark, raw, store, FOCAL, FlagConfig())
    stored = store.read("flags", S.FLAGS)
    from fareband.operators import flagging, matching, normalize

    n = normalize.normalize_listings(raw)
    _, summary = matching.match(n, MatchConfig(focal=FOCAL))
    direct = flagging.flag_prices(summary, n, FOCAL, FlagConfig())
    assert sorted(stored.collect()) == sorted(direct.collect())
    stats = {r.metric: r.value for r in store.read("stats").collect()}
    assert stats["flagged"] == 7.0


def test_brief_written_only_with_critical_flags(spark):
    store = _store(spark)
    raw = fixture_rows(spark)
    stages.match_stage(spark, raw, store, MatchConfig(focal=FOCAL))
    stages.flag_stage(spark, raw, store, FOCAL, FlagConfig())
    as_of = spark.range(1).select(F.lit(dt.date(2026, 3, 25)).alias("as_of"))
    brief = stages.brief_stage(spark, store, as_of).collect()
    assert len(brief) == 1
    text = brief[0].text
    assert text.startswith("DAILY PRICING BRIEF — 25 Mar 2026\n")
    assert "\n" + "=" * 60 + "\n\n" in text
    assert text.count("- Route: ") == 3
    first_text = store.read_text("brief_text").first()[0]
    assert first_text.startswith("DAILY PRICING BRIEF")

    # No critical flags: zero rows, and the earlier brief stays in place.
    calm = [r for r in ROWS if r[0] not in (20, 28, 34)]
    raw2 = fixture_rows(spark, calm)
    stages.match_stage(spark, raw2, store, MatchConfig(focal=FOCAL))
    stages.flag_stage(spark, raw2, store, FOCAL, FlagConfig())
    assert stages.brief_stage(spark, store, as_of).count() == 0
    assert store.read_text("brief_text").first()[0] == first_text


def test_daily_run_combines_feed_and_listings(spark, sf001):
    store = _store(spark)
    raw = load_listings(spark, sf001)
    result = stages.daily_pricing_run(spark, raw, load_feed(spark, sf001), store,
                                      stages.as_of_from_listings(raw))
    for name in ["comparables", "summary", "flags", "stats", "breakdown", "feed_accepted", "feed_quarantine"]:
        assert os.path.basename(store.latest_path(name)) == name
    flags = store.read("flags", S.FLAGS)
    feed_ids = store.read("feed_accepted").select("line_id")
    assert flags.join(feed_ids.withColumnRenamed("line_id", "source_row_id"), "source_row_id").count() > 0
    assert result.run_id in store.committed_runs()
