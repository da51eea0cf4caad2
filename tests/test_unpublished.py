"""Unpublished partner prices from two streams, with a restart, against a plain recount."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fareband.operators import feed as feed_ops
from fareband.sources.schema import LISTING_FEED, LISTINGS
from fareband.sources.tables import load_feed, load_listings
from fareband.streaming import unpublished
from tests.compare import limits_at_start


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_streams_equal_a_recount_across_a_restart(spark, request, name):
    folder = request.getfixturevalue(name)
    listings, feed = load_listings(spark, folder), load_feed(spark, folder)
    shown = defaultdict(list)
    for r in listings.collect():
        if r.price and r.price > 0:
            shown[r.operator, r.route_number, r.departure_date, r.departure_time].append((r.extracted_at, r.source_row_id, r.price))
    want = {}
    for r in feed_ops.listing_feed_ingest(feed)[0].collect():
        key = r.operator, r.route_number, r.departure_date, r.departure_time
        if None not in key and r.price and r.price > 0:
            seen = sorted(s for s in shown[key] if r.extracted_at <= s[0] <= r.extracted_at + dt.timedelta(hours=6))
            if r.price not in [price for *_, price in seen]:
                want[r.line_id] = (*key, r.extracted_at, r.price, seen[0][2] if seen else None)

    root = tempfile.mkdtemp(prefix="unpublished-")
    run = lambda: unpublished.start_unpublished_prices(spark, f"{root}/site/*/*.parquet", f"{root}/feed/*/*.parquet", f"{root}/out").awaitTermination()
    # The partner's lines come first, then half of the site's snapshots, then, after a restart, the rest and all lines again.
    late = F.col("source_row_id") % 2 == 0
    feed.coalesce(1).write.parquet(f"{root}/feed/a")
    listings.where(~late).coalesce(1).write.parquet(f"{root}/site/a")
    run()
    before = unpublished.read_unpublished_prices(spark, f"{root}/out").count()
    listings.where(late).coalesce(1).write.parquet(f"{root}/site/b")
    feed.coalesce(1).write.parquet(f"{root}/feed/b")
    run()
    got = unpublished.read_unpublished_prices(spark, f"{root}/out").collect()
    assert {r.line_id: tuple(r)[1:] for r in got} == want and len(got) == len(want) <= before


def test_prices_at_the_limits(spark):
    """A snapshot exactly six hours later still counts; the prices are made up."""
    start, hour = dt.datetime(2026, 3, 1), dt.timedelta(hours=1)
    departure = ("a", 1, dt.date(2026, 4, 1), "10:00")
    rows = [(True, 1, *departure, start, 10.0), (True, 2, *departure, start - hour / 60, 10.0), (True, 3, *departure, start + hour, 9.0),
            (False, 1, *departure, start + 6 * hour, 10.0), (False, 2, *departure, start + 2 * hour, 8.0)]
    got = unpublished.unpublished_prices(spark.createDataFrame(rows, unpublished.PRICES)).collect()
    assert {r.line_id: r.site_price for r in got} == {2: 8.0, 3: 8.0}


def test_stream_starts_with_compiled_parsing(spark, monkeypatch):
    limits = limits_at_start(spark, monkeypatch)
    root = tempfile.mkdtemp(prefix="unpublished-")
    spark.createDataFrame([], LISTINGS).write.parquet(f"{root}/site/a")
    spark.createDataFrame([], LISTING_FEED).write.parquet(f"{root}/feed/a")
    unpublished.start_unpublished_prices(spark, f"{root}/site/*/*.parquet", f"{root}/feed/*/*.parquet", f"{root}/out").awaitTermination()
    assert limits == ["8000"]
