"""Undercuts, what follows flags, pool changes and price estimates against plain replays of the same tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from fareband.config import MatchConfig
from fareband.operators import churn, matching, normalize
from fareband.plans import backfill, jobs
from fareband.sources.tables import load_listings

FOCAL = MatchConfig().focal


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def listings(spark, folder):
    return normalize.normalize_listings(load_listings(spark, folder)).collect()


def test_undercuts_equal_a_replay(spark, folder):
    prices = defaultdict(dict)
    for r in sorted(listings(spark, folder), key=lambda r: r.source_row_id):
        if r.price and r.price > 0:
            prices[r.operator, r.route_number, r.departure_date, r.departure_time][r.extracted_at] = r.price
    rivalries = {(r.route_number, r.departure_date, r.departure_time, r.peer_operator, r.peer_departure_time)
                 for r in jobs.comparable_pairs(spark, folder).collect()}
    want = set()
    for route, date, time, rival, rival_time in rivalries:
        if None in (route, date, time):
            continue
        own, theirs, now = prices[FOCAL, route, date, time], prices[rival, route, date, rival_time], [None, None]
        for at in sorted({*own, *theirs}):
            before = list(now)
            now = [own.get(at, now[0]), theirs.get(at, now[1])]
            if None not in before and before[1] >= before[0] and now[1] < now[0]:
                moved = (before[0] != now[0], before[1] != now[1])
                want.add((route, date, time, rival, rival_time, at, *now, {(True, True): "both", (True, False): "own_rise"}.get(moved, "rival_cut")))
    got = [tuple(r) for r in jobs.undercut_alerts(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_flag_outcomes_equal_a_replay(spark, folder):
    rows, seen = {}, defaultdict(list)
    for r in listings(spark, folder):
        if r.operator == FOCAL:
            rows[r.source_row_id] = r
            seen[r.route_number, r.departure_date, r.departure_time].append(r)
    want = defaultdict(lambda: [0, 0, 0, 0, 0.0, 0.0])
    for f in jobs.flag_prices(spark, folder).collect():
        own, sums = rows[f.source_row_id], want[f.flag, f.direction, f.severity]
        later = [r for r in seen[own.route_number, own.departure_date, own.departure_time] if r.extracted_at > own.extracted_at]
        sums[0] += 1
        if later:
            after = min(later, key=lambda r: (r.extracted_at, r.source_row_id))
            sums[1] += 1
            if None not in (own.price, after.price):
                sums[2] += after.price < own.price
                sums[3] += after.price > own.price
            if None not in (own.available_seats, after.available_seats):
                sums[4] += own.available_seats - after.available_seats
                sums[5] += (after.extracted_at - own.extracted_at) / dt.timedelta(days=1)
    got = {(r.flag, r.direction, r.severity): r for r in jobs.flag_outcomes(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (*counts, seats, days) in want.items():
        r = got[key]
        assert [r.rows, r.followed, r.lowered, r.raised] == counts
        assert r.seats_per_day is None if not days else math.isclose(r.seats_per_day, seats / days, abs_tol=1e-9)


def test_pool_churn_equals_matching_every_day_anew(spark, folder):
    """The pools come from one match per day, over the snapshots known by then."""
    raw = load_listings(spark, folder)
    rows = normalize.normalize_listings(backfill.replay_rows(raw, backfill.group_versions(raw)))
    pools = defaultdict(list)
    for r in matching.match(rows, MatchConfig(), ("as_of",))[0].collect():
        pools[r.route_number, r.departure_date, r.departure_time, r.product_key, r.as_of].append(r)
    first, days = {}, defaultdict(set)
    for r in listings(spark, folder):
        day = r.extracted_at.astimezone(dt.timezone.utc).date() if r.extracted_at.tzinfo else r.extracted_at.date()
        days[r.route_number, r.departure_date].add(day)
        key = r.route_number, r.departure_date, r.departure_time, r.product_key
        if r.operator == FOCAL and None not in key:
            first[key] = min(day, first.get(key, day))
    median = lambda values: statistics.median(values) if values else None
    want = {}
    for key, start in first.items():
        known = sorted(d for d in days[key[:2]] if d >= start)
        for before, now in zip(known, known[1:]):
            old, new = ({(p.peer_operator, p.peer_departure_time): p.peer_price for p in pools.get((*key, d), [])} for d in (before, now))
            old_by, new_by = {o for o, _ in old}, {o for o, _ in new}
            both = [p for p in old if p in new and None not in (old[p], new[p])]
            all_prices = [median([p.peer_price for p in pools.get((*key, d), []) if p.peer_price is not None]) for d in (before, now)]
            want[(*key, now)] = (before, len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()), len(new_by), len(new_by - old_by),
                                 len(old_by - new_by), *all_prices, median([old[p] for p in both]), median([new[p] for p in both]))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.pool_churn(spark, folder).collect()}
    assert set(got) == set(want) and want
    for key, values in want.items():
        assert got[key][:7] == values[:7], key
        assert got[key][7:] == pytest.approx(values[7:], abs=0.0051), key


def test_price_estimates(spark, sf01):
    covered = {r.source_row_id: r.pool_size for r in jobs.peer_price_summary(spark, sf01).collect()}
    got = {r.source_row_id: r for r in jobs.uncovered_price_estimate(spark, sf01).collect()}
    assert set(got) == {i for i, size in covered.items() if size == 0}
    assert all(0 < r.expected_price < math.inf for r in got.values())
    market = defaultdict(list)
    for r in listings(spark, sf01):
        if r.operator != FOCAL and r.price and r.price > 0:
            market[r.route_number].append(r.price)
    priced = [r for r in got.values() if r.price and r.price > 0 and r.route_number is not None and r.route_number in market]
    error = lambda expected: statistics.median(abs(r.price - expected(r)) / expected(r) for r in priced)
    assert error(lambda r: r.expected_price) < 0.8 * error(lambda r: statistics.median(market[r.route_number]))


def test_repeated_snapshots_are_compared_once(spark):
    """Three made-up snapshots of a bus, two of them on the first day, need one comparison with each rival."""
    focal = spark.sql("""
        SELECT id AS source_row_id, 1L AS route_number, DATE'2026-04-01' AS departure_date, '10:00' AS departure_time, 'ac' AS product_key,
               600 AS dep_min, 300D AS duration_min, 4D AS rating, 1 AS srp_rank, 'AC' AS bus_type, 100D + id AS price, 90D AS reviews,
               IF(id < 2, 10, 12) AS day FROM range(3)""")
    departures = focal.select(*churn.POOL).distinct().selectExpr("*", "array(10, 11, 12) AS days")
    [row] = churn._alike(focal, departures).collect()
    assert [tuple(f) for f in row.flagged] == [(0, 10, 2), (1, 11, 2), (2, 12, 3)]
