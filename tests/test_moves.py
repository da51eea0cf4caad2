"""Followed price changes, shifts of price levels, price levels and revenue against plain recounts of the same tables."""

from __future__ import annotations

import bisect
import datetime as dt
import statistics
from collections import defaultdict

import pytest

from fareband.config import MatchConfig
from fareband.operators import normalize
from fareband.plans import jobs
from fareband.sources.tables import load_listings

FOCAL = MatchConfig().focal
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return normalize.normalize_listings(load_listings(spark, folder)).collect()


@pytest.fixture(scope="module")
def series(rows):
    """(operator, route, date, time) -> its (time, price) pairs in order."""
    prices = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r.source_row_id):
        key = r.operator, r.route_number, r.departure_date, r.departure_time
        if None not in key and r.price and r.price > 0:
            prices[key][r.extracted_at] = r.price
    return {key: sorted(seen.items()) for key, seen in prices.items()}


def test_followed_changes_equal_a_recount(spark, folder, series):
    changes, sellers = defaultdict(list), defaultdict(set)
    for (operator, *market, _), seen in series.items():
        sellers[tuple(market)].add(operator)
        for (_, old), (at, new) in zip(seen, seen[1:]):
            if new != old:
                changes[tuple(market)].append((at, operator, new > old))
    want = defaultdict(lambda: [0, 0, 0, []])
    for market, found in changes.items():
        times = defaultdict(list)
        for at, operator, rose in sorted(found):
            times[operator, rose].append(at)
        for at, leader, rose in found:
            for follower in sellers[market] - {leader}:
                pair = want[leader, follower]
                pair[0] += 1
                for way in (rose, not rose):
                    later = times[follower, way]
                    i = bisect.bisect_right(later, at)
                    if i < len(later) and later[i] - at <= 24 * HOUR:
                        pair[1 if way == rose else 2] += 1
                        if way == rose:
                            pair[3].append((later[i] - at) / HOUR)
    got = {(r.leader, r.follower): r for r in jobs.price_follow_lag(spark, folder).collect()}
    assert set(got) == set(want) and any(p[1] for p in want.values())
    for pair, (*counts, lags) in want.items():
        r = got[pair]
        assert [r.changes, r.followed, r.opposed] == counts, pair
        assert r.median_lag_h == (pytest.approx(statistics.median(lags)) if lags else None)


def test_shifts_equal_trying_every_split(spark, folder, series):
    distance = lambda side: sum(abs(p - statistics.median(side)) for p in side)
    want = {}
    for key, seen in series.items():
        prices = [p for _, p in seen]
        if len(prices) >= 6:
            cut = min(range(3, len(prices) - 2), key=lambda i: round(distance(prices[:i]) + distance(prices[i:]), 2))
            want[key] = seen[cut][0], statistics.median(prices[:cut]), statistics.median(prices[cut:])
    got = {tuple(r)[:4]: r for r in jobs.price_regime_changes(spark, folder).collect()}
    assert set(got) == set(want) and want
    for key, (at, before, after) in want.items():
        r = got[key]
        assert (r.changed_at, r.level_before, r.level_after) == (at, pytest.approx(before), pytest.approx(after)), key
        assert r.shift_pct == pytest.approx((after - before) / before * 100)
        assert r.lasting == (abs(r.shift_pct) > 15 + 1e-9 and abs(after - before) > 75 + 1e-9)


def test_price_levels_keep_their_error(spark, folder, rows):
    """For all dates, and for a range of dates from what the first run stored."""
    groups = defaultdict(list)
    some = sorted({r.departure_date for r in rows if r.departure_date})
    first, last = some[len(some) // 3], some[len(some) // 2]
    def count(keep):
        groups.clear()
        for r in rows:
            if r.price and r.price > 0 and keep(r):
                for hidden in range(8):
                    flags = [bool(hidden >> i & 1) for i in range(3)]
                    key = [None if f else v for f, v in zip(flags, (r.route_number, r.product_key, r.departure_date))]
                    groups[(*key, *flags)].append(r.price)
        return groups
    for table, keep in ((jobs.price_level_cube(spark, folder), lambda r: True),
                        (jobs.price_levels_between(spark, folder, first, last), lambda r: r.departure_date and first <= r.departure_date <= last)):
        want, got = count(keep), {tuple(r)[:6]: r for r in table.collect()}
        assert set(got) == set(want) and len(got) == table.count()
        for key, prices in want.items():
            r = got[key]
            assert r.prices == len(prices)
            for value, q in ((r.low_price, 0.1), (r.median_price, 0.5), (r.high_price, 0.9)):
                assert sum(p < value for p in prices) <= (q + 0.01) * len(prices), key
                assert sum(p <= value for p in prices) >= (q - 0.01) * len(prices), key


def test_revenue_equals_a_recount(spark, folder, rows):
    market = {r.source_row_id: r.peer_median for r in jobs.peer_price_summary(spark, folder).collect()}
    seen = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r.source_row_id):
        if r.operator == FOCAL and None not in (r.route_number, r.departure_date, r.departure_time, r.available_seats):
            seen[r.route_number, r.departure_date, r.departure_time][r.extracted_at] = r
    want = defaultdict(lambda: [0.0] * 4)
    for (route, *_), snapshots in seen.items():
        in_order = [snapshots[at] for at in sorted(snapshots)]
        for now, later in zip(in_order, in_order[1:]):
            sold, peers = now.available_seats - later.available_seats, market[now.source_row_id]
            compared = sold if now.price and now.price > 0 and peers is not None else 0
            for i, value in enumerate((sold, compared, compared * (now.price or 0), compared * (peers or 0))):
                want[route][i] += value
    got = {r.route_number: tuple(r)[1:] for r in jobs.revenue_gap_to_market(spark, folder).collect()}
    assert set(got) == set(want) and want
    for route, values in want.items():
        assert got[route] == pytest.approx((*values, values[2] - values[3])), route
