"""The hand-worked fixture: every match boundary, flag outcome and edge rule."""

from __future__ import annotations

import math

from fareband.config import FlagConfig, MatchConfig
from fareband.operators import flagging, matching, normalize
from tests.fixture_rows import EXPECTED, FOCAL, fixture_rows

CFG = MatchConfig(focal=FOCAL)


def _flags(spark):
    n = normalize.normalize_listings(fixture_rows(spark))
    pairs, summary = matching.match(n, CFG)
    return pairs, flagging.flag_prices(summary, n, FOCAL, FlagConfig())


def _eq(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, float):
        return (math.isinf(a) and a == b) or math.isclose(a, b, abs_tol=1e-9)
    return a == b


def test_pairs_follow_every_band_boundary(spark):
    pairs, _ = _flags(spark)
    got = sorted((r.source_row_id, r.peer_source_row_id) for r in pairs.collect())
    route1 = [(1, p) for p in (2, 4, 6, 8, 11, 12)]
    route2 = [(f, p) for f in (14, 15) for p in (16, 17)]
    singles = [(20, 21), (22, 23), (24, 25), (26, 27), (28, 29), (30, 31), (32, 33), (34, 35)]
    assert got == sorted(route1 + route2 + singles)


def test_flags_match_the_worked_table(spark):
    _, flags = _flags(spark)
    rows = {r.source_row_id: r for r in flags.collect()}
    assert sorted(rows) == sorted(EXPECTED)
    fields = ["pool_size", "peer_median", "price_diff", "price_diff_pct", "load_factor", "is_top_rank",
              "upper_threshold", "lower_threshold", "flag", "direction", "severity", "confidence"]
    for rid, expected in EXPECTED.items():
        got = [getattr(rows[rid], f) for f in fields]
        for f, g, e in zip(fields, got, expected):
            assert _eq(g, e), f"row {rid} {f}: {g} != {e}"


def test_seconds_in_time_multiply_context_rows(spark):
    rows = [(1, 1, FOCAL, {}), (2, 1, FOCAL, dict(departure_time="10:00:30")), (3, 1, "A", {})]
    n = normalize.normalize_listings(fixture_rows(spark, rows))
    _, summary = matching.match(n, CFG)
    flags = flagging.flag_prices(summary, n, FOCAL, FlagConfig())
    assert flags.count() == 4


def test_review_floor_applies_before_dedup(spark):
    rows = [(1, 1, FOCAL, {}), (2, 1, "A", dict(srp_rank_text="1/100", reviews=49.0)),
            (3, 1, "A", dict(srp_rank_text="2/100", reviews=50.0))]
    n = normalize.normalize_listings(fixture_rows(spark, rows))
    peers = matching.competitor_pool(n, CFG).collect()
    assert [r.source_row_id for r in peers] == [3]


def test_rank_cutoff_uses_first_total_in_row_order(spark):
    rows = [(1, 1, FOCAL, dict(srp_rank_text="x", departure_time="08:00:00")),
            (2, 1, FOCAL, dict(srp_rank_text="20/100", departure_time="09:00:00")),
            (3, 1, FOCAL, dict(srp_rank_text="21/200", departure_time="10:00:00"))]
    n = normalize.normalize_listings(fixture_rows(spark, rows))
    _, summary = matching.match(n, CFG)
    flags = {r.source_row_id: r.is_top_rank for r in flagging.flag_prices(summary, n, FOCAL, FlagConfig()).collect()}
    assert flags == {1: False, 2: True, 3: False}


# Flagged row -> action, edge of its band, smallest and largest change, one price level in the pool, priority.
ACTIONS = {
    34: ("REDUCE", 75.0, 425.0, 500.0, True, 1),
    28: ("REDUCE", 575.0, 1425.0, 1500.0, True, 2),
    20: ("INCREASE", 750.0, 350.0, 600.0, True, 3),
    26: ("REDUCE", 1150.0, 300.0, 450.0, True, 4),
    1: ("REDUCE", 805.0, 195.0, 300.0, False, 5),
    15: ("REDUCE", 650.0, 50.0, 200.0, True, 6),
    30: ("INCREASE", 850.0, 30.0, 180.0, True, 7),
}
