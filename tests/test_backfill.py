"""The one-job replay equals flagging each day's known snapshots separately."""

from __future__ import annotations

import tempfile

from fareband.plans.backfill import daily_flag_counts, flag_backfill, flag_counts_on
from fareband.sources.tables import TableStore, load_listings


def test_replay_equals_direct_runs(spark, odd):
    raw = load_listings(spark, odd)
    rows = {r.as_of: r for r in daily_flag_counts(raw).collect()}
    days = sorted(rows)
    assert (days[-1] - days[0]).days + 1 == len(days)
    for day in days[::6] + [days[-1]]:
        direct = flag_counts_on(raw, day).first()
        expected = tuple(direct[1:]) if direct else (0,) * 6
        assert tuple(rows[day][1:]) == expected, day


def test_rerunning_a_day_replaces_only_its_partition(spark, sf001):
    raw = load_listings(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="backfill-"))
    full = {r.as_of: r for r in flag_backfill(spark, raw, store).collect()}
    day = sorted(full)[-1]
    again = {r.as_of: r for r in flag_backfill(spark, raw, store, days=[day]).collect()}
    assert again == full
    assert len(store.committed_runs()) == 2


def test_persistence_equals_direct_daily_runs(spark, sf001):
    import datetime as dt
    from collections import defaultdict

    from pyspark.sql import functions as F

    from fareband.config import FlagConfig, MatchConfig
    from fareband.functions import columns as C
    from fareband.operators import flagging, matching, normalize
    from fareband.plans.backfill import flag_persistence

    raw = load_listings(spark, sf001)
    got = {tuple(r[:4]): tuple(r[4:]) for r in flag_persistence(raw).collect()}

    days_of_group = defaultdict(set)
    for r in raw.select("route_number", "departure_date", C.utc_date("extracted_at").alias("d")).distinct().collect():
        days_of_group[(r.route_number, r.departure_date)].add(r.d)
    runs = defaultdict(list)
    for day in sorted(set().union(*days_of_group.values())):
        cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        known = raw.where(F.unix_micros("extracted_at") < F.lit(int(cutoff.timestamp() * 1_000_000)))
        n = normalize.normalize_listings(known)
        _, summary = matching.match(n, MatchConfig())
        flags = flagging.flag_prices(summary, n, MatchConfig().focal, FlagConfig()).collect()
        per_departure = defaultdict(list)
        for f in flags:
            if day in days_of_group[(f.route_number, f.departure_date)]:
                per_departure[(f.route_number, f.departure_date, f.departure_time, f.product_key)].append(f)
        for key, rows in per_departure.items():
            flagged = any(f.flag == "FLAGGED" for f in rows)
            newest = max(rows, key=lambda f: (f.source_row_id, -2**63 if f.ctx_source_row_id is None else f.ctx_source_row_id))
            runs[key].append((day, flagged, newest.direction if newest.flag == "FLAGGED" else None))

    expected = {}
    for key, seq in runs.items():
        flagged_days = [d for d, f, _ in seq if f]
        states = [s or "none" for _, _, s in seq]
        changes = sum(1 for a, b in zip(states, states[1:]) if a != b)
        expected[key] = (len(seq), len(flagged_days), min(flagged_days, default=None),
                         max(flagged_days, default=None), seq[-1][2], changes)
    assert got == expected
