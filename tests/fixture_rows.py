"""A hand-worked set of 35 listing rows covering match boundaries and every flag outcome.

The operators, routes and prices are made up for the tests. Row ids equal row numbers.
"""

from __future__ import annotations

import datetime as dt

from fareband.sources.schema import LISTINGS

FOCAL = "focal"
DEFAULTS = dict(
    operator=None, route_number=None, departure_date=dt.date(2026, 3, 25), departure_time="10:00:00",
    srp_rank_text="50/100", is_ac="1.0", is_seater="1.0", is_sleeper=None, bus_type="AC Seater",
    price=500.0, rating=4.4, reviews=100.0, duration_min=300.0, available_seats=20.0, total_seats=40.0,
)

# (row id, route, operator, overrides)
ROWS = [
    (1, 1, FOCAL, dict(price=1000.0)),
    (2, 1, "A", dict(departure_time="11:30:00")),
    (3, 1, "B", dict(departure_time="11:31:00", price=9000.0)),
    (4, 1, "C", dict(duration_min=345.0, price=600.0)),
    (5, 1, "D", dict(duration_min=346.0, price=9000.0)),
    (6, 1, "E", dict(rating=3.9, price=700.0)),
    (7, 1, "F", dict(rating=3.8, price=9000.0)),
    (8, 1, "G", dict(reviews=50.0, price=800.0)),
    (9, 1, "H", dict(reviews=49.0, price=9000.0)),
    (10, 1, "A", dict(departure_time="11:30:00", srp_rank_text="60/100", price=9000.0)),
    (11, 1, None, dict(price=900.0)),
    (12, 1, "I", dict(price=None)),
    (13, 1, "J", dict(is_ac=None, price=9000.0)),
    (14, 2, FOCAL, dict(srp_rank_text="10/100", price=640.0, available_seats=4.0)),
    (15, 2, FOCAL, dict(srp_rank_text="70/100", price=700.0, available_seats=40.0)),
    (16, 2, "A", {}),
    (17, 2, "B", {}),
    (18, 3, FOCAL, dict(departure_time="23:30:00")),
    (19, 3, "A", dict(departure_time="00:15:00")),
    (20, 4, FOCAL, dict(price=400.0, available_seats=36.0)),
    (21, 4, "A", dict(price=1000.0)),
    (22, 5, FOCAL, dict(price=275.0)),
    (23, 5, "A", dict(price=200.0)),
    (24, 6, FOCAL, dict(price=None)),
    (25, 6, "A", {}),
    (26, 7, FOCAL, dict(price=1450.0)),
    (27, 7, "A", dict(price=1000.0)),
    (28, 8, FOCAL, dict(price=2000.0, available_seats=0.0, total_seats=0.0)),
    (29, 8, "A", {}),
    (30, 9, FOCAL, dict(price=820.0)),
    (31, 9, "A", dict(price=1000.0)),
    (32, None, FOCAL, {}),
    (33, None, "A", {}),
    (34, 10, FOCAL, {}),
    (35, 10, "A", dict(price=0.0)),
]

INF = float("inf")
# Expected flags: row -> (pool, median, diff, pct, load, top, upper, lower, flag, direction,
# severity, confidence)
EXPECTED = {
    1: (5, 700.0, 300.0, 42.9, 0.5, False, 15.0, 15.0, "FLAGGED", "TOO HIGH", "HIGH", "HIGH"),
    14: (4, 500.0, 140.0, 28.0, 0.9, True, 30.0, 15.0, "OK", None, None, "MEDIUM"),
    15: (4, 500.0, 200.0, 40.0, 0.9, True, 30.0, 15.0, "FLAGGED", "TOO HIGH", "MEDIUM", "MEDIUM"),
    18: (0, None, None, None, 0.5, False, None, None, "NO COMPARABLES", None, None, None),
    20: (1, 1000.0, -600.0, -60.0, 0.1, False, 15.0, 25.0, "FLAGGED", "TOO LOW", "CRITICAL", "LOW"),
    22: (1, 200.0, 75.0, 37.5, 0.5, False, 15.0, 15.0, "OK", None, None, "LOW"),
    24: (1, 500.0, None, None, 0.5, False, 15.0, 15.0, "OK", None, None, "LOW"),
    26: (1, 1000.0, 450.0, 45.0, 0.5, False, 15.0, 15.0, "FLAGGED", "TOO HIGH", "HIGH", "LOW"),
    28: (1, 500.0, 1500.0, 300.0, None, False, 15.0, 15.0, "FLAGGED", "TOO HIGH", "CRITICAL", "LOW"),
    30: (1, 1000.0, -180.0, -18.0, 0.5, False, 15.0, 15.0, "FLAGGED", "TOO LOW", "LOW", "LOW"),
    32: (0, None, None, None, 0.5, False, None, None, "NO COMPARABLES", None, None, None),
    34: (1, 0.0, 500.0, INF, 0.5, False, 15.0, 15.0, "FLAGGED", "TOO HIGH", "CRITICAL", "LOW"),
}


def fixture_rows(spark, rows=ROWS):
    stamp = dt.datetime(2026, 3, 20, 8, 0, tzinfo=dt.timezone.utc)
    data = []
    for rid, route, op, over in rows:
        r = dict(DEFAULTS, operator=op, route_number=route, **over)
        r["source_row_id"] = rid
        r["extracted_at"] = stamp + dt.timedelta(minutes=rid)
        r["ingested_at"] = stamp + dt.timedelta(minutes=rid, seconds=30)
        data.append(tuple(r[f.name] for f in LISTINGS.fields))
    return spark.createDataFrame(data, LISTINGS)
