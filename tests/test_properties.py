"""Properties that hold for any input: partitioning, monotone bands, sums and error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fareband.config import FlagConfig, MatchConfig
from fareband.operators import approx, diagnostics, flagging, market, matching, normalize
from fareband.operators.ranking import with_global_position
from fareband.sources.tables import load_listings

CFG = MatchConfig()


def _flags(raw):
    n = normalize.normalize_listings(raw)
    _, summary = matching.match(n, CFG)
    return flagging.flag_prices(summary, n, CFG.focal, FlagConfig())


def test_flags_ignore_partitioning_and_input_order(spark, sf001):
    raw = load_listings(spark, sf001)
    shuffled = raw.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert sorted(_flags(raw).collect()) == sorted(_flags(shuffled).collect())


def test_summary_has_one_row_per_focal_row(spark, sf001):
    n = normalize.normalize_listings(load_listings(spark, sf001))
    _, summary = matching.match(n, CFG)
    focal = matching.focal_listings(n, CFG.focal)
    assert summary.count() == focal.count() == summary.select("source_row_id").distinct().count()


def test_funnel_never_rises_and_ends_at_the_match_with_production_settings(spark, sf001):
    n = normalize.normalize_listings(load_listings(spark, sf001))
    steps = [r.pairs for r in diagnostics.match_funnel(n, CFG).orderBy("step").collect()]
    assert steps == sorted(steps, reverse=True)
    strict = [r.pairs for r in diagnostics.match_funnel(n, CFG, strict_time=True).orderBy("step").collect()]
    assert strict[0] == steps[0] and strict == sorted(strict, reverse=True)


def test_funnel_counts_equal_brute_force_pairs(spark, sf001):
    n = normalize.normalize_listings(load_listings(spark, sf001))
    focal, comps = diagnostics.funnel_sides(n, CFG)
    f, c = focal.alias("f"), comps.alias("c")
    cond = (F.col("f.route_number").eqNullSafe(F.col("c.route_number"))
            & F.col("f.departure_date").eqNullSafe(F.col("c.departure_date"))
            & (F.col("f.product_key") == F.col("c.product_key")))
    pairs = f.join(c, cond).select(
        F.abs(F.col("f.dep_min") - F.col("c.dep_min")).alias("dd"),
        F.abs(F.col("f.duration_min") - F.col("c.duration_min")).alias("du"),
        F.abs(F.col("f.rating") - F.col("c.rating")).alias("dr"))
    brute = pairs.agg(F.count(F.lit(1)), F.count_if(F.col("dd") <= 90),
                      F.count_if((F.col("dd") <= 90) & (F.col("du") <= 45)),
                      F.count_if((F.col("dd") <= 90) & (F.col("du") <= 45) & (F.col("dr") <= 0.3))).first()
    got = [r.pairs for r in diagnostics.match_funnel(n, CFG).orderBy("step").collect()]
    assert got == list(brute)


def test_wider_windows_never_lose_pairs(spark, sf001):
    n = normalize.normalize_listings(load_listings(spark, sf001))
    rows = {(r.dep_window, r.rating_window): r.pairs for r in market.band_sensitivity_sweep(n, CFG).collect()}
    for (d, r), pairs in rows.items():
        for (d2, r2), pairs2 in rows.items():
            if d2 >= d and r2 >= r:
                assert pairs2 >= pairs
    at_default = matching.comparable_pairs(matching.focal_listings(n, CFG.focal),
                                           matching.competitor_pool(n, CFG), CFG).count()
    assert rows[(90, 0.5)] == at_default


def test_time_buckets_give_the_same_pairs_as_a_plain_band_join(spark, sf001):
    n = normalize.normalize_listings(load_listings(spark, sf001))
    focal, peers = matching.focal_listings(n, CFG.focal), matching.competitor_pool(n, CFG)
    got = matching.comparable_pairs(focal, peers, CFG).select("source_row_id", "peer_source_row_id")
    f, p = focal.alias("f"), peers.alias("p")
    cond = (F.col("f.route_number").eqNullSafe(F.col("p.route_number"))
            & F.col("f.departure_date").eqNullSafe(F.col("p.departure_date"))
            & (F.col("f.product_key") == F.col("p.product_key"))
            & (F.abs(F.col("f.dep_min") - F.col("p.dep_min")) <= 90)
            & (F.abs(F.col("f.duration_min") - F.col("p.duration_min")) <= 45)
            & (F.rint(F.abs(F.col("f.rating") - F.col("p.rating")) * 100) / 100 <= 0.5))
    plain = f.join(p, cond).select(F.col("f.source_row_id"), F.col("p.source_row_id").alias("peer_source_row_id"))
    assert sorted(got.collect()) == sorted(plain.collect())


def test_approx_peer_median_is_within_its_rank_bound(spark, sf001):
    n = normalize.normalize_listings(load_listings(spark, sf001))
    pairs = matching.comparable_pairs(matching.focal_listings(n, CFG.focal), matching.competitor_pool(n, CFG), CFG)
    approx_rows = {tuple(r[:4]): r for r in approx.approx_peer_median(pairs).collect()}
    prices = pairs.groupBy(*matching.POOL).agg(F.sort_array(F.collect_list("peer_price")).alias("p")).collect()
    for row in prices:
        values = row.p
        if not values:
            continue
        got = approx_rows[tuple(row[:4])].approx_median
        n_ = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks, "the estimate is one of the pool's prices"
        lo, hi = math.floor(n_ / 2 - 0.01 * n_), math.ceil(n_ / 2 + 0.01 * n_) + 1
        assert any(lo <= r <= hi for r in ranks)


def test_approx_distinct_departures_within_bounds(spark, sf001):
    raw = load_listings(spark, sf001)
    got = approx.approx_distinct_departures(raw)
    exact = raw.groupBy("route_number", "departure_date").agg(
        F.count_distinct(F.struct("operator", "route_number", "departure_date", "departure_time")).alias("d"),
        F.count_distinct("operator").alias("o"))
    truth = {(r.route_number, r.departure_date): r for r in exact.collect()}
    rows = got.collect()
    assert len(rows) == len(truth)
    for r in rows:
        t = truth[(r.route_number, r.departure_date)]
        for est, true in ((r.approx_departures, t.d), (r.approx_operators, t.o)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_distinct_count_sketches_of_quiet_routes_stay_small(spark):
    """Sketches of a fixed size would take kilobytes for each of these made-up routes, which have one bus each."""
    raw = spark.range(50).selectExpr("id AS route_number", "DATE'2026-04-01' AS departure_date", "IF(id = 0, NULL, 'a') AS operator",
                                     "'10:00' AS departure_time")
    got = approx.approx_distinct_departures(raw)
    assert {(r.approx_departures, r.approx_operators) for r in got.where("route_number > 0").collect()} == {(1, 1)}
    assert [(r.approx_departures, r.approx_operators) for r in got.where("route_number = 0").collect()] == [(1, 0)]
    assert "hll_sketch_agg" in got._jdf.queryExecution().optimizedPlan().toString()


def test_approx_delta_quantiles_are_observed_values_near_their_rank(spark, sf001):
    n = normalize.normalize_listings(load_listings(spark, sf001))
    hist = diagnostics.tier1_delta_histogram(n, CFG).collect()
    got = {r.delta: r for r in approx.approx_delta_quantiles(n, CFG).collect()}
    for name in ("dep_delta", "duration_delta", "rating_delta"):
        values = sorted((r.value, r.weight) for r in hist if r.delta == name)
        total = sum(w for _, w in values)
        assert got[name].n == total
        cum, ranks = 0, {}
        for v, w in values:
            ranks[v] = (cum + 1, cum + w)
            cum += w
        for q, col in zip(approx.QUANTILES, ["q05", "q25", "q50", "q75", "q95"]):
            first, last = ranks[getattr(got[name], col)]
            assert first - 1 - 0.01 * total <= q * total <= last + 1 + 0.01 * total


@pytest.mark.parametrize("setting", [None, "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.exchange.reuse"])
def test_global_position_numbers_every_row_once(spark, setting):
    """Wide rows, enough of them for several partitions that are merged and split while the job runs."""
    df = spark.range(0, 400_000, numPartitions=9).select(
        "id", (F.col("id") * 7919 % 500).alias("k"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("wide"))
    if setting:
        spark.conf.set(setting, "false")
    try:
        out = with_global_position(df, [F.col("k").desc(), F.col("id")], [(F.col("k"), True), (F.floor(F.col("id") / 100_000), False)], "pos")
        want = (499 - F.col("k")) * 800
        got = out.agg(F.count("*"), F.count_distinct("pos"), F.min("pos"), F.max("pos"),
                      F.count_if((F.col("pos") <= want) | (F.col("pos") > want + 800)), F.count_distinct("wide")).first()
    finally:
        if setting:
            spark.conf.unset(setting)
    assert tuple(got) == (400_000, 400_000, 1, 400_000, 0, 400_000)


def test_key_sequence_equals_windows_with_a_hot_key(spark):
    from pyspark.sql import Window

    from fareband.operators.ranking import with_key_sequence

    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise((F.col("id") % 200).cast("string")).alias("k"),
        (F.col("id") * 7919 % 20000).alias("t"), F.col("id").alias("sid"), F.rand(3).alias("v"))
    got = with_key_sequence(df, ["k"], ["t", "sid"], ["v"], F.floor(F.col("t") / 500))
    w = Window.partitionBy("k").orderBy("t", "sid")
    expected = df.select(
        "*", F.row_number().over(w).cast("int").alias("seq_no"), F.lag("v").over(w).alias("prev_v"),
        (F.row_number().over(w) == F.count(F.lit(1)).over(Window.partitionBy("k"))).alias("is_last"))
    cols = ["k", "t", "sid", "v", "seq_no", "prev_v", "is_last"]
    assert got.count() == expected.count()
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
