"""Plan shape of the matching and flagging jobs: built-in operators only, no quadratic joins."""

from __future__ import annotations

from fareband.config import FlagConfig, MatchConfig
from fareband.operators import flagging, matching, normalize
from fareband.sources.tables import load_listings

CFG = MatchConfig()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_plan_has_no_python_and_no_nested_loop(spark, sf001):
    n = normalize.normalize_listings(load_listings(spark, sf001))
    _, summary = matching.match(n, CFG)
    flags = flagging.flag_prices(summary, n, CFG.focal, FlagConfig())
    plan = _plan(flags)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_dedup_limits_groups_before_the_shuffle(spark, sf001):
    n = normalize.normalize_listings(load_listings(spark, sf001))
    plan = _plan(matching.competitor_pool(n, CFG))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan(spark, sf001):
    n = normalize.normalize_listings(load_listings(spark, sf001))
    focal = matching.focal_listings(n, CFG.focal).select("source_row_id", "price")
    plan = _plan(focal)
    assert "PushedFilters: [IsNotNull(operator), EqualTo(operator,Orvanta Express)]" in plan
    assert "ReadSchema: struct<source_row_id:bigint,operator:string,price:double>" in plan
