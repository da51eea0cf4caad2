"""Market views around the match: price indices, positioning, pools and where the join is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareband.config import MatchConfig
from fareband.functions import columns as C
from fareband.operators.matching import (
    BLOCK, POOL, comparable_pairs, competitor_pool, focal_listings,
)
from fareband.operators.quantiles import exact_percentiles


def competitor_price_index(normalized: DataFrame, peers: DataFrame, focal: str) -> DataFrame:
    """Per (route, date, product): focal median price against the qualified competitor median."""
    f = focal_listings(normalized, focal).select(*BLOCK, "price", F.lit(1).alias("is_focal"))
    p = peers.select(*BLOCK, "price", F.lit(0).alias("is_focal"))
    both = f.unionByName(p).where(
        F.col("route_number").isNotNull() & F.col("departure_date").isNotNull() & F.col("product_key").isNotNull())
    g = both.groupBy(*BLOCK).agg(
        F.count_if(F.col("is_focal") == 1).alias("focal_rows"),
        F.count_if(F.col("is_focal") == 0).alias("competitor_listings"),
    )
    med = exact_percentiles(both, [*BLOCK, "is_focal"], "price", {"m": 0.5})
    fm = med.where(F.col("is_focal") == 1).select(*BLOCK, F.col("m").alias("focal_median"))
    cm = med.where(F.col("is_focal") == 0).select(*BLOCK, F.col("m").alias("competitor_median"))
    g = g.join(fm, BLOCK, "left").join(cm, BLOCK, "left")
    return g.select(
        *BLOCK, F.col("focal_rows").cast("long"), F.col("competitor_listings").cast("long"),
        F.col("focal_median").cast("double"), F.col("competitor_median").cast("double"),
        F.when(F.col("competitor_median") != 0,
               F.col("focal_median") / F.col("competitor_median") * F.lit(100.0)).alias("price_index"),
    )


def _market_rows(normalized: DataFrame) -> DataFrame:
    return normalized.where(
        F.col("operator").isNotNull() & F.col("route_number").isNotNull()
        & F.col("departure_date").isNotNull() & F.col("price").isNotNull() & (F.col("price") > 0)
    )


def price_ratios(normalized: DataFrame) -> DataFrame:
    """Operator and ratio to the (route, date, product) market median of every priced listing."""
    rows = _market_rows(normalized)
    market = exact_percentiles(rows, BLOCK, "price", {"market_median": 0.5})
    return rows.join(market, BLOCK).select("operator", (F.col("price") / F.col("market_median")).alias("ratio"))


def operator_price_positioning(ratios: DataFrame, operators: DataFrame) -> DataFrame:
    """Per operator: median of its :func:`price_ratios`, which are read several times: store them first."""
    per_op = ratios.groupBy("operator").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("ratio") > 1).cast("double")).alias("share_above"),
    ).join(exact_percentiles(ratios, ["operator"], "ratio", {"median_ratio": 0.5}), "operator", "left")
    seg = operators.select("operator", "segment")
    return per_op.join(seg, "operator", "left").select(
        "operator", "segment", F.col("rows").cast("long"), F.col("median_ratio").cast("double"),
        F.col("share_above").cast("double"),
    )


def segment_price_summary(normalized: DataFrame, operators: DataFrame) -> DataFrame:
    """Median price and rating by operator segment and product; unmatched operators in segment NULL."""
    seg = operators.select("operator", "segment")
    j = normalized.join(seg, "operator", "left")
    keys = ["segment", "product_key"]
    counts = j.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("operator").cast("long").alias("operators_seen"),
    )
    prices = exact_percentiles(j, keys, "price", {"median_price": 0.5})
    ratings = exact_percentiles(j, keys, "rating", {"median_rating": 0.5})
    out = counts.alias("c")
    for extra in (prices, ratings):
        e = extra.alias("e")
        out = out.join(e, F.col("c.segment").eqNullSafe(F.col("e.segment"))
                       & (F.col("c.product_key") == F.col("e.product_key")), "left").select(
            "c.*", *[F.col(f"e.{x}") for x in extra.columns if x not in keys]).alias("c")
    return out.select("segment", "product_key", "rows", "operators_seen",
                      F.col("median_price").cast("double"), F.col("median_rating").cast("double"))


def route_competition(normalized: DataFrame, peers: DataFrame, focal: str) -> DataFrame:
    """Per (route, date, product) of qualified competitors: distinct operators, listings, focal presence."""
    comp = peers.groupBy(*BLOCK).agg(
        (F.count_distinct("operator") + F.max(F.col("operator").isNull().cast("int"))).cast("long")
        .alias("competitor_operators"),
        F.count(F.lit(1)).cast("long").alias("competitor_listings"),
    )
    f = focal_listings(normalized, focal).groupBy(*BLOCK).agg(F.lit(True).alias("_f"))
    fa, ca = f.alias("f"), comp.alias("c")
    cond = None
    for k in BLOCK:
        c = F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}"))
        cond = c if cond is None else cond & c
    return ca.join(fa, cond, "left").select(
        *[F.col(f"c.{k}").alias(k) for k in BLOCK], "competitor_operators", "competitor_listings",
        F.coalesce(F.col("_f"), F.lit(False)).alias("has_focal"),
    )


def price_outliers(normalized: DataFrame, factor: float = 3.0) -> DataFrame:
    """Snapshots priced above factor x or below 1/factor of their (route, date, product) median."""
    rows = normalized.where(
        F.col("route_number").isNotNull() & F.col("departure_date").isNotNull() & F.col("price").isNotNull())
    med = exact_percentiles(rows, BLOCK, "price", {"group_median": 0.5})
    j = rows.join(med, BLOCK)
    m, p = F.col("group_median"), F.col("price")
    return j.where((p > m * F.lit(factor)) | (p < m / F.lit(factor))).select(
        "source_row_id", "operator", *BLOCK, "price", F.col("group_median").cast("double"),
        F.when(m != 0, p / m).alias("ratio"),
    )


def peer_operator_share(pairs: DataFrame, operators: DataFrame) -> DataFrame:
    """Which competitor operators appear most in the focal pools, by pairs and by pools."""
    per_op = pairs.groupBy("peer_operator").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct(F.struct(*POOL)).alias("pools"),
    )
    total = pairs.agg(F.count(F.lit(1)).alias("_all"))
    seg = operators.select(F.col("operator").alias("peer_operator"), "segment")
    # One row per competitor operator: ranking them is bounded by the number of operators.
    w = Window.orderBy(F.col("pairs").desc())
    return (
        per_op.crossJoin(F.broadcast(total)).join(seg, "peer_operator", "left")
        .select(
            "peer_operator", "segment", F.col("pairs").cast("long"), F.col("pools").cast("long"),
            (F.col("pairs") / F.col("_all") * F.lit(100.0)).alias("share_pct"),
            F.dense_rank().over(w).cast("int").alias("rank"),
        )
    )


def pool_composition(pairs: DataFrame) -> DataFrame:
    """Per pool: pairs, distinct peers, the sorted peer operators, NULL-operator peers, price spread."""
    keyed = pairs.where(F.col("route_number").isNotNull() & F.col("departure_date").isNotNull()
                        & F.col("departure_time").isNotNull() & F.col("product_key").isNotNull())
    return keyed.groupBy(*POOL).agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.count_distinct("peer_source_row_id").cast("long").alias("peer_listings"),
        F.sort_array(F.collect_set("peer_operator")).alias("peer_operators"),
        F.count_distinct(F.when(F.col("peer_operator").isNull(), F.col("peer_source_row_id")))
        .cast("long").alias("null_operator_peers"),
        (F.max("peer_price") - F.min("peer_price")).alias("price_spread"),
    )


def hot_route_skew_profile(normalized: DataFrame, peers: DataFrame, focal: str) -> DataFrame:
    """Rows and candidate pairs per (route, date, product) block, to find hot join blocks."""
    rows = normalized.groupBy(*BLOCK).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("operator") == F.lit(focal)).alias("focal_rows"),
    )
    p = peers.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("peer_rows"))
    ra, pa = rows.alias("r"), p.alias("p")
    cond = None
    for k in BLOCK:
        c = F.col(f"r.{k}").eqNullSafe(F.col(f"p.{k}"))
        cond = c if cond is None else cond & c
    j = ra.join(pa, cond, "left").select(
        *[F.col(f"r.{k}").alias(k) for k in BLOCK], F.col("rows").cast("long"),
        F.col("focal_rows").cast("long"), F.coalesce(F.col("peer_rows"), F.lit(0)).cast("long").alias("peer_rows"),
    ).withColumn("candidate_pairs", F.col("focal_rows") * F.col("peer_rows"))
    total = j.agg(F.sum("candidate_pairs").alias("_total"))
    return j.crossJoin(F.broadcast(total)).select(
        *BLOCK, "rows", "focal_rows", "peer_rows", "candidate_pairs",
        F.when(F.col("_total") > 0, F.col("candidate_pairs") / F.col("_total")).alias("share_of_pairs"),
    )


def operator_name_reconciliation(normalized: DataFrame, operators: DataFrame) -> DataFrame:
    """Every operator spelling mapped to a known operator by match form; unmatched ones NULL."""
    names = normalized.where(F.col("operator").isNotNull()).groupBy("operator").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    known = operators.select(
        F.col("operator_id"), F.col("operator").alias("canonical_name"),
        C.match_form("operator").alias("_form"))
    j = names.withColumn("_form", C.match_form("operator")).join(known, "_form", "left")
    return j.select(
        "operator", "operator_id", "canonical_name",
        F.coalesce(F.col("operator") == F.col("canonical_name"), F.lit(False)).alias("exact"),
        "rows",
    )


def focal_name_variants(normalized: DataFrame, pairs: DataFrame, focal: str) -> DataFrame:
    """Spellings equal to the focal name up to case and spacing, but not exactly, and their pairs."""
    form = C.match_form(F.lit(focal))
    variants = normalized.where(
        (C.match_form("operator") == form) & (F.col("operator") != F.lit(focal))
    ).groupBy("operator").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    per_peer = pairs.where(C.match_form("peer_operator") == form).groupBy(
        F.col("peer_operator").alias("operator")).agg(F.count(F.lit(1)).alias("pair_rows"))
    return variants.join(per_peer, "operator", "left").select(
        "operator", "rows", F.coalesce(F.col("pair_rows"), F.lit(0)).cast("long").alias("pair_rows"))


def band_sensitivity_sweep(normalized: DataFrame, cfg: MatchConfig,
                           dep_windows=(30, 60, 90, 120), rating_windows=(0.3, 0.5, 1.0)) -> DataFrame:
    """Pairs and coverage for every (departure window, rating window) setting.

    One match with the widest windows gives every candidate pair once; each setting then counts
    the pairs within its own windows, so the grid costs one join instead of one per setting.
    """
    widest = cfg.with_bands(dep_window_min=max(dep_windows), rating_window=max(rating_windows))
    focal = focal_listings(normalized, cfg.focal)
    pairs = comparable_pairs(focal, competitor_pool(normalized, cfg), widest)
    settings = [(int(d), float(r)) for d in dep_windows for r in rating_windows]
    inside = [
        (F.col("dep_delta") <= F.lit(d)) & (F.col("rating_delta") <= F.lit(r)) for d, r in settings
    ]
    # Per focal row, how many of its pairs fall inside each setting: one pass over the pairs.
    per_focal = pairs.groupBy("source_row_id").agg(
        *[F.count_if(c).alias(f"n{i}") for i, c in enumerate(inside)])
    totals = per_focal.agg(
        *[F.sum(f"n{i}").alias(f"pairs{i}") for i in range(len(settings))],
        *[F.count_if(F.col(f"n{i}") > 0).alias(f"with{i}") for i in range(len(settings))],
    )
    focal_rows = focal.agg(F.count(F.lit(1)).alias("_focal_rows"))
    rows = totals.crossJoin(focal_rows).select(F.explode(F.array(*[
        F.struct(
            F.lit(d).cast("int").alias("dep_window"), F.lit(r).alias("rating_window"),
            F.coalesce(F.col(f"pairs{i}"), F.lit(0)).cast("long").alias("pairs"),
            F.coalesce(F.col(f"with{i}"), F.lit(0)).cast("long").alias("focal_with_pool"),
            F.when(F.col("_focal_rows") > 0,
                   F.coalesce(F.col(f"with{i}"), F.lit(0)) / F.col("_focal_rows") * F.lit(100.0))
            .alias("coverage_pct"),
        )
        for i, (d, r) in enumerate(settings)
    ])).alias("s"))
    return rows.select("s.*")
