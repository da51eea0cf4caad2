"""Flagging: price band adjusted for demand and search rank, then direction, severity, confidence.

Each focal row of the price summary gets the context of its departure (load factor and search
rank of the departure's best-ranked snapshot), a top-rank mark from the route-day's rank cutoff,
and the band rules. All rules are column expressions on one row, so the stage is a single pass
after two joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareband.config import FlagConfig
from fareband.functions import columns as C
from fareband.operators.matching import best_ranked_order, best_row_per_key, focal_listings

CONTEXT_COLUMNS = [
    "source_row_id", "route_number", "departure_date", "departure_time", "time_key", "srp_rank",
    "ctx_rank", "total_listings", "available_seats", "total_seats", "load_factor",
]

FLAG_COLUMNS = [
    "source_row_id", "ctx_source_row_id", "route_number", "departure_date", "srp_rank",
    "departure_time", "product_key", "bus_type", "price", "rating", "reviews", "pool_size",
    "peer_median", "peer_mean", "peer_min", "peer_max", "price_diff", "price_diff_pct", "flag",
    "direction", "severity", "confidence", "upper_threshold", "lower_threshold", "load_factor",
    "load_factor_rounded", "is_top_rank",
]

SEVERITY_ORDER = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def departure_context(normalized: DataFrame, focal: str, scope: tuple[str, ...] = ()) -> DataFrame:
    """The best-ranked focal snapshot per (route, date, raw departure time), whatever its product.

    Its load factor, seats and 'rank/total' describe the departure for flagging.
    """
    rows = focal_listings(normalized, focal)
    keys = [*scope, "route_number", "departure_date", "departure_time"]
    return best_row_per_key(rows, keys, best_ranked_order()).select(*scope, *CONTEXT_COLUMNS)


def attach_context(summary: DataFrame, context: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Left join on route, date and 'HH:MM' time key, NULLs equal.

    Context is one row per raw time but joins on the time key, so times differing only in seconds
    each join: a summary row can get several context rows.
    """
    s = summary.withColumn("time_key", C.time_key("departure_time")).alias("s")
    c = context.select(
        *[F.col(k).alias(f"c_{k}") for k in scope],
        F.col("source_row_id").alias("ctx_source_row_id"),
        F.col("route_number").alias("c_route"),
        F.col("departure_date").alias("c_date"),
        F.col("time_key").alias("c_time_key"),
        "ctx_rank", "total_listings", "available_seats", "total_seats", "load_factor",
    ).alias("c")
    cond = (
        s["route_number"].eqNullSafe(c["c_route"])
        & s["departure_date"].eqNullSafe(c["c_date"])
        & s["time_key"].eqNullSafe(c["c_time_key"])
    )
    for k in scope:
        cond = cond & s[k].eqNullSafe(c[f"c_{k}"])
    return s.join(c, cond, "left").drop("c_route", "c_date", "c_time_key", *[f"c_{k}" for k in scope])


def rank_cutoffs(joined: DataFrame, share: float, scope: tuple[str, ...] = ()) -> DataFrame:
    """Per (route, date) without NULLs: the first non-NULL context total in row order, x share.

    Row order is (source_row_id, ctx_source_row_id). Written as a first-row-per-key selection,
    which Spark limits per group before the shuffle.
    """
    keyed = joined.where(
        F.col("route_number").isNotNull() & F.col("departure_date").isNotNull()
        & F.col("total_listings").isNotNull()
    )
    first = best_row_per_key(
        keyed.select(*scope, "route_number", "departure_date", "total_listings", "source_row_id",
                     "ctx_source_row_id"),
        [*scope, "route_number", "departure_date"],
        [F.col("source_row_id").asc(), F.col("ctx_source_row_id").asc_nulls_last()],
    )
    return first.select(
        *scope, "route_number", "departure_date",
        F.col("total_listings").alias("cutoff_total"),
        (F.col("total_listings") * F.lit(float(share))).alias("rank_cutoff"),
    )


def with_top_rank(joined: DataFrame, share: float, scope: tuple[str, ...] = ()) -> DataFrame:
    """is_top_rank: the context rank is within the route-day cutoff; false if either is missing."""
    cut = rank_cutoffs(joined, share, scope)
    out = joined.join(cut, [*scope, "route_number", "departure_date"], "left")
    return out.withColumn(
        "is_top_rank", F.coalesce(F.col("ctx_rank") <= F.col("rank_cutoff"), F.lit(False))
    )


def apply_rules(df: DataFrame, cfg: FlagConfig) -> DataFrame:
    """The band rules on rows carrying summary, context and top-rank columns."""
    pct, diff, load = F.col("price_diff_pct"), F.col("price_diff"), F.col("load_factor")
    comparable = (F.col("pool_size") > 0) & F.col("peer_median").isNotNull()
    upper = (
        F.lit(cfg.base_pct)
        + F.when(load > F.lit(cfg.high_load), F.lit(cfg.load_allowance)).otherwise(F.lit(0.0))
        + F.when(F.col("is_top_rank"), F.lit(cfg.rank_allowance)).otherwise(F.lit(0.0))
    )
    lower = F.lit(cfg.base_pct) + F.when(
        load < F.lit(cfg.low_load), F.lit(cfg.load_allowance)
    ).otherwise(F.lit(0.0))
    too_high = (pct > upper) & (diff > F.lit(cfg.abs_floor))
    too_low = (pct < -lower) & (diff < F.lit(-cfg.abs_floor))
    direction = F.when(too_high, F.lit("TOO HIGH")).when(too_low, F.lit("TOO LOW"))
    excess = F.when(too_high, pct - upper).when(too_low, F.abs(pct) - lower)
    severity = (
        F.when(excess > F.lit(cfg.critical_excess), F.lit("CRITICAL"))
        .when(excess > F.lit(cfg.high_excess), F.lit("HIGH"))
        .when(excess > F.lit(cfg.medium_excess), F.lit("MEDIUM"))
        .when(excess.isNotNull(), F.lit("LOW"))
    )
    confidence = (
        F.when(F.col("pool_size") >= cfg.high_conf_pool, F.lit("HIGH"))
        .when(F.col("pool_size") >= cfg.medium_conf_pool, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    none = F.lit(None).cast("string")
    return df.withColumns(
        {
            "flag": F.when(~comparable, F.lit("NO COMPARABLES"))
            .when(direction.isNotNull(), F.lit("FLAGGED"))
            .otherwise(F.lit("OK")),
            "direction": F.when(comparable, direction).otherwise(none),
            "severity": F.when(comparable, severity).otherwise(none),
            "confidence": F.when(comparable, confidence).otherwise(none),
            "upper_threshold": F.when(comparable, upper),
            "lower_threshold": F.when(comparable, lower),
            "load_factor_rounded": F.when(comparable, C.round_exact(load, 3)).otherwise(load),
        }
    )


def flag_prices(summary: DataFrame, normalized: DataFrame, focal: str, cfg: FlagConfig,
                scope: tuple[str, ...] = ()) -> DataFrame:
    """The flagging stage: context, top rank and band rules for every summary row."""
    joined = attach_context(summary, departure_context(normalized, focal, scope), scope)
    ranked = with_top_rank(joined, cfg.top_rank_share, scope)
    return apply_rules(ranked, cfg).select(*scope, *FLAG_COLUMNS)


def severity_rank(c: str | Column) -> Column:
    """1 for LOW up to 4 for CRITICAL; NULL otherwise."""
    c = C.col(c)
    out = None
    for i, name in enumerate(SEVERITY_ORDER, start=1):
        out = F.when(c == name, F.lit(i)) if out is None else out.when(c == name, F.lit(i))
    return out


def severity_name(rank: Column) -> Column:
    """The severity named by :func:`severity_rank`; NULL for NULL."""
    out = None
    for i, name in enumerate(SEVERITY_ORDER, start=1):
        out = F.when(rank == i, F.lit(name)) if out is None else out.when(rank == i, F.lit(name))
    return out


def is_critical(c: str | Column = "severity") -> Column:
    return C.col(c) == F.lit("CRITICAL")


def deviation_order() -> list[Column]:
    """Worst first: |price_diff_pct| descending, ties by row ids ascending."""
    return [
        F.abs(F.col("price_diff_pct")).desc_nulls_last(),
        F.col("source_row_id").asc(),
        F.col("ctx_source_row_id").asc_nulls_first(),
    ]


def rank_window() -> Window:
    return Window.orderBy(*deviation_order())
