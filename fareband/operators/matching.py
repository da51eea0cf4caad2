"""Matching focal listings to comparable competitor listings, and the peer price statistics.

A competitor listing is comparable to a focal listing when both share route, date and product
(tier 1), depart within a time window and take about as long (tier 2), and are rated alike by
enough reviewers (tier 3).

The join is the expensive step: its output is focal rows x peer rows within each
(route, date, product) block. To keep blocks small on busy routes, the departure-time band is
turned into an equi-join key: both sides get ``floor(dep_min / w)`` with ``w >= window`` and the
focal side is repeated for its own and the two neighbouring buckets. Any pair within the window
lies in neighbouring buckets, and each pair is produced exactly once, so the result is the same as
the band join but each hash block holds a few hours of departures instead of a whole day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareband.config import MatchConfig
from fareband.functions import columns as C
from fareband.operators.quantiles import exact_percentiles

BLOCK = ["route_number", "departure_date", "product_key"]
POOL = ["route_number", "departure_date", "departure_time", "product_key"]

PAIR_COLUMNS = [
    "source_row_id", "peer_source_row_id", "route_number", "departure_date", "srp_rank",
    "departure_time", "product_key", "bus_type", "price", "rating", "reviews", "peer_operator",
    "peer_bus_type", "peer_srp_rank", "peer_departure_time", "peer_duration_min", "peer_rating",
    "peer_reviews", "peer_price", "dep_delta", "duration_delta", "rating_delta",
]

SUMMARY_COLUMNS = [
    "source_row_id", "route_number", "departure_date", "srp_rank", "departure_time", "product_key",
    "bus_type", "price", "rating", "reviews", "pool_size", "peer_median", "peer_mean", "peer_min",
    "peer_max", "price_diff", "price_diff_pct",
]

DEDUP_COLUMNS = [
    "source_row_id", "operator", "route_number", "departure_date", "departure_time", "srp_rank",
    "product_key", "dep_min", "duration_min", "rating", "reviews", "price", "bus_type",
]


def focal_listings(df: DataFrame, focal: str) -> DataFrame:
    """The focal operator's rows, by exact name. Every snapshot stays; there is no review floor."""
    return df.where(F.col("operator") == F.lit(focal))


def competitor_listings(df: DataFrame, focal: str) -> DataFrame:
    """Every other row, including rows whose operator is missing."""
    return df.where(~F.col("operator").eqNullSafe(F.lit(focal)))


def qualified_competitors(df: DataFrame, min_reviews: float) -> DataFrame:
    """Competitors with at least ``min_reviews`` reviews; a missing count fails."""
    return df.where(F.col("reviews") >= F.lit(float(min_reviews)))


def best_row_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key group under ``order``; NULL keys form their own groups.

    Written as ``row_number() == 1`` so Spark plans a group limit on both sides of the shuffle:
    each map task forwards one row per key, which keeps a hot key from swamping one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def best_ranked_order() -> list[Column]:
    """Smallest parsed rank first, missing ranks last, ties to the smallest row id."""
    return [F.col("srp_rank").asc_nulls_last(), F.col("source_row_id").asc()]


def dedup_competitors(df: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """One snapshot per (operator, route, date, raw departure time): the best-ranked one.

    Product is not part of the key. Apply the review floor first; the order changes the result.
    ``scope`` names extra key columns that split the data into independent runs (every operator
    here takes it), such as the replay day of a backfill.
    """
    keys = [*scope, "operator", "route_number", "departure_date", "departure_time"]
    return best_row_per_key(df, keys, best_ranked_order())


def competitor_pool(normalized: DataFrame, cfg: MatchConfig, scope: tuple[str, ...] = ()) -> DataFrame:
    """Qualified, deduplicated competitor listings: the peers every focal row is matched against."""
    comps = qualified_competitors(competitor_listings(normalized, cfg.focal), cfg.min_reviews)
    return dedup_competitors(comps, scope)


def _bucket_width(cfg: MatchConfig) -> int:
    return max(int(cfg.dep_window_min), 1)


def _null_safe_block(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def comparable_pairs(focal: DataFrame, peers: DataFrame, cfg: MatchConfig,
                     scope: tuple[str, ...] = (), carried: tuple[str, ...] = ()) -> DataFrame:
    """Every focal row paired with each comparable peer.

    Same route, date and product (NULL matches NULL); |departure minute difference| <= window
    with no wrap at midnight; |duration difference| <= tolerance; |rating difference| rounded half
    to even to 2 places <= window. A missing delta fails. ``carried`` names further columns of both
    sides that the pairs keep, the peer's with the prefix ``peer_``.
    """
    width = _bucket_width(cfg)
    f = (
        focal.where(F.col("dep_min").isNotNull())
        .select(
            *scope, "source_row_id", *BLOCK, "srp_rank", "departure_time", "bus_type", "price", "rating",
            "reviews", "dep_min", "duration_min", *carried,
            F.explode(
                F.array(*[F.floor(F.col("dep_min") / width) + d for d in (-1, 0, 1)])
            ).alias("time_bucket"),
        )
        .alias("f")
    )
    p = (
        peers.where(F.col("dep_min").isNotNull())
        .select(
            *scope, F.col("source_row_id").alias("peer_source_row_id"), *BLOCK,
            F.col("operator").alias("peer_operator"), F.col("bus_type").alias("peer_bus_type"),
            F.col("srp_rank").alias("peer_srp_rank"),
            F.col("departure_time").alias("peer_departure_time"),
            F.col("duration_min").alias("peer_duration_min"), F.col("rating").alias("peer_rating"),
            F.col("reviews").alias("peer_reviews"), F.col("price").alias("peer_price"),
            F.col("dep_min").alias("peer_dep_min"), *[F.col(c).alias(f"peer_{c}") for c in carried],
            F.floor(F.col("dep_min") / width).alias("time_bucket"),
        )
        .alias("p")
    )
    cond = _null_safe_block(f, p, [*scope, *BLOCK]) & (f["time_bucket"] == p["time_bucket"])
    pairs = f.join(p, cond, "inner").select(
        *[F.col(f"f.{k}").alias(k) for k in scope], F.col("f.source_row_id"), F.col("p.peer_source_row_id"),
        *[F.col(f"f.{k}").alias(k) for k in BLOCK],
        F.col("f.srp_rank"), F.col("f.departure_time"), F.col("f.bus_type"), F.col("f.price"),
        F.col("f.rating"), F.col("f.reviews"), F.col("p.peer_operator"), F.col("p.peer_bus_type"),
        F.col("p.peer_srp_rank"), F.col("p.peer_departure_time"), F.col("p.peer_duration_min"),
        F.col("p.peer_rating"), F.col("p.peer_reviews"), F.col("p.peer_price"),
        F.abs(F.col("f.dep_min") - F.col("p.peer_dep_min")).cast("int").alias("dep_delta"),
        F.abs(F.col("f.duration_min") - F.col("p.peer_duration_min")).alias("duration_delta"),
        C.round_half_even(F.abs(F.col("f.rating") - F.col("p.peer_rating")), 2).alias("rating_delta"),
        *[F.col(f"f.{c}") for c in carried], *[F.col(f"p.peer_{c}") for c in carried],
    )
    return pairs.where(
        (F.col("dep_delta") <= F.lit(int(cfg.dep_window_min)))
        & (F.col("duration_delta") <= F.lit(float(cfg.duration_tolerance_min)))
        & (F.col("rating_delta") <= F.lit(float(cfg.rating_window)))
    ).select(*scope, *PAIR_COLUMNS, *carried, *[f"peer_{c}" for c in carried])


def exact_mean(c: str | Column) -> Column:
    """Mean whose value does not depend on summation order: a decimal sum over the count.

    Prices carry at most a few decimals, so summing them as decimals is exact and gives the same
    rounded mean however the rows are partitioned.
    """
    total = F.sum(C.col(c).try_cast("decimal(20,6)")).cast("double")
    return F.try_divide(total, F.count(C.col(c)).cast("double"))


def peer_pool_stats(pairs: DataFrame, scope: tuple[str, ...] = (), skew_safe: bool = False) -> DataFrame:
    """One row per pool (route, date, raw focal time, product) without NULL parts.

    pairs: rows; pool_size: non-NULL peer prices; peer_median (exact, interpolated) and peer_mean
    rounded half to even to 2 places; peer_min and peer_max unrounded.

    With ``skew_safe`` the median comes from
    :func:`~fareband.operators.quantiles.exact_percentiles`, which never gathers a pool into one
    task but reads the pairs several times: use it on stored pairs, where a re-read is a scan.
    """
    keys = [*scope, *POOL]
    keyed = pairs.where(F.col("route_number").isNotNull() & F.col("departure_date").isNotNull()
                        & F.col("departure_time").isNotNull() & F.col("product_key").isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("pairs"),
        F.count("peer_price").alias("pool_size"),
        C.round_half_even(exact_mean("peer_price"), 2).alias("peer_mean"),
        F.min("peer_price").alias("peer_min"),
        F.max("peer_price").alias("peer_max"),
    ]
    if not skew_safe:
        stats = keyed.groupBy(*keys).agg(*aggs, C.round_half_even(F.median("peer_price"), 2).alias("peer_median"))
    else:
        medians = exact_percentiles(keyed, keys, "peer_price", {"_median": 0.5})
        stats = keyed.groupBy(*keys).agg(*aggs).join(medians, keys, "left").withColumn(
            "peer_median", C.round_half_even("_median", 2))
    return stats.select(*keys, "pairs", "pool_size", "peer_median", "peer_mean", "peer_min", "peer_max")


def price_summary(focal: DataFrame, pool_stats: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per focal row: its pool's statistics and its price gap to the peer median.

    Two snapshots of one departure share a pool, so each peer is counted once per snapshot.
    price_diff = round2(price - median); price_diff_pct = round1(price_diff / median * 100), using
    the rounded difference; signed infinity over a zero median.
    """
    stats = pool_stats.drop("pairs")
    s = focal.join(stats, [*scope, *POOL], "left")
    diff = C.round_half_even(F.col("price") - F.col("peer_median"), 2)
    return (
        s.withColumn("pool_size", F.coalesce(F.col("pool_size"), F.lit(0)).cast("long"))
        .withColumn("price_diff", diff)
        .withColumn(
            "price_diff_pct",
            C.round_half_even(C.safe_div(F.col("price_diff"), F.col("peer_median")) * F.lit(100.0), 1),
        )
        .select(*scope, *SUMMARY_COLUMNS)
    )


def match(normalized: DataFrame, cfg: MatchConfig,
          scope: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The matching stage on normalised listings: (comparable pairs, price summary)."""
    focal = focal_listings(normalized, cfg.focal)
    pairs = comparable_pairs(focal, competitor_pool(normalized, cfg, scope), cfg, scope)
    return pairs, price_summary(focal, peer_pool_stats(pairs, scope), scope)


def summary_from_pairs(normalized: DataFrame, stored_pairs: DataFrame, cfg: MatchConfig) -> DataFrame:
    """The price summary from already stored comparable pairs: the match join is not run again,
    so the skew-safe median's extra passes are plain column scans of the stored pairs."""
    focal = focal_listings(normalized, cfg.focal)
    return price_summary(focal, peer_pool_stats(stored_pairs, skew_safe=True))
