"""Approximate statistics for very large groups, with stated error bounds.

Exact medians hold every distinct value of a group in one task; on the busiest route and day that
can be too much. These variants use fixed-size sketches that merge across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.config import MatchConfig
from fareband.operators.diagnostics import DELTAS, tier1_delta_histogram
from fareband.operators.history import DEPARTURE_KEY
from fareband.operators.matching import POOL

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Size of the distinct-count sketch, as a power of two: its relative standard deviation is below 0.01.
DISTINCT_LG_K = 14


def approx_peer_median(pairs: DataFrame) -> DataFrame:
    """Per pool with peer prices: the pool size and an approximate median peer price.

    The sketch returns an observed price whose rank is within n / accuracy of the middle; pools of
    up to a few thousand prices are answered exactly.
    """
    keyed = pairs.where(F.col("route_number").isNotNull() & F.col("departure_date").isNotNull()
                        & F.col("departure_time").isNotNull() & F.col("product_key").isNotNull())
    g = keyed.groupBy(*POOL).agg(
        F.count("peer_price").alias("pool_size"),
        F.percentile_approx("peer_price", 0.5, QUANTILE_ACCURACY).alias("approx_median"),
    )
    return g.where(F.col("pool_size") > 0).select(*POOL, F.col("pool_size").cast("long"), "approx_median")


def approx_distinct_departures(raw: DataFrame) -> DataFrame:
    """Per (route, date): exact snapshot count, approximate distinct departures and operators.

    The sketches start small and grow with the distinct values of their group, so the many quiet routes need little
    memory. Their keys are hashed with a mark for each missing part, which a hash alone would skip.
    """
    departure = F.xxhash64(*DEPARTURE_KEY, *[F.col(k).isNull() for k in DEPARTURE_KEY])
    distinct = lambda value: F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(DISTINCT_LG_K))).cast("long")
    return raw.groupBy("route_number", "departure_date").agg(
        F.count(F.lit(1)).cast("long").alias("snapshots"),
        distinct(departure).alias("approx_departures"),
        distinct(F.when(F.col("operator").isNotNull(), F.xxhash64("operator"))).alias("approx_operators"),
    )


QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_delta_quantiles(normalized: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Quantiles of each tier-1 delta, each an observed delta value.

    The pairs are first compressed to a (value, pair count) histogram, which is small whatever
    the number of pairs. The interpolated percentile of the histogram is then snapped down to the
    largest observed value not above it, whose rank is within one of q x n.
    """
    hist = tier1_delta_histogram(normalized, cfg)
    qs = hist.groupBy("delta").agg(
        F.sum("weight").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile(F.col("value"), QUANTILES, F.col("weight")).alias("p"),
    )
    snapped = hist.join(qs.select("delta", "p"), "delta").groupBy("delta").agg(*[
        F.max(F.when(F.col("value") <= F.col("p")[i], F.col("value"))).alias(f"q{i}")
        for i in range(len(QUANTILES))
    ])
    names = normalized.sparkSession.createDataFrame([(n,) for n, _ in DELTAS], "delta string")
    out = names.join(qs, "delta", "left").join(snapped, "delta", "left")
    labels = ["q05", "q25", "q50", "q75", "q95"]
    return out.select(
        "delta", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.col("min").cast("double"),
        *[F.col(f"q{i}").cast("double").alias(lbl) for i, lbl in enumerate(labels)],
        F.col("max").cast("double"),
    )
