"""Match diagnostics: profiles that explain why focal listings find no comparables.

*Side* is 'focal' for the focal operator's exact name and 'competitor' for every other row.
None of these deduplicate snapshots first.

Funnel and delta statistics range over every tier-1 candidate pair, whose number is the sum over
(route, date, product) blocks of focal rows x competitor rows. Instead of materialising the pairs,
each side is first compressed to distinct value combinations with counts; the pair statistics are
then weighted sums over pairs of those combinations. Snapshots of one departure share their
values, and departure minutes, durations and ratings take few distinct values, so this shrinks
the join by orders of magnitude while every count stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareband.config import MatchConfig
from fareband.functions import columns as C
from fareband.operators.matching import BLOCK, best_row_per_key, competitor_listings, focal_listings

SIDES = ["focal", "competitor"]


def _sided(df: DataFrame, focal: str) -> DataFrame:
    return df.withColumn("side", C.side("operator", focal))


def _both_sides(spark_df: DataFrame) -> DataFrame:
    return spark_df.sparkSession.createDataFrame([(s,) for s in SIDES], "side string")


def side_counts(normalized: DataFrame, focal: str) -> DataFrame:
    """Rows per side; both sides always present."""
    counts = _sided(normalized, focal).groupBy("side").agg(F.count(F.lit(1)).alias("rows"))
    return _both_sides(normalized).join(counts, "side", "left").select(
        "side", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def key_samples(raw: DataFrame, focal: str) -> DataFrame:
    """The first raw values of the join-key columns per side, in row-id order, NULLs included.

    Numbering rows per side in a window limited to 10 lets Spark keep only 10 rows per side in
    each task before the shuffle.
    """
    w = Window.partitionBy("side").orderBy("source_row_id")
    first = _sided(raw, focal).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 10)
    specs = [
        ("departure_date", 5, None), ("is_ac", 5, None), ("route_number", 5, None),
        ("departure_time", 10, None), ("is_seater", 5, "competitor"), ("is_sleeper", 5, "competitor"),
    ]
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"),
                 F.lit(limit).alias("limit"), F.lit(only).cast("string").alias("only"))
        for name, limit, only in specs
    ])
    exploded = first.select("side", "source_row_id", F.col("_rn").alias("position"),
                            F.explode(entries).alias("e"))
    return exploded.where(
        (F.col("position") <= F.col("e.limit"))
        & (F.col("e.only").isNull() | (F.col("e.only") == F.col("side")))
    ).select(
        "side", F.col("e.column_name").alias("column_name"), F.col("position").cast("int"),
        "source_row_id", F.col("e.value").alias("value"),
    )


def product_mix(normalized: DataFrame, focal: str, competitor_top: int = 10) -> DataFrame:
    """Product-key frequencies per side: all focal products, the most common competitor ones."""
    counts = _sided(normalized, focal).groupBy("side", "product_key").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("side").orderBy(F.col("rows").desc(), F.col("product_key").asc())
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where((F.col("side") == "focal") | (F.col("position") <= competitor_top)).select(
        "side", "product_key", F.col("rows").cast("long"), "position"
    )


def distinct_routes(normalized: DataFrame, focal: str, n: int = 10) -> DataFrame:
    """The n smallest distinct non-NULL route numbers per side."""
    routes = _sided(normalized, focal).where(F.col("route_number").isNotNull()).groupBy(
        "side", "route_number").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("side").orderBy("route_number")
    return routes.withColumn("position", F.row_number().over(w).cast("int")).where(
        F.col("position") <= n).select("side", "position", "route_number")


def distinct_dates(normalized: DataFrame, focal: str, n: int = 5) -> DataFrame:
    """The first n distinct departure dates per side in first-seen (row id) order; NULL is a value."""
    dates = _sided(normalized, focal).groupBy("side", "departure_date").agg(
        F.min("source_row_id").alias("first_row"))
    w = Window.partitionBy("side").orderBy("first_row")
    return dates.withColumn("position", F.row_number().over(w).cast("int")).where(
        F.col("position") <= n).select("side", "position", "departure_date", "first_row")


def route_date_overlap(normalized: DataFrame, focal: str) -> DataFrame:
    """Distinct (route, date) keys per side and on both sides; NULL is an ordinary value.

    One aggregation marks which sides carry each key, so no join is needed.
    """
    is_focal = (F.col("operator") == F.lit(focal)).cast("int")
    keys = normalized.groupBy("route_number", "departure_date").agg(
        F.max(F.coalesce(is_focal, F.lit(0))).alias("f"),
        F.max(F.coalesce(1 - is_focal, F.lit(1))).alias("c"),
    )
    return keys.agg(
        F.count_if(F.col("f") == 1).cast("long").alias("focal_keys"),
        F.count_if(F.col("c") == 1).cast("long").alias("competitor_keys"),
        F.count_if((F.col("f") == 1) & (F.col("c") == 1)).cast("long").alias("shared_keys"),
    )


def product_overlap(normalized: DataFrame, focal: str, n: int = 10) -> DataFrame:
    """Shared (route, date, product) keys: the first n in focal row order, and the total."""
    is_focal = F.coalesce(F.col("operator") == F.lit(focal), F.lit(False))
    keys = normalized.groupBy(*BLOCK).agg(
        F.min(F.when(is_focal, F.col("source_row_id"))).alias("first_focal_row"),
        F.max((~is_focal).cast("int")).alias("c"),
    ).where(F.col("first_focal_row").isNotNull() & (F.col("c") == 1))
    total = keys.agg(F.count(F.lit(1)).cast("long").alias("shared_total"))
    first = keys.orderBy("first_focal_row").limit(n)
    numbered = first.withColumn("position", F.row_number().over(Window.orderBy("first_focal_row")).cast("int"))
    return numbered.crossJoin(F.broadcast(total)).select("position", *BLOCK, "shared_total")


def null_profile(normalized: DataFrame, focal: str) -> DataFrame:
    """Per side: missing departure minutes, duration, rating, and (competitors) review counts."""
    prof = _sided(normalized, focal).groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("dep_min").isNull()).alias("missing_dep_min"),
        F.count_if(F.col("duration_min").isNull()).alias("missing_duration"),
        F.count_if(F.col("rating").isNull()).alias("missing_rating"),
        F.count_if(F.col("reviews").isNull()).alias("_missing_reviews"),
    )
    return prof.select(
        "side", *[F.col(c).cast("long") for c in ["rows", "missing_dep_min", "missing_duration", "missing_rating"]],
        F.when(F.col("side") == "competitor", F.col("_missing_reviews")).cast("long").alias("missing_reviews"),
    )


def review_coverage(normalized: DataFrame, focal: str, min_reviews: float = 50.0) -> DataFrame:
    """How many competitor rows meet the review floor."""
    comps = competitor_listings(normalized, focal)
    agg = comps.agg(
        F.count(F.lit(1)).alias("competitor_rows"),
        F.count_if(F.col("reviews") >= F.lit(float(min_reviews))).alias("qualified"),
    )
    return agg.select(
        F.lit(float(min_reviews)).alias("min_reviews"),
        F.col("competitor_rows").cast("long"), F.col("qualified").cast("long"),
        (F.try_divide(F.col("qualified").cast("double"), F.col("competitor_rows").cast("double"))
         * F.lit(100.0)).alias("qualified_pct"),
    )


def _compressed(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    """Distinct value combinations of a side with their row counts."""
    return df.groupBy(*BLOCK, *cols).agg(F.count(F.lit(1)).alias("w")).select(
        *BLOCK, *[F.col(c).alias(f"{prefix}{c}") for c in cols], F.col("w").alias(f"{prefix}w")
    )


def _block_join(f: DataFrame, p: DataFrame, extra: Column | None = None) -> DataFrame:
    fa, pa = f.alias("f"), p.alias("p")
    cond = None
    for k in BLOCK:
        c = F.col(f"f.{k}").eqNullSafe(F.col(f"p.{k}"))
        cond = c if cond is None else cond & c
    if extra is not None:
        cond = cond & extra
    return fa.join(pa, cond, "inner")


def funnel_sides(normalized: DataFrame, cfg: MatchConfig, strict_time: bool = False) -> tuple[DataFrame, DataFrame]:
    """Focal rows and qualified competitors (not deduplicated), with the chosen time parser."""
    df = normalized
    if strict_time:
        df = df.withColumn("dep_min", C.departure_minutes("departure_time", strict=True))
    focal = focal_listings(df, cfg.focal)
    comps = competitor_listings(df, cfg.focal).where(F.col("reviews") >= F.lit(float(cfg.min_reviews)))
    return focal, comps


def match_funnel(normalized: DataFrame, cfg: MatchConfig, rating_window: float = 0.3,
                 strict_time: bool = False) -> DataFrame:
    """Candidate pairs after the tier-1 join, then after the time, duration and rating bands.

    The rating band here is unrounded. Counts are exact weighted sums over compressed sides; the
    time band is evaluated on neighbouring time buckets only, as in the production match.
    """
    focal, comps = funnel_sides(normalized, cfg, strict_time)
    fb = focal.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("fw"))
    pb = comps.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("pw"))
    tier1 = _block_join(fb, pb).agg(F.sum(F.col("fw") * F.col("pw")).alias("n"))

    width = max(int(cfg.dep_window_min), 1)
    cols = ["dep_min", "duration_min", "rating"]
    f = _compressed(focal.where(F.col("dep_min").isNotNull()), cols, "f_").withColumn(
        "tb", F.explode(F.array(*[F.floor(F.col("f_dep_min") / width) + d for d in (-1, 0, 1)])))
    p = _compressed(comps.where(F.col("dep_min").isNotNull()), cols, "p_").withColumn(
        "tb", F.floor(F.col("p_dep_min") / width))
    j = _block_join(f, p, F.col("f.tb") == F.col("p.tb"))
    w = F.col("f_w") * F.col("p_w")
    t_ok = F.abs(F.col("f_dep_min") - F.col("p_dep_min")) <= F.lit(int(cfg.dep_window_min))
    d_ok = t_ok & (F.abs(F.col("f_duration_min") - F.col("p_duration_min")) <= F.lit(float(cfg.duration_tolerance_min)))
    r_ok = d_ok & (F.abs(F.col("f_rating") - F.col("p_rating")) <= F.lit(float(rating_window)))
    bands = j.agg(
        F.sum(F.when(t_ok, w).otherwise(0)).alias("time"),
        F.sum(F.when(d_ok, w).otherwise(0)).alias("duration"),
        F.sum(F.when(r_ok, w).otherwise(0)).alias("rating"),
    )
    row = tier1.crossJoin(bands)
    stages = [("tier1", "n"), ("time", "time"), ("duration", "duration"), ("rating", "rating")]
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"),
                 F.coalesce(F.col(c), F.lit(0)).cast("long").alias("pairs"))
        for i, (name, c) in enumerate(stages, start=1)
    ])).alias("s")).select(F.col("s.step").cast("int").alias("step"), "s.stage", "s.pairs")


DELTAS = [("dep_delta", "dep_min"), ("duration_delta", "duration_min"), ("rating_delta", "rating")]


def tier1_delta_histogram(normalized: DataFrame, cfg: MatchConfig) -> DataFrame:
    """(delta, value, weight): how many tier-1 pairs have each absolute difference.

    Per delta, each side is compressed to (block, value, count) over non-NULL values and the
    block-wise join of those gives weighted differences, which are then summed per value.
    """
    focal, comps = funnel_sides(normalized, cfg)
    parts = []
    for name, col in DELTAS:
        f = focal.where(F.col(col).isNotNull()).groupBy(*BLOCK, col).agg(F.count(F.lit(1)).alias("fw"))
        p = comps.where(F.col(col).isNotNull()).groupBy(*BLOCK, col).agg(F.count(F.lit(1)).alias("pw"))
        j = _block_join(f, p).select(
            F.lit(name).alias("delta"),
            F.abs(F.col(f"f.{col}").cast("double") - F.col(f"p.{col}").cast("double")).alias("value"),
            (F.col("fw") * F.col("pw")).alias("weight"),
        )
        parts.append(j)
    hist = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return hist.groupBy("delta", "value").agg(F.sum("weight").alias("weight"))


def delta_distribution(normalized: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max of each delta.

    Exact interpolated percentiles come from Spark's percentile aggregate with the pair count as
    frequency. The variance is a second pass around the mean for numerical stability.
    """
    hist = tier1_delta_histogram(normalized, cfg)
    first = hist.groupBy("delta").agg(
        F.sum("weight").alias("n"),
        F.try_divide(F.sum(F.col("value") * F.col("weight")), F.sum("weight").cast("double")).alias("mean"),
        F.min("value").alias("min"),
        F.percentile(F.col("value"), [0.25, 0.5, 0.75], F.col("weight")).alias("pct"),
        F.max("value").alias("max"),
    )
    second = hist.join(first.select("delta", F.col("mean").alias("_m")), "delta").groupBy("delta").agg(
        F.sum(F.col("weight") * (F.col("value") - F.col("_m")) * (F.col("value") - F.col("_m"))).alias("ss"))
    names = first.sparkSession.createDataFrame([(n,) for n, _ in DELTAS], "delta string")
    out = names.join(first, "delta", "left").join(second, "delta", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "delta", n.alias("n"), F.col("mean").cast("double"),
        F.when(n >= 2, F.sqrt(F.col("ss") / (n - 1).cast("double"))).alias("stddev"),
        F.col("min").cast("double"),
        F.col("pct")[0].alias("p25"), F.col("pct")[1].alias("p50"), F.col("pct")[2].alias("p75"),
        F.col("max").cast("double"),
    )


def time_format_profile(normalized: DataFrame, focal: str) -> DataFrame:
    """How departure times are written per side, and how many of each form the parsers read."""
    t = F.col("departure_time")
    form = (
        F.when(t.isNull(), F.lit("null"))
        .when(t.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.lit("hh:mm:ss"))
        .when(t.rlike(r"^[0-9]{2}:[0-9]{2}$"), F.lit("hh:mm"))
        .when(t.rlike(r"^[0-9]:[0-9]{2}$"), F.lit("h:mm"))
        .when(t.rlike(r"^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})? (?i)(am|pm)$"), F.lit("am_pm"))
        .otherwise(F.lit("other"))
    )
    return _sided(normalized, focal).groupBy("side", form.alias("form")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("dep_min").isNotNull()).cast("long").alias("parsed"),
        F.count_if(C.departure_minutes("departure_time", strict=True).isNotNull()).cast("long").alias("parsed_strict"),
    )
