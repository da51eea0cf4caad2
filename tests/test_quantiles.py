"""Exact percentiles per group equal Spark's percentile, also for a group with a third of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareband.operators.quantiles import exact_percentiles

QS = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}


def test_matches_percentile_with_hot_group_ties_and_nulls(spark):
    base = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 500 == 1, F.lit(None))
        .otherwise((F.col("id") % 40).cast("string")).alias("g"),
        F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise(F.round(F.rand(7) * 300, 1)).alias("v"),
    )
    small = spark.createDataFrame(
        [("tiny", 5.0), ("tiny", 1.0), ("one", 3.0), ("same", 2.0), ("same", 2.0), ("empty", None)],
        "g string, v double")
    df = base.unionByName(small)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", QS).collect()}
    expected = df.groupBy("g").agg(*[F.percentile("v", q).alias(n) for n, q in QS.items()]).collect()
    assert "empty" not in got
    for e in expected:
        if e.g == "empty":
            continue
        for name in QS:
            a, b = getattr(got[e.g], name), getattr(e, name)
            assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (e.g, name, a, b)


def test_no_group_keys_gives_the_overall_percentile(spark):
    df = spark.range(0, 1001).select((F.col("id") * 37 % 1001).cast("double").alias("v"))
    row = exact_percentiles(df, [], "v", {"m": 0.5, "p": 0.9}).first()
    assert (row.m, row.p) == (500.0, 900.0)
