"""Exact interpolated percentiles per group, without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory, so a
group that holds a large share of the rows (one segment, one busy operator, one arrival day)
becomes a single huge task. This operator gives the same values in three distributed passes:

1. a mergeable quantile sketch per group finds two values that bracket each target rank
   (its memory is fixed by the accuracy, not by the group size);
2. one pass over (group, value, count) counts the rows below the lower bracket and keeps only the
   values between the brackets, a small band of about ``8 / accuracy`` of the group;
3. a running count over that band picks the two order statistics around each target position and
   interpolates them exactly as Spark's ``percentile`` does.

The brackets are checked against the exact counts; a group where they miss (only possible for
tiny groups) falls back to all of its values, which are then few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def _with_group(left: DataFrame, right: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """Inner join on the group keys (NULLs equal) and ``extra`` columns; keeps one copy of each key.

    With no keys the right side is one row per percentage, so the join stays bounded.
    """
    r = right.select(*[F.col(k).alias(f"_g_{k}") for k in [*keys, *extra]],
                     *[c for c in right.columns if c not in (*keys, *extra)])
    cond = F.lit(True)
    for k in [*keys, *extra]:
        cond = cond & left[k].eqNullSafe(r[f"_g_{k}"])
    return left.join(r, cond, "inner").drop(*[f"_g_{k}" for k in [*keys, *extra]])


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      percentages: dict[str, float], accuracy: int = ACCURACY) -> DataFrame:
    """One row per group with a non-NULL value: ``group_cols`` plus one column per percentage.

    ``percentages`` maps output column names to fractions in [0, 1]. NULL values are skipped and
    NULL group keys form their own groups. The result equals ``percentile(value, p)`` per group.
    """
    names = list(percentages)
    rows = df.where(F.col(value_col).isNotNull()).select(
        *group_cols, F.col(value_col).cast("double").alias("_v"))
    counted = rows.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))

    margin = 3.0 / accuracy
    probes = []
    for name in names:
        q = percentages[name]
        probes += [max(0.0, q - margin), min(1.0, q + margin)]
    sketch = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", probes, accuracy).alias("_probe"),
    )
    targets = sketch.select(*group_cols, "_n", F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("qi"),
            ((F.col("_n") - 1).cast("double") * F.lit(float(percentages[name]))).alias("pos"),
            F.col("_probe")[2 * i].alias("lo"),
            F.col("_probe")[2 * i + 1].alias("hi"),
        )
        for i, name in enumerate(names)
    ])).alias("t")).select(*group_cols, "t.qi", "t.pos", "t.lo", "t.hi").withColumns({
        # 1-based ranks of the two order statistics around the interpolation position.
        "r_lo": F.floor("pos") + 1,
        "r_hi": F.ceil("pos") + 1,
    })

    # Exact counts below the lower bracket and up to the upper one; a miss widens to all values.
    check = _with_group(counted, targets, group_cols).groupBy(*group_cols, "qi").agg(
        F.sum(F.when(F.col("_v") < F.col("lo"), F.col("_c")).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("_v") <= F.col("hi"), F.col("_c")).otherwise(0)).alias("upto"),
    )
    bounds = _with_group(targets, check, group_cols, ["qi"])
    ok = (F.col("below") < F.col("r_lo")) & (F.col("upto") >= F.col("r_hi"))
    bounds = bounds.select(
        *group_cols, "qi", "pos", "r_lo", "r_hi",
        F.when(ok, F.col("lo")).alias("lo"), F.when(ok, F.col("hi")).alias("hi"),
        F.when(ok, F.col("below")).otherwise(F.lit(0)).alias("below"),
    )

    band = _with_group(counted, bounds, group_cols).where(
        (F.col("lo").isNull() | (F.col("_v") >= F.col("lo")))
        & (F.col("hi").isNull() | (F.col("_v") <= F.col("hi")))
    )
    w = Window.partitionBy(*group_cols, "qi").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = band.withColumn("cum", F.col("below") + F.sum("_c").over(w))
    picked = ranked.groupBy(*group_cols, "qi").agg(
        F.min(F.when(F.col("cum") >= F.col("r_lo"), F.col("_v"))).alias("v_lo"),
        F.min(F.when(F.col("cum") >= F.col("r_hi"), F.col("_v"))).alias("v_hi"),
        F.first("pos").alias("pos"),
    )
    lower, higher = F.floor("pos"), F.ceil("pos")
    value = F.when((lower == higher) | (F.col("v_lo") == F.col("v_hi")), F.col("v_lo")).otherwise(
        (higher - F.col("pos")) * F.col("v_lo") + (F.col("pos") - lower) * F.col("v_hi"))
    per_q = picked.select(*group_cols, "qi", value.alias("value"))
    return per_q.groupBy(*group_cols).agg(*[
        F.max(F.when(F.col("qi") == i, F.col("value"))).alias(name) for i, name in enumerate(names)
    ])
