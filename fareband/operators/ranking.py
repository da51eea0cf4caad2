"""Positions in a global order without moving all rows to one task.

Rows are numbered in *pieces*: runs of the order that are told apart by the rows' own values, such as
equal prices or the same hour. A small table with one row per piece then supplies what comes before
each piece. A row's piece never depends on where Spark happens to process it, so both parts agree
however their partitions are cut, merged or computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(left: DataFrame, right: DataFrame, names: dict[str, str]) -> Column:
    cond = F.lit(True)
    for a, b in names.items():
        cond = cond & left[a].eqNullSafe(right[b])
    return cond


def with_global_position(df: DataFrame, order: list[Column], pieces: list[tuple[Column, bool]],
                         name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` (which must be a total order), as a distributed job.

    ``pieces`` holds (value, descending) pairs whose order never contradicts ``order``: rows with equal
    values form a piece that one task sorts. There should be far fewer pieces than rows.
    """
    keys = [f"_piece{i}" for i in range(len(pieces))]
    local = df.withColumns({k: value for k, (value, _) in zip(keys, pieces)})
    local = local.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    in_order = [F.col(k).desc_nulls_last() if down else F.col(k).asc_nulls_last() for k, (_, down) in zip(keys, pieces)]
    before = Window.orderBy(*in_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.select(*[value.alias(k) for k, (value, _) in zip(keys, pieces)]).groupBy(*keys).count()
               .select(*[F.col(k).alias(f"_of{k}") for k in keys], F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    joined = local.join(offsets, _same(local, offsets, {k: f"_of{k}" for k in keys}))
    return (joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_local", "_offset", *keys, *[f"_of{k}" for k in keys]))


def with_key_sequence(df: DataFrame, keys: list[str], order: list[str], lag_cols: list[str], piece: Column) -> DataFrame:
    """Per key in ``order``: ``seq_no`` (1..), ``prev_<c>`` for each lag column, and ``is_last``.

    The same as ``row_number``, ``lag`` and a last-row test over a window partitioned by ``keys``,
    but a key that holds a large share of the rows is not sorted in one task: ``piece``, a value that
    rises with ``order`` (say, the hour of a timestamp), cuts it up. ``order`` must make rows of a key
    unique. NULL keys form their own groups.
    """
    cut = df.withColumn("_piece", piece)
    window = Window.partitionBy(*keys, "_piece").orderBy(*order)
    local = cut.withColumns({
        "_rn": F.row_number().over(window),
        **{f"_lag_{c}": F.lag(c).over(window) for c in lag_cols},
    })
    ends = cut.groupBy(*keys, "_piece").agg(
        F.count("*").alias("_n"), F.max_by(F.struct(*lag_cols), F.struct(*order)).alias("_last"))
    in_key = Window.partitionBy(*keys).orderBy("_piece")
    names = {k: f"_k{i}" for i, k in enumerate([*keys, "_piece"])}
    carried = ends.select(
        *[F.col(k).alias(v) for k, v in names.items()], "_n",
        F.coalesce(F.sum("_n").over(in_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(in_key).alias("_prev_last"),
        (F.row_number().over(in_key) == F.count("*").over(Window.partitionBy(*keys))).alias("_final_piece"),
    )
    out = local.join(carried, _same(local, carried, names)).withColumns({
        "seq_no": (F.col("_offset") + F.col("_rn")).cast("int"),
        **{f"prev_{c}": F.when(F.col("_rn") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")) for c in lag_cols},
        "is_last": F.col("_final_piece") & (F.col("_rn") == F.col("_n")),
    })
    return out.drop("_piece", "_rn", "_n", "_offset", "_prev_last", "_final_piece", *names.values(), *[f"_lag_{c}" for c in lag_cols])
