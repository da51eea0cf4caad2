"""A market price for departures that have no comparable competitor listing.

Competitor prices are first condensed to cells of route, product and rating: the median of the logarithm and the
number of prices. The estimate then adds up effects, from the general to the particular: the whole market, the route,
the product, the rating and the product on its route. Each effect is the mean of what the ones before leave,
drawn towards zero where it rests on few prices. A value that no competitor has simply adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareband.functions import columns as C
from fareband.operators.matching import competitor_listings, focal_listings

CELL = ["route_number", "product_key", "stars"]
EFFECTS = [["route_number"], ["product_key"], ["stars"], ["route_number", "product_key"]]


def _with_stars(df: DataFrame) -> DataFrame:
    return df.withColumn("stars", F.round(F.col("rating") * 2).try_cast("int"))


def price_cells(normalized: DataFrame, focal: str) -> DataFrame:
    """(route, product, half stars, level, prices) over all competitor listings with a positive price."""
    priced = _with_stars(competitor_listings(normalized, focal)).where(C.is_finite("price") & (F.col("price") > 0))
    return priced.groupBy(*CELL).agg(F.percentile_approx(F.log("price"), 0.5, 1000).alias("level"), F.count("*").alias("prices"))


def uncovered_price_estimate(cells: DataFrame, summary: DataFrame, normalized: DataFrame, focal: str, weight: float = 5.0,
                             most: float = 1.0) -> DataFrame:
    """An expected price for every focal row without comparables, and its own price's gap to it.

    ``cells``: stored price cells. ``weight``: how many prices an effect is drawn to zero with. ``most``: the largest
    deviation of a cell, as a logarithm, that counts. Without any competitor price the estimate is 1.
    """
    market = cells.agg(F.coalesce(F.try_divide(F.sum(F.col("level") * F.col("prices")), F.sum("prices")), F.lit(0.0)).alias("market"))
    fitted = cells.crossJoin(F.broadcast(market)).withColumn("left", F.col("level") - F.col("market"))  # one row
    wanted = _with_stars(focal_listings(normalized, focal)).join(
        summary.where("pool_size = 0").select("source_row_id"), "source_row_id", "left_semi").select(
        "source_row_id", "route_number", "departure_date", "departure_time", "product_key", "stars", "price")
    found = wanted.crossJoin(F.broadcast(market)).withColumnRenamed("market", "log_price")
    for number, keys in enumerate(EFFECTS):
        w, rest = Window.partitionBy(*keys), F.greatest(F.lit(-most), F.least(F.lit(most), F.col("left")))
        fitted = fitted.withColumn("effect", F.sum(rest * F.col("prices")).over(w) / (F.sum("prices").over(w) + weight))
        effects = fitted.groupBy(*keys).agg(F.max("effect").alias("effect")).toDF(*[f"e{number}_{k}" for k in keys], f"e{number}")
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"e{number}_{k}"))
        found = found.join(effects, same, "left").withColumn("log_price", F.col("log_price") + F.coalesce(f"e{number}", F.lit(0.0)))
        fitted = fitted.withColumn("left", F.col("left") - F.col("effect"))
    expected = found.withColumn("expected_price", F.exp("log_price"))
    return expected.select("source_row_id", "route_number", "departure_date", "departure_time", "product_key", "price", "expected_price",
                           ((F.col("price") - F.col("expected_price")) / F.col("expected_price") * 100).alias("gap_pct"))
