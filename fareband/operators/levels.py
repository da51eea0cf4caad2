"""Low, middle and high prices at every level of detail, from stored summaries that merge.

A *cell* summarises the prices of one route, product and departure date in a quantile sketch. Sketches of any set of
cells merge into one with the same error, so subtotals and ranges of dates need no listings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["route_number", "product_key", "departure_date"]
#: Size of a sketch. A value's rank is off by 0.3 % of the prices in one case of a hundred, by 1 % practically never;
#: groups of fewer prices than this are exact. A sketch takes at most some 30 KB.
SKETCH_SIZE = 1000
SHARES = {"low_price": 0.1, "median_price": 0.5, "high_price": 0.9}


def price_cells(normalized: DataFrame) -> DataFrame:
    """(route, product, date, prices, sketch): all positive prices, of every operator and snapshot."""
    return normalized.where(F.col("price") > 0).groupBy(*CELL).agg(
        F.count("*").alias("prices"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch"))


def price_level_cube(cells: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Price levels for every combination of route, product and date, and for every subtotal up to the grand total.

    ``all_routes``, ``all_products`` and ``all_dates`` mark columns that a row sums up. ``first`` and ``last`` limit
    the departure dates, both included; cells without a date then don't count.
    """
    if first is not None:
        cells = cells.where(F.col("departure_date") >= F.lit(first))
    if last is not None:
        cells = cells.where(F.col("departure_date") <= F.lit(last))
    merged = cells.cube(*CELL).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in zip(CELL, ("all_routes", "all_products", "all_dates"))],
        F.sum("prices").alias("prices"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.withColumns({name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for name, q in SHARES.items()}).drop("sketch")
