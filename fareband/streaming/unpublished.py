"""Partner prices that the site didn't show in time, found while both sources stream in.

A join of two streams with watermarks would drop what arrives later than the watermark allows. Here prices of both
sources are stored as they come, and each micro-batch compares anew only the route-days it touched, so a snapshot that
arrives late, however late, takes back a price that was reported as unpublished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.operators import feed as feed_ops
from fareband.session import compiled_parsing
from fareband.sources import schema as S
from fareband.streaming import listings as ls
from fareband.streaming.feed import feed_stream

DEPARTURE = ["operator", "route_number", "departure_date", "departure_time"]
#: A price that either source gave for a departure; ``row_id`` is the feed's line id or the listing's row id.
PRICES = S.struct(("from_partner", S.B), ("row_id", S.L), ("operator", S.S), ("route_number", S.L), ("departure_date", S.DATE),
                  ("departure_time", S.S), ("extracted_at", S.TS), ("price", S.D))


def prices_of_both(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Positive prices of fully named departures from raw listings and raw feed lines, as ``PRICES``."""
    def prices(rows: DataFrame, row_id: str, from_partner: bool) -> DataFrame:
        return rows.dropna(subset=DEPARTURE).where((F.col("price") > 0) & ~F.isnan("price")).select(
            F.lit(from_partner).alias("from_partner"), F.col(row_id).alias("row_id"), *DEPARTURE, "extracted_at", "price")

    accepted = feed_ops.parse_feed(feed).where(F.col("reject_reason").isNull())
    return prices(listings, "source_row_id", False).unionByName(prices(accepted, "line_id", True))


def unpublished_prices(prices: DataFrame, within: str = "6 hours") -> DataFrame:
    """Partner prices that no site snapshot of the departure shows from their extraction until ``within`` later.

    ``site_price`` is the first price that the site showed instead, NULL without any. Redelivered lines count once.
    """
    partner = prices.where("from_partner").drop("from_partner").dropDuplicates(["row_id"])
    site = prices.where("not from_partner").select(
        *DEPARTURE, F.struct("extracted_at", "row_id").alias("seen"), F.col("price").alias("shown"))
    p, s = partner.alias("p"), site.alias("s")
    same = [F.col(f"p.{c}") == F.col(f"s.{c}") for c in DEPARTURE]
    in_time = F.col("s.seen.extracted_at").between(F.col("p.extracted_at"), F.col("p.extracted_at") + F.expr(f"INTERVAL {within}"))
    compared = p.join(s, [*same, in_time], "left").groupBy(*[F.col(f"p.{c}") for c in partner.columns]).agg(
        F.count_if(F.col("shown") == F.col("p.price")).alias("published"), F.min_by("shown", "seen").alias("site_price"))
    return compared.where("published = 0").select(F.col("row_id").alias("line_id"), *DEPARTURE, "extracted_at", "price", "site_price")


def start_unpublished_prices(spark: SparkSession, listings_dir: str, feed_dir: str, root: str,
                             files_per_batch: int = 1, available_now: bool = True):
    """Keep the unpublished prices under ``root`` current; a restarted query goes on after its last whole batch."""
    root = root.rstrip("/")
    both = prices_of_both(ls.listing_stream(spark, listings_dir, files_per_batch), feed_stream(spark, feed_dir, files_per_batch))
    writer = both.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(
        ls.refresh_groups(spark, root, unpublished_prices, PRICES))
    with compiled_parsing(spark):
        return ls._trigger(writer, available_now).start()


def read_unpublished_prices(spark: SparkSession, root: str) -> DataFrame:
    """The current result. Prices younger than six hours are in it until the site shows them."""
    return ls.read_refreshed(spark, root, unpublished_prices, PRICES)
