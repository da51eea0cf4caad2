"""The partner feed: all-text lines parsed into typed listing rows, with a quarantine.

Redelivered lines share their ``line_id`` and content, so each line id yields at most one row.
A line whose route or departure date does not parse is rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.functions import columns as C
from fareband.sources.schema import NUMERIC_COLUMNS

FEED_COLUMNS = [
    "line_id", "feed_file", "operator", "route_number", "departure_date", "departure_time",
    "srp_rank_text", "is_ac", "is_seater", "is_sleeper", "bus_type", "price", "rating", "reviews",
    "duration_min", "available_seats", "total_seats", "extracted_at",
]

TEXT_COLUMNS = ["operator", "departure_time", "srp_rank_text", "is_ac", "is_seater", "is_sleeper", "bus_type"]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Type every feed line (copies included) and mark why it would be rejected."""
    route = C.route_from_text("route_number")
    date = C.date_from_text("departure_date")
    reason = (
        F.when(F.col("route_number").isNull(), F.lit("route_missing"))
        .when(route.isNull(), F.lit("route_unparsed"))
        .when(F.col("departure_date").isNull(), F.lit("date_missing"))
        .when(date.isNull(), F.lit("date_unparsed"))
    )
    return feed.select(
        "line_id", "feed_file", *TEXT_COLUMNS,
        route.alias("route_number"), date.alias("departure_date"),
        *[C.feed_number(c).alias(c) for c in NUMERIC_COLUMNS],
        C.utc_timestamp_from_text("extracted_at").alias("extracted_at"),
        reason.alias("reject_reason"),
    )


def one_per_line(df: DataFrame) -> DataFrame:
    """One row per line id; copies are identical, so any one of them will do."""
    return df.dropDuplicates(["line_id"])


def listing_feed_ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantined lines with line_id, feed_file and reason)."""
    parsed = one_per_line(parse_feed(feed))
    accepted = parsed.where(F.col("reject_reason").isNull()).select(*FEED_COLUMNS)
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select(
        "line_id", "feed_file", F.col("reject_reason").alias("reason"))
    return accepted, rejected


def departure_date_parse_profile(feed: DataFrame) -> DataFrame:
    """Each distinct departure-date text of the feed, its parsed date, display date and line count."""
    g = feed.groupBy("departure_date").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    parsed = C.date_from_text("departure_date")
    return g.select("departure_date", parsed.alias("parsed"), C.display_date(parsed).alias("display_date"), "lines")


def key_type_profile(feed: DataFrame, focal: str) -> DataFrame:
    """For route and date per side: lines, present values and values that convert to the key type."""
    sided = feed.withColumn("side", C.side("operator", focal))
    g = sided.groupBy("side").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("route_number").alias("route_present"),
        F.count(C.route_from_text("route_number")).alias("route_ok"),
        F.count("departure_date").alias("date_present"),
        F.count(C.date_from_text("departure_date")).alias("date_ok"),
    )
    return g.select("side", F.explode(F.array(
        F.struct(F.lit("route_number").alias("column_name"), F.lit("long").alias("target_type"),
                 F.col("lines").cast("long").alias("lines"), F.col("route_present").cast("long").alias("present"),
                 F.col("route_ok").cast("long").alias("convertible")),
        F.struct(F.lit("departure_date").alias("column_name"), F.lit("date").alias("target_type"),
                 F.col("lines").cast("long").alias("lines"), F.col("date_present").cast("long").alias("present"),
                 F.col("date_ok").cast("long").alias("convertible")),
    )).alias("s")).select("side", "s.*")


def feed_file_audit(feed: DataFrame) -> DataFrame:
    """Per delivered file: lines, distinct and repeated line ids, accepted and rejected lines."""
    parsed = parse_feed(feed)
    repeats = feed.groupBy("line_id").agg(F.count(F.lit(1)).alias("_seen"))
    per_line = parsed.groupBy("feed_file", "line_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max(F.col("reject_reason").isNull().cast("int")).alias("_ok"),
        F.min("extracted_at").alias("_first"), F.max("extracted_at").alias("_last"),
    ).join(repeats, "line_id", "left")
    return per_line.groupBy("feed_file").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("distinct_lines"),
        F.count_if(F.col("_seen") > 1).cast("long").alias("repeated_lines"),
        F.count_if(F.col("_ok") == 1).cast("long").alias("accepted"),
        F.count_if(F.col("_ok") == 0).cast("long").alias("rejected"),
        F.min("_first").alias("first_extracted"), F.max("_last").alias("last_extracted"),
    )


UNIFIED_COLUMNS = [
    "row_id", "source", "operator", "route_number", "departure_date", "departure_time",
    "srp_rank_text", "is_ac", "is_seater", "is_sleeper", "bus_type", "price", "rating", "reviews",
    "duration_min", "available_seats", "total_seats", "extracted_at", "ingested_at",
]


def unified_listings(raw: DataFrame, accepted_feed: DataFrame) -> DataFrame:
    """Scraped listings and accepted feed lines in one typed table, marked by source."""
    scrape = raw.withColumns({"row_id": F.col("source_row_id"), "source": F.lit("scrape")})
    feed = accepted_feed.withColumns({
        "row_id": F.col("line_id"), "source": F.lit("feed"),
        "ingested_at": F.lit(None).cast("timestamp"),
    })
    return scrape.select(*UNIFIED_COLUMNS).unionByName(feed.select(*UNIFIED_COLUMNS))


def feed_as_listings(accepted_feed: DataFrame) -> DataFrame:
    """Accepted feed rows in the raw listing shape, the line id standing in for the row id."""
    return accepted_feed.select(
        F.col("line_id").alias("source_row_id"), "operator", "route_number", "departure_date",
        "departure_time", "srp_rank_text", "is_ac", "is_seater", "is_sleeper", "bus_type",
        *NUMERIC_COLUMNS, "extracted_at", F.lit(None).cast("timestamp").alias("ingested_at"),
    )


def source_price_gap(raw: DataFrame, accepted_feed: DataFrame) -> DataFrame:
    """Departure listings carried by both sources: each source's latest price and their gap.

    The departure key is (operator, route, date, raw departure time), compared exactly with NULLs
    equal. Each side keeps its most recently extracted snapshot (ties to the larger row id); the
    gap is feed minus scrape, and its percentage is over the scraped price (NULL when that is 0).
    A large gap points at a stale scrape or a partner price that was never published.
    """
    key = ["operator", "route_number", "departure_date", "departure_time"]

    def latest(df: DataFrame, id_col: str, prefix: str) -> DataFrame:
        price = F.when(~F.isnan("price"), F.col("price"))
        return df.groupBy(*key).agg(
            F.count(F.lit(1)).cast("long").alias(f"{prefix}_snapshots"),
            F.max_by(price, F.struct("extracted_at", id_col)).alias(f"{prefix}_price"),
            F.max("extracted_at").alias(f"{prefix}_extracted_at"),
        )

    s = latest(raw, "source_row_id", "scrape").alias("s")
    f = latest(accepted_feed, "line_id", "feed").alias("f")
    cond = None
    for k in key:
        c = F.col(f"s.{k}").eqNullSafe(F.col(f"f.{k}"))
        cond = c if cond is None else cond & c
    gap = F.col("feed_price") - F.col("scrape_price")
    return s.join(f, cond, "inner").select(
        *[F.col(f"s.{k}").alias(k) for k in key], "scrape_snapshots", "feed_snapshots",
        "scrape_price", "feed_price", gap.alias("price_gap"),
        F.when(F.col("scrape_price") != 0, gap / F.col("scrape_price") * F.lit(100.0)).alias("price_gap_pct"),
        "scrape_extracted_at", "feed_extracted_at",
    )
