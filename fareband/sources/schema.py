"""Declared schemas of the input tables and of the stored stage outputs.

Inputs are read with these schemas, so a type never changes silently downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One scraped snapshot of one departure's search-result listing.
LISTINGS = struct(
    ("source_row_id", L),
    ("operator", S),
    ("route_number", L),
    ("departure_date", DATE),
    ("departure_time", S),
    ("srp_rank_text", S),
    ("is_ac", S),
    ("is_seater", S),
    ("is_sleeper", S),
    ("bus_type", S),
    ("price", D),
    ("rating", D),
    ("reviews", D),
    ("duration_min", D),
    ("available_seats", D),
    ("total_seats", D),
    ("extracted_at", TS),
    ("ingested_at", TS),
)

# Titles of the listing export and the columns they become.
LISTING_TITLES = {
    "Operator": "operator",
    "Route Number": "route_number",
    "Departure Date": "departure_date",
    "Departure Time": "departure_time",
    "SRP Rank": "srp_rank_text",
    "Is AC": "is_ac",
    "Is Seater": "is_seater",
    "Is Sleeper": "is_sleeper",
    "Bus Type": "bus_type",
    "Weighted Average Price": "price",
    "Total Ratings": "rating",
    "Number of Reviews": "reviews",
    "Journey Duration (Min)": "duration_min",
    "Available Seats": "available_seats",
    "Total Seats": "total_seats",
}

FEED_TEXT_COLUMNS = [
    "operator", "route_number", "departure_date", "departure_time", "srp_rank_text",
    "is_ac", "is_seater", "is_sleeper", "bus_type", "price", "rating", "reviews",
    "duration_min", "available_seats", "total_seats", "extracted_at",
]

# The partner's hourly delivery: every value is text as read.
LISTING_FEED = struct(("line_id", L), ("feed_file", S), *[(c, S) for c in FEED_TEXT_COLUMNS])

OPERATORS = struct(
    ("operator_id", L),
    ("operator", S),
    ("segment", S),
    ("home_region", S),
    ("fleet_size", I),
    ("listed_since", DATE),
)

NUMERIC_COLUMNS = ["price", "rating", "reviews", "duration_min", "available_seats", "total_seats"]

# Stored outputs of the stages, checked when a later stage reads them back.
COMPARABLES = struct(
    ("source_row_id", L), ("peer_source_row_id", L), ("route_number", L), ("departure_date", DATE),
    ("srp_rank", I), ("departure_time", S), ("product_key", S), ("bus_type", S), ("price", D),
    ("rating", D), ("reviews", D), ("peer_operator", S), ("peer_bus_type", S), ("peer_srp_rank", I),
    ("peer_departure_time", S), ("peer_duration_min", D), ("peer_rating", D), ("peer_reviews", D),
    ("peer_price", D), ("dep_delta", I), ("duration_delta", D), ("rating_delta", D),
)

SUMMARY = struct(
    ("source_row_id", L), ("route_number", L), ("departure_date", DATE), ("srp_rank", I),
    ("departure_time", S), ("product_key", S), ("bus_type", S), ("price", D), ("rating", D),
    ("reviews", D), ("pool_size", L), ("peer_median", D), ("peer_mean", D), ("peer_min", D),
    ("peer_max", D), ("price_diff", D), ("price_diff_pct", D),
)

FLAGS = struct(
    ("source_row_id", L), ("ctx_source_row_id", L), ("route_number", L), ("departure_date", DATE),
    ("srp_rank", I), ("departure_time", S), ("product_key", S), ("bus_type", S), ("price", D),
    ("rating", D), ("reviews", D), ("pool_size", L), ("peer_median", D), ("peer_mean", D),
    ("peer_min", D), ("peer_max", D), ("price_diff", D), ("price_diff_pct", D), ("flag", S),
    ("direction", S), ("severity", S), ("confidence", S), ("upper_threshold", D),
    ("lower_threshold", D), ("load_factor", D), ("load_factor_rounded", D), ("is_top_rank", B),
)

STATS = struct(("metric", S), ("value", D))
BREAKDOWN = struct(("direction", S), ("severity", S), ("count", L))
BRIEF = struct(("as_of", DATE), ("text", S))


def field_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
