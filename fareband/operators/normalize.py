"""Typed, normalised listing rows: one pass of column derivations over the raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.functions import columns as C
from fareband.sources.schema import NUMERIC_COLUMNS

# Columns of the normalised listing table, in order.
NORMALIZED_COLUMNS = [
    "source_row_id", "operator", "route_number", "departure_date", "departure_time", "bus_type",
    "srp_rank", "total_listings", "ctx_rank", "dep_min", "is_ac", "is_seater", "is_sleeper",
    "type_category", "product_key", "time_key", "price", "rating", "reviews", "duration_min",
    "available_seats", "total_seats", "load_factor",
]


def coerce_numerics(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """NaN becomes NULL in every numeric column, so comparisons with it are never true."""
    return df.withColumns({c: C.nan_to_null(c) for c in columns if c in df.columns})


def normalize_listings(raw: DataFrame) -> DataFrame:
    """Add the parsed fields to raw listings; raw columns stay, numbers lose their NaNs.

    Adds srp_rank, total_listings, ctx_rank, dep_min, the three feature flags as booleans,
    type_category, product_key, time_key and load_factor. Derivations that build on others read
    the earlier columns by name, so each text field is parsed once per row.
    """
    df = coerce_numerics(raw)
    ctx_rank, total = C.rank_and_total("srp_rank_text")
    parsed = df.withColumns(
        {
            "srp_rank": C.srp_rank("srp_rank_text"),
            "total_listings": total,
            "ctx_rank": ctx_rank,
            "dep_min": C.departure_minutes("departure_time"),
            "is_ac": C.is_true("is_ac"),
            "is_seater": C.is_true("is_seater"),
            "is_sleeper": C.is_true("is_sleeper"),
            "time_key": C.time_key("departure_time"),
            "load_factor": C.load_factor("total_seats", "available_seats"),
        }
    )
    typed = parsed.withColumn("type_category", C.type_category(F.col("is_seater"), F.col("is_sleeper")))
    return typed.withColumn("product_key", C.product_key(F.col("is_ac"), F.col("type_category")))


def normalized_table(raw: DataFrame) -> DataFrame:
    """The stored normalised table: one row per snapshot in the published column order."""
    return normalize_listings(raw).select(*NORMALIZED_COLUMNS)
