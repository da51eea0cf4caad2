"""Data quality of the raw listings: validity checks, quarantine and exact duplicate snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.sources.schema import LISTINGS

# Validity checks in report order, each a condition that is true when the row fails.
def validity_checks() -> list[tuple[str, Column]]:
    dep = F.col("dep_min")
    return [
        ("operator_missing", F.col("operator").isNull() | (F.trim(F.col("operator")) == "")),
        ("route_missing", F.col("route_number").isNull()),
        ("date_missing", F.col("departure_date").isNull()),
        ("time_unparsed", dep.isNull()),
        ("time_out_of_range", F.coalesce(dep >= 1440, F.lit(False))),
        ("rank_unparsed", F.col("srp_rank").isNull()),
        ("rank_above_total", F.coalesce(F.col("ctx_rank") > F.col("total_listings"), F.lit(False))),
        ("price_missing", F.col("price").isNull()),
        ("price_not_positive", F.coalesce(F.col("price") <= 0, F.lit(False))),
        ("rating_out_of_range", F.coalesce((F.col("rating") < 1) | (F.col("rating") > 5), F.lit(False))),
        ("reviews_missing", F.col("reviews").isNull()),
        ("duration_missing", F.col("duration_min").isNull()),
        ("seats_zero", F.coalesce(F.col("total_seats") == 0, F.lit(False))),
        ("seats_over", F.coalesce(F.col("available_seats") > F.col("total_seats"), F.lit(False))),
    ]


# Failing any of these keeps a row out of matching.
QUARANTINE_CHECKS = ["route_missing", "date_missing", "time_unparsed", "time_out_of_range",
                     "price_missing", "price_not_positive"]


def listing_validation_report(normalized: DataFrame) -> DataFrame:
    """Rows failing each check, out of all rows; one aggregation pass for every check."""
    checks = validity_checks()
    agg = normalized.agg(F.count(F.lit(1)).alias("rows"),
                         *[F.count_if(cond).alias(name) for name, cond in checks])
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("failing"),
                 F.col("rows").cast("long").alias("rows"))
        for name, _ in checks
    ])).alias("s")).select("s.*")
    return rows.withColumn(
        "failing_pct", F.try_divide(F.col("failing").cast("double"), F.col("rows").cast("double")) * F.lit(100.0))


def with_reasons(normalized: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of every check the row fails, in report order."""
    checks = validity_checks()
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    quarantined = None
    for name, cond in checks:
        if name in QUARANTINE_CHECKS:
            quarantined = cond if quarantined is None else quarantined | cond
    return normalized.withColumns({"reasons": reasons, "quarantined": quarantined})


def split_quarantine(normalized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons)."""
    tagged = with_reasons(normalized)
    clean = tagged.where(~F.col("quarantined")).drop("reasons", "quarantined")
    bad = tagged.where(F.col("quarantined")).select("source_row_id", "reasons")
    return clean, bad


CONTENT_COLUMNS = [f.name for f in LISTINGS.fields if f.name != "source_row_id"]


def exact_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Groups of snapshots equal in every column but the row id; NULLs and NaNs equal.

    Grouping by the full content is a hash aggregation with map-side partial counts, so even a
    very large group of copies is reduced before the shuffle.
    """
    return raw.groupBy(*CONTENT_COLUMNS).agg(
        F.min("source_row_id").alias("kept_row_id"), F.count(F.lit(1)).alias("copies"))


def exact_duplicate_snapshots(raw: DataFrame) -> DataFrame:
    """One row per group of copies with more than one row."""
    return exact_duplicate_groups(raw).where(F.col("copies") > 1).select(
        "kept_row_id", F.col("copies").cast("long"), "extracted_at", "route_number", "operator")


def without_duplicate_copies(raw: DataFrame) -> DataFrame:
    """The listings keeping one row (the smallest id) of each group of copies."""
    return exact_duplicate_groups(raw).select(
        F.col("kept_row_id").alias("source_row_id"), *CONTENT_COLUMNS)
