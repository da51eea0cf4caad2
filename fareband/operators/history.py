"""Snapshot history of departures: current state, price and rank movement, and late arrivals.

A *departure listing* is (operator, route, date, raw departure time), NULLs forming their own
groups. Its snapshots are ordered by extraction time, then row id, so a late-arriving snapshot
takes its place in event order, not arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.functions import columns as C
from fareband.operators.quantiles import exact_percentiles
from fareband.operators.ranking import with_key_sequence

DEPARTURE_KEY = ["operator", "route_number", "departure_date", "departure_time"]

STATE_COLUMNS = [
    "operator", "route_number", "departure_date", "departure_time", "source_row_id",
    "extracted_at", "ingested_at", "price", "available_seats", "total_seats", "srp_rank_text",
    "snapshots",
]


def latest_listing_state(raw: DataFrame) -> DataFrame:
    """Per departure listing, its most recently extracted snapshot and the snapshot count.

    ``max_by`` on (extracted_at, row id) is an ordinary aggregate: it is partially computed before
    the shuffle and gives the same table in whatever order or batches the rows arrive.
    """
    cols = [c for c in STATE_COLUMNS if c not in DEPARTURE_KEY and c != "snapshots"]
    latest = raw.groupBy(*DEPARTURE_KEY).agg(
        F.max_by(F.struct(*cols), F.struct("extracted_at", "source_row_id")).alias("s"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return latest.select(*DEPARTURE_KEY, *[F.col(f"s.{c}").alias(c) for c in cols],
                         F.col("snapshots").cast("long"))


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of raw snapshots into a state table of the same shape.

    The newer (extracted_at, row id) wins, so a late row never overwrites a newer one; counts add.
    """
    cols = [c for c in STATE_COLUMNS if c not in DEPARTURE_KEY and c != "snapshots"]
    incoming = latest_listing_state(batch)
    both = state.select(*STATE_COLUMNS).unionByName(incoming.select(*STATE_COLUMNS))
    merged = both.groupBy(*DEPARTURE_KEY).agg(
        F.max_by(F.struct(*cols), F.struct("extracted_at", "source_row_id")).alias("s"),
        F.sum("snapshots").alias("snapshots"),
    )
    return merged.select(*DEPARTURE_KEY, *[F.col(f"s.{c}").alias(c) for c in cols],
                         F.col("snapshots").cast("long"))


EVENT_ORDER = ["extracted_at", "source_row_id"]


def _sequenced(df: DataFrame, lag_cols: list[str]) -> DataFrame:
    """Snapshots numbered in event order per departure listing, with the previous values.

    Each key is numbered hour by hour, so a departure key holding a large share of the rows is still
    spread over many tasks.
    """
    return with_key_sequence(df, DEPARTURE_KEY, EVENT_ORDER, lag_cols, F.date_trunc("hour", F.col("extracted_at")))


def departure_price_history(normalized: DataFrame) -> DataFrame:
    """Each snapshot's place in its departure's sequence and its price change since the previous one."""
    h = _sequenced(normalized.select(*DEPARTURE_KEY, *EVENT_ORDER, "price"), ["price"])
    return h.select(
        "source_row_id", F.col("seq_no").alias("snapshot_no"),
        F.date_diff(F.col("departure_date"), C.utc_date("extracted_at")).cast("int").alias("days_before"),
        "price", "prev_price",
        (F.col("price") - F.col("prev_price")).alias("price_change"),
        F.when(F.col("prev_price") != 0,
               (F.col("price") - F.col("prev_price")) / F.col("prev_price") * F.lit(100.0)).alias("price_change_pct"),
        "is_last",
    )


def snapshot_rank_movement(normalized: DataFrame, focal: str) -> DataFrame:
    """How a focal departure's search rank moves between consecutive snapshots."""
    f = normalized.where(F.col("operator") == F.lit(focal)).select(
        *DEPARTURE_KEY, *EVENT_ORDER, "srp_rank", "total_listings", "price")
    moved = _sequenced(f, ["srp_rank", "total_listings", "price"]).where(F.col("seq_no") > 1)
    return moved.select(
        "source_row_id", F.col("prev_srp_rank").cast("int").alias("prev_rank"), F.col("srp_rank").cast("int"),
        (F.col("srp_rank") - F.col("prev_srp_rank")).cast("int").alias("rank_change"),
        (F.col("price") - F.col("prev_price")).alias("price_change"),
        (F.col("total_listings") == F.col("prev_total_listings")).alias("same_total"),
    )


def price_change_alerts(normalized: DataFrame, focal: str, threshold_pct: float = 20.0) -> DataFrame:
    """Focal snapshots whose price moved more than ``threshold_pct`` since the previous snapshot."""
    f = normalized.where(F.col("operator") == F.lit(focal)).select(*DEPARTURE_KEY, *EVENT_ORDER, "price")
    seq = _sequenced(f, ["price"])
    pct = F.when(F.col("prev_price") != 0,
                 (F.col("price") - F.col("prev_price")) / F.col("prev_price") * F.lit(100.0))
    return seq.withColumn("price_change_pct", pct).where(
        F.abs(F.col("price_change_pct")) > F.lit(threshold_pct)).select(
        "source_row_id", "route_number", "departure_date", "departure_time", "extracted_at",
        "prev_price", "price", "price_change_pct")


def lateness_seconds() -> F.Column:
    return (F.unix_micros("ingested_at") - F.unix_micros("extracted_at")) / F.lit(1_000_000.0)


def late_snapshot_report(raw: DataFrame, late_after_hours: float = 6.0) -> DataFrame:
    """Per UTC day of arrival: rows, late rows (lateness above the bound) and lateness figures."""
    rows = raw.select(C.utc_date("ingested_at").alias("ingest_date"), lateness_seconds().alias("lat"))
    late = F.col("lat") > F.lit(late_after_hours * 3600.0)
    g = rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max("lat").alias("max_lateness_s"),
    ).join(exact_percentiles(rows, ["ingest_date"], "lat", {"p99_lateness_s": 0.99}), "ingest_date", "left")
    return g.select(
        "ingest_date", F.col("rows").cast("long"), F.col("late_rows").cast("long"),
        (F.col("late_rows") / F.col("rows") * F.lit(100.0)).alias("late_pct"),
        F.col("max_lateness_s").cast("double"), F.col("p99_lateness_s").cast("double"),
    )


def load_by_lead_time(normalized: DataFrame, focal: str) -> DataFrame:
    """Average and median load factor by days before departure, focal against competitors."""
    days = F.date_diff(F.col("departure_date"), C.utc_date("extracted_at")).cast("int")
    finite = F.when(C.is_finite("load_factor"), F.col("load_factor"))
    rows = normalized.select(C.side("operator", focal).alias("side"), days.alias("days_before"),
                             finite.alias("lf")).where(F.col("days_before").isNotNull())
    keys = ["side", "days_before"]
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count("lf").cast("long").alias("with_load"),
        F.avg("lf").alias("mean_load"),
    )
    med = exact_percentiles(rows, keys, "lf", {"median_load": 0.5})
    return g.join(med, keys, "left").select(*keys, "rows", "with_load", "mean_load",
                                            F.col("median_load").cast("double"))
