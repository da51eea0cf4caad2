"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``listings.parquet``, ``listing_feed.parquet`` and ``operators.parquet``. Every
job returns a DataFrame; jobs that publish tables write them below the session's shared
checkpoint folder (see :func:`fareband.session.work_folder`) and return what they read back.
The focal operator and all bands take their defaults from :mod:`fareband.config`.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.config import BriefConfig, FlagConfig, MatchConfig
from fareband.operators import (
    approx, churn, diagnostics, estimate, feed as feed_ops, flagging, history, levels, market, matching, moves,
    normalize, quality, reporting, timelines,
)
from fareband.plans import stages
from fareband.session import work_folder
from fareband.sources import schema as S
from fareband.sources.tables import TableStore, load_feed, load_listings, load_operators

MATCH = MatchConfig()
FLAG = FlagConfig()
BRIEF = BriefConfig()


def _store(spark: SparkSession, job: str, data_dir: str) -> TableStore:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, work_folder(spark, f"{job}/{tag}"))


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_listings(load_listings(spark, data_dir))


def _peers(normalized: DataFrame) -> DataFrame:
    return matching.competitor_pool(normalized, MATCH)


def _pairs(normalized: DataFrame) -> DataFrame:
    focal = matching.focal_listings(normalized, MATCH.focal)
    return matching.comparable_pairs(focal, _peers(normalized), MATCH)


def _summary(normalized: DataFrame) -> DataFrame:
    return matching.match(normalized, MATCH)[1]


def _flags(normalized: DataFrame) -> DataFrame:
    return flagging.flag_prices(_summary(normalized), normalized, MATCH.focal, FLAG)


def _publish(spark: SparkSession, job: str, data_dir: str, tables: dict[str, DataFrame]) -> TableStore:
    store = _store(spark, job, data_dir)
    run_id = store.new_run_id()
    for name, df in tables.items():
        store.write(run_id, name, df)
    store.commit(run_id)
    return store


# Normalisation and matching


def listing_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, normalised listings, published partitioned by departure date; a rerun replaces them."""
    table = normalize.normalized_table(load_listings(spark, data_dir))
    store = _store(spark, "listing_normalize", data_dir)
    run_id = store.new_run_id()
    store.write(run_id, "listings_normalized", table, partition_by=["departure_date"])
    store.commit(run_id)
    return store.read_written("listings_normalized", table)


def competitor_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _peers(_normalized(spark, data_dir)).select(*matching.DEDUP_COLUMNS)


def comparable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _publish(spark, "comparable_pairs", data_dir, {"comparables": _pairs(_normalized(spark, data_dir))})
    return store.read("comparables", S.COMPARABLES)


def peer_pool_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.peer_pool_stats(_pairs(_normalized(spark, data_dir)))


def peer_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _publish(spark, "peer_price_summary", data_dir, {"summary": _summary(_normalized(spark, data_dir))})
    return store.read("summary", S.SUMMARY)


def departure_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagging.departure_context(_normalized(spark, data_dir), MATCH.focal)


def flag_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _publish(spark, "flag_prices", data_dir, {"flags": _flags(_normalized(spark, data_dir))})
    return store.read("flags", S.FLAGS)


def _stored_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_prices(spark, data_dir)


def flag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = _stored_flags(spark, data_dir)
    store = _publish(spark, "flag_stats", data_dir, {"stats": reporting.flag_stats(flags)})
    return store.read("stats", S.STATS)


def flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = _stored_flags(spark, data_dir)
    store = _publish(spark, "flag_breakdown", data_dir, {"breakdown": reporting.flag_breakdown(flags)})
    return store.read("breakdown", S.BREAKDOWN)


def top_rank_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (route, date): the first context total in row order and the top-fifth rank cutoff."""
    n = _normalized(spark, data_dir)
    joined = flagging.attach_context(_summary(n), flagging.departure_context(n, MATCH.focal))
    ranked = flagging.with_top_rank(joined, FLAG.top_rank_share)
    keyed = ranked.where(F.col("route_number").isNotNull() & F.col("departure_date").isNotNull())
    return keyed.groupBy("route_number", "departure_date").agg(
        F.first("cutoff_total", ignorenulls=True).cast("int").alias("total_listings"),
        F.first("rank_cutoff", ignorenulls=True).cast("double").alias("cutoff"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("is_top_rank")).cast("long").alias("top_rows"),
    )


# Reports and the brief


def top_critical_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.top_critical_flags(_stored_flags(spark, data_dir), BRIEF.top_k)


def flag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.flag_lines(reporting.top_critical_flags(_stored_flags(spark, data_dir), BRIEF.top_k))


def flag_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.flag_actions(_stored_flags(spark, data_dir), FLAG)


def brief_request(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_listings(spark, data_dir)
    return reporting.brief_request(_stored_flags(spark, data_dir), stages.as_of_from_listings(raw), BRIEF.top_k)


def pricing_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated brief; its text file is written only when a flag is critical."""
    raw = load_listings(spark, data_dir)
    store = _store(spark, "pricing_brief", data_dir)
    flags_run = store.new_run_id()
    store.write(flags_run, "flags", _flags(normalize.normalize_listings(raw)))
    store.commit(flags_run)
    return stages.brief_stage(spark, store, stages.as_of_from_listings(raw), BRIEF.top_k, FLAG)


def _stored_pairs_and_flags(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Comparables and flags from one run of the match."""
    store, raw = _store(spark, "pairs_and_flags", data_dir), load_listings(spark, data_dir)
    stages.match_stage(spark, raw, store, MATCH)
    stages.flag_stage(spark, raw, store, MATCH.focal, FLAG)
    return store.read("comparables", S.COMPARABLES), store.read("flags", S.FLAGS)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalized(spark, data_dir)
    pairs, flags = _stored_pairs_and_flags(spark, data_dir)
    return reporting.run_metrics(n, _peers(n), pairs, flags, MATCH.focal)


def thin_pool_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, flags = _stored_pairs_and_flags(spark, data_dir)
    return reporting.thin_pool_alerts(flags, pairs)


def route_flag_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.route_flag_hotspots(_stored_flags(spark, data_dir))


def departure_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.departure_flag_summary(_stored_flags(spark, data_dir))


# Stages


def match_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish comparables and summary together; return the stored summary."""
    store = _store(spark, "pipeline", data_dir)
    stages.match_stage(spark, load_listings(spark, data_dir), store, MATCH)
    return store.read("summary", S.SUMMARY).select(
        "source_row_id", "route_number", "departure_date", "departure_time", "product_key", "price",
        "pool_size", "peer_median", "price_diff", "price_diff_pct")


def flag_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag from the summary that :func:`match_stage` stored; an error if there is none."""
    store = _store(spark, "pipeline", data_dir)
    stages.flag_stage(spark, load_listings(spark, data_dir), store, MATCH.focal, FLAG)
    return store.read("flags", S.FLAGS).select(
        "source_row_id", "ctx_source_row_id", "pool_size", "price_diff_pct", "flag", "direction",
        "severity", "confidence", "load_factor_rounded", "is_top_rank")


def brief_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brief from the stored flags (earlier stages run first when nothing is stored)."""
    store = _store(spark, "pipeline", data_dir)
    raw = load_listings(spark, data_dir)
    if store.latest_path("flags") is None:
        if store.latest_path("summary") is None:
            stages.match_stage(spark, raw, store, MATCH)
        stages.flag_stage(spark, raw, store, MATCH.focal, FLAG)
    return stages.brief_stage(spark, store, stages.as_of_from_listings(raw), BRIEF.top_k, FLAG)


def daily_pricing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "daily_pricing_run", data_dir)
    raw = load_listings(spark, data_dir)
    stages.daily_pricing_run(spark, raw, load_feed(spark, data_dir), store,
                             stages.as_of_from_listings(raw), MATCH, FLAG, BRIEF.top_k)
    return store.read("flags", S.FLAGS).select(
        "source_row_id", "ctx_source_row_id", "route_number", "departure_date", "product_key",
        "price", "pool_size", "peer_median", "price_diff_pct", "flag", "direction", "severity",
        "confidence")


# Diagnostics


def side_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.side_counts(load_listings(spark, data_dir), MATCH.focal)


def key_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.key_samples(load_listings(spark, data_dir), MATCH.focal)


def key_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.key_type_profile(load_feed(spark, data_dir), MATCH.focal)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.product_mix(_normalized(spark, data_dir), MATCH.focal)


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.distinct_routes(load_listings(spark, data_dir), MATCH.focal)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.distinct_dates(load_listings(spark, data_dir), MATCH.focal)


def route_date_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.route_date_overlap(load_listings(spark, data_dir), MATCH.focal)


def product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.product_overlap(_normalized(spark, data_dir), MATCH.focal)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.null_profile(_normalized(spark, data_dir), MATCH.focal)


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.review_coverage(_normalized(spark, data_dir), MATCH.focal, MATCH.min_reviews)


def match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.match_funnel(_normalized(spark, data_dir), MATCH)


def strict_match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.match_funnel(_normalized(spark, data_dir), MATCH, strict_time=True)


def delta_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.delta_distribution(_normalized(spark, data_dir), MATCH)


def time_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.time_format_profile(_normalized(spark, data_dir), MATCH.focal)


# Market and pools


def competitor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalized(spark, data_dir)
    return market.competitor_price_index(n, _peers(n), MATCH.focal)


def operator_price_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _publish(spark, "operator_price_positioning", data_dir, {"ratios": market.price_ratios(_normalized(spark, data_dir))})
    return market.operator_price_positioning(store.read("ratios"), load_operators(spark, data_dir))


def segment_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.segment_price_summary(_normalized(spark, data_dir), load_operators(spark, data_dir))


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalized(spark, data_dir)
    return market.route_competition(n, _peers(n), MATCH.focal)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_outliers(_normalized(spark, data_dir))


def peer_operator_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.peer_operator_share(_pairs(_normalized(spark, data_dir)), load_operators(spark, data_dir))


def pool_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.pool_composition(_pairs(_normalized(spark, data_dir)))


def hot_route_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalized(spark, data_dir)
    return market.hot_route_skew_profile(n, _peers(n), MATCH.focal)


def operator_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.operator_name_reconciliation(load_listings(spark, data_dir), load_operators(spark, data_dir))


def focal_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalized(spark, data_dir)
    return market.focal_name_variants(n, _pairs(n), MATCH.focal)


def band_sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.band_sensitivity_sweep(_normalized(spark, data_dir), MATCH)


def uncovered_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A market price for every focal row that has no comparables, learned from all competitor prices."""
    n = _normalized(spark, data_dir)
    store = _publish(spark, "uncovered_price_estimate", data_dir, {"price_cells": estimate.price_cells(n, MATCH.focal)})
    return estimate.uncovered_price_estimate(store.read("price_cells"), _summary(n), n, MATCH.focal)


def undercut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every moment a comparable rival listing became cheaper than a focal departure, and whose price did it."""
    n = _normalized(spark, data_dir)
    return timelines.undercut_alerts(n, _pairs(n), MATCH.focal)


def pool_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each focal departure's comparable listings change between re-flag days."""
    n = _normalized(spark, data_dir)
    departures = _publish(spark, "flag_days", data_dir, {"departures": churn.flag_days(n, MATCH)}).read("departures")
    pools = _publish(spark, "daily_pools", data_dir, {"pools": churn.daily_pools(n, departures, MATCH)}).read("pools")
    return churn.pool_churn(departures, pools)


def flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether prices moved and seats sold after each kind of flag."""
    return timelines.flag_outcomes(_stored_flags(spark, data_dir), _normalized(spark, data_dir), MATCH.focal)


def revenue_gap_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, revenue gained or lost by selling seats above or below the price of comparable buses."""
    n = _normalized(spark, data_dir)
    return timelines.revenue_gap_to_market(n, _summary(n), MATCH.focal)


def price_follow_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which operator follows whose price changes, and how soon."""
    store = _publish(spark, "price_moves", data_dir, {"moves": moves.price_moves(_normalized(spark, data_dir))})
    moved = store.read("moves")
    answers = moves.price_answers(moved)
    counts = _publish(spark, "price_answers", data_dir, {"counts": moves.answer_counts(answers)}).read("counts")
    return moves.price_follow_lag(moved, answers, counts)


def price_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each listing's price level shifted, by how much, and whether it counts as lasting."""
    return moves.price_regime_changes(_normalized(spark, data_dir), FLAG)


def price_level_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, middle and high prices by route, product and departure date with all subtotals. The summaries behind
    them are stored by date, for :func:`price_levels_between`."""
    cells = levels.price_cells(_normalized(spark, data_dir))
    store = _store(spark, "price_levels", data_dir)
    run_id = store.new_run_id()
    store.write(run_id, "price_cells", cells, partition_by=["departure_date"])
    store.commit(run_id)
    return levels.price_level_cube(store.read_written("price_cells", cells))


def price_levels_between(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """The same levels for a range of departure dates, from the summaries that :func:`price_level_cube` stored last."""
    stored = levels.price_cells(_normalized(spark, data_dir))  # names and types only; listings aren't read
    return levels.price_level_cube(_store(spark, "price_levels", data_dir).read_written("price_cells", stored), first, last)


# Approximate statistics


def approx_peer_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_peer_median(_pairs(_normalized(spark, data_dir)))


def approx_distinct_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_departures(load_listings(spark, data_dir))


def approx_delta_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_delta_quantiles(_normalized(spark, data_dir), MATCH)


# Quality


def listing_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.listing_validation_report(_normalized(spark, data_dir))


def quarantine_invalid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows with reasons; the clean listings are written beside them."""
    raw = load_listings(spark, data_dir)
    tagged = quality.with_reasons(normalize.normalize_listings(raw.withColumn("as_read", F.struct(*raw.columns))))
    clean = tagged.where(~F.col("quarantined")).select("as_read.*")
    bad = tagged.where(F.col("quarantined")).select("source_row_id", "reasons")
    store = _publish(spark, "quarantine_invalid_listings", data_dir, {"quarantine": bad, "clean_listings": clean})
    return store.read("quarantine")


def exact_duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stored copies; the listings without extra copies are written beside them."""
    raw = load_listings(spark, data_dir)
    store = _publish(spark, "exact_duplicate_snapshots", data_dir, {
        "duplicate_groups": quality.exact_duplicate_snapshots(raw),
        "listings_deduplicated": quality.without_duplicate_copies(raw),
    })
    return store.read("duplicate_groups")


# History


def latest_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored state of every departure listing, after merging the snapshots that arrived since."""
    return stages.state_stage(spark, load_listings(spark, data_dir), _store(spark, "latest_listing_state", data_dir))


def departure_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.departure_price_history(_normalized(spark, data_dir))


def snapshot_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_rank_movement(_normalized(spark, data_dir), MATCH.focal)


def late_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_snapshot_report(load_listings(spark, data_dir))


def load_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.load_by_lead_time(_normalized(spark, data_dir), MATCH.focal)


def price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_change_alerts(_normalized(spark, data_dir), MATCH.focal)


# Feed


def listing_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from fareband.streaming.feed import ingest_feed_batch

    return ingest_feed_batch(spark, load_feed(spark, data_dir), work_folder(
        spark, "listing_feed_ingest/" + hashlib.sha1(data_dir.encode()).hexdigest()[:12]))


def departure_date_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.departure_date_parse_profile(load_feed(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.feed_file_audit(load_feed(spark, data_dir))


def unified_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sources in one typed table, published partitioned by departure date."""
    accepted, _ = feed_ops.listing_feed_ingest(load_feed(spark, data_dir))
    table = feed_ops.unified_listings(load_listings(spark, data_dir), accepted)
    store = _store(spark, "unified_listings", data_dir)
    run_id = store.new_run_id()
    store.write(run_id, "unified_listings", table, partition_by=["departure_date"])
    store.commit(run_id)
    return store.read_written("unified_listings", table)


def flag_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    from fareband.plans.backfill import flag_backfill

    store = _store(spark, "flag_backfill_by_day", data_dir)
    return flag_backfill(spark, load_listings(spark, data_dir), store, MATCH, FLAG)


def source_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures in both the scrape and the accepted feed, with each source's latest price."""
    accepted, _ = feed_ops.listing_feed_ingest(load_feed(spark, data_dir))
    return feed_ops.source_price_gap(load_listings(spark, data_dir), accepted)


def flag_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per focal departure, how its flag evolved over the days its route-day was re-flagged."""
    from fareband.plans.backfill import flag_persistence as persistence

    return persistence(load_listings(spark, data_dir), MATCH, FLAG)
