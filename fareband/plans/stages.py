"""The pipeline's entry points: match, flag and brief stages, and the whole daily run.

Each stage reads its inputs, computes lazily, and publishes its outputs through a
:class:`~fareband.sources.tables.TableStore` run, so the tables a stage writes appear together or
not at all. A later stage reads the newest committed tables back with their declared schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.config import BriefConfig, FlagConfig, MatchConfig
from fareband.functions import columns as C
from fareband.operators import feed as feed_ops
from fareband.operators import flagging, history, matching, normalize, reporting
from fareband.session import compiled_parsing
from fareband.sources import schema as S
from fareband.sources.tables import TableStore, conform


@dataclass
class StageResult:
    run_id: str
    store: TableStore


def as_of_from_listings(raw: DataFrame) -> DataFrame:
    """The run date: the UTC date of the newest snapshot, as a one-row frame."""
    return raw.agg(C.utc_date(F.max("extracted_at")).alias("as_of"))


def as_of_value(spark: SparkSession, as_of: str | None, raw: DataFrame) -> DataFrame:
    """A one-row run-date frame: the given ISO date, or the newest snapshot's date when None."""
    if as_of is None:
        return as_of_from_listings(raw)
    return spark.range(1).select(F.lit(as_of).cast("date").alias("as_of"))


def match_stage(spark: SparkSession, raw: DataFrame, store: TableStore,
                cfg: MatchConfig = MatchConfig()) -> StageResult:
    """Listings to the comparables and summary tables, published together."""
    normalized = normalize.normalize_listings(raw)
    pairs, _ = matching.match(normalized, cfg)
    run_id = store.new_run_id()
    store.write(run_id, "comparables", conform(pairs, S.COMPARABLES))
    stored = spark.read.schema(S.COMPARABLES).parquet(store.run_path(run_id, "comparables"))
    store.write(run_id, "summary", conform(matching.summary_from_pairs(normalized, stored, cfg), S.SUMMARY))
    store.commit(run_id)
    return StageResult(run_id, store)


def flag_stage(spark: SparkSession, raw: DataFrame, store: TableStore, focal: str,
               cfg: FlagConfig = FlagConfig()) -> StageResult:
    """The stored summary (schema checked first) plus listings context to flags, stats, breakdown.

    A missing or malformed summary raises before anything is written.
    """
    summary = store.read("summary", S.SUMMARY)
    flags = flagging.flag_prices(summary, normalize.normalize_listings(raw), focal, cfg)
    run_id = store.new_run_id()
    store.write(run_id, "flags", conform(flags, S.FLAGS))
    stored = spark.read.schema(S.FLAGS).parquet(store.run_path(run_id, "flags"))
    store.write(run_id, "stats", conform(reporting.flag_stats(stored), S.STATS))
    store.write(run_id, "breakdown", conform(reporting.flag_breakdown(stored), S.BREAKDOWN))
    store.commit(run_id)
    return StageResult(run_id, store)


def brief_stage(spark: SparkSession, store: TableStore, as_of: DataFrame,
                k: int = BriefConfig.top_k, cfg: FlagConfig = FlagConfig()) -> DataFrame:
    """Stored flags to the dated brief. The text file is written only when a flag is critical.

    Returns the brief rows (none when nothing is critical); an older brief stays in place then.
    """
    flags = store.read("flags", S.FLAGS)
    brief = reporting.pricing_brief(flags, as_of, k, cfg)
    run_id = store.new_run_id()
    store.write(run_id, "brief", brief)
    written = spark.read.schema(S.BRIEF).parquet(store.run_path(run_id, "brief"))
    if not written.isEmpty():
        store.write_text(run_id, "brief_text", written.select("text"))
        store.commit(run_id)
    return written


def state_stage(spark: SparkSession, raw: DataFrame, store: TableStore) -> DataFrame:
    """Merge newly arrived snapshots into the stored state of every departure listing.

    Snapshots count as new if their ``source_row_id``, which rises with every row that arrives, is above
    all that the last committed run had merged. The state and that number are published together, so a
    run stopped part-way is repeated as a whole and counts no snapshot twice.
    """
    merged_row = store.read("merged_row").first()[0] if store.latest_path("merged_row") else None
    if merged_row is None:
        fresh, state = raw, history.latest_listing_state(raw)
    else:
        fresh = raw.where(F.col("source_row_id") > merged_row)
        state = history.merge_state(store.read("state"), fresh)
    latest = F.greatest(F.max("source_row_id"), F.lit(merged_row).cast("long"))
    run_id = store.new_run_id()
    store.write(run_id, "state", state.select(*history.STATE_COLUMNS))
    store.write(run_id, "merged_row", fresh.agg(latest.alias("merged_row")))
    store.commit(run_id)
    return store.read("state")


def daily_pricing_run(spark: SparkSession, raw: DataFrame, feed: DataFrame, store: TableStore,
                      as_of: DataFrame, match_cfg: MatchConfig = MatchConfig(),
                      flag_cfg: FlagConfig = FlagConfig(), k: int = BriefConfig.top_k) -> StageResult:
    """The whole daily job in one run: ingest the feed, match, summarise, flag, report, brief.

    Every table of the run is written under the run's own folder, each stage reading the previous
    stage's written table (which also cuts the lineage, so a lost executor recomputes only the
    current stage). The run is published by one commit at the end; a run stopped part-way is
    never visible and a restart simply writes a new run.
    """
    run_id = store.new_run_id()
    accepted, rejected = feed_ops.listing_feed_ingest(feed)
    with compiled_parsing(spark):
        store.write(run_id, "feed_accepted", accepted)
        store.write(run_id, "feed_quarantine", rejected)
    accepted = spark.read.parquet(store.run_path(run_id, "feed_accepted"))
    combined = raw.unionByName(feed_ops.feed_as_listings(accepted))
    # Normalise once and read the typed table back: the match and the flag context both scan it,
    # and Parquet then serves each scan only the columns it needs.
    with compiled_parsing(spark):
        store.write(run_id, "normalized", normalize.normalize_listings(combined))
    normalized = spark.read.parquet(store.run_path(run_id, "normalized"))

    pairs, _ = matching.match(normalized, match_cfg)
    store.write(run_id, "comparables", conform(pairs, S.COMPARABLES))
    stored = spark.read.schema(S.COMPARABLES).parquet(store.run_path(run_id, "comparables"))
    summary = matching.summary_from_pairs(normalized, stored, match_cfg)
    store.write(run_id, "summary", conform(summary, S.SUMMARY))
    summary = spark.read.schema(S.SUMMARY).parquet(store.run_path(run_id, "summary"))

    flags = flagging.flag_prices(summary, normalized, match_cfg.focal, flag_cfg)
    store.write(run_id, "flags", conform(flags, S.FLAGS))
    flags = spark.read.schema(S.FLAGS).parquet(store.run_path(run_id, "flags"))
    store.write(run_id, "stats", conform(reporting.flag_stats(flags), S.STATS))
    store.write(run_id, "breakdown", conform(reporting.flag_breakdown(flags), S.BREAKDOWN))

    brief = reporting.pricing_brief(flags, as_of, k, flag_cfg)
    store.write(run_id, "brief", brief)
    written = spark.read.schema(S.BRIEF).parquet(store.run_path(run_id, "brief"))
    if not written.isEmpty():
        store.write_text(run_id, "brief_text", written.select("text"))
    store.commit(run_id)
    return StageResult(run_id, store)
