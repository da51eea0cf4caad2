"""Replaying the flagging as it would have run on each past day, as one distributed job.

Every flag of a (route, departure date) group depends only on that group's snapshots: pairs,
pools, departure context and rank cutoff all stay inside it. So the flags a group had on day d are
the flags over its snapshots extracted by its latest extraction day v <= d, and they only change on
days when the group received snapshots. The replay therefore

1. copies each snapshot once for every extraction day of its group at or after its own
   (a group has a handful of such days), tagging the copy with that ``as_of`` day;
2. runs the normal match and flag operators once, with ``as_of`` as an extra key (``scope``), so
   every replay day is an independent run inside the same job;
3. counts each group's flags per version and carries each version forward over the days until the
   group's next version, then sums the groups per day.

This equals running the flag stage separately for every day, without one job per day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareband.config import FlagConfig, MatchConfig
from fareband.functions import columns as C
from fareband.operators import flagging, matching, normalize
from fareband.sources.tables import TableStore

BACKFILL_COLUMNS = ["as_of", "focal_rows", "with_comparables", "flagged", "too_high", "too_low", "critical"]
GROUP = ["route_number", "departure_date"]
COUNTS = BACKFILL_COLUMNS[1:]


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def group_versions(raw: DataFrame) -> DataFrame:
    """Per (route, date) group: its sorted distinct extraction days (a bounded, small array)."""
    return raw.groupBy(*GROUP).agg(F.array_sort(F.collect_set(C.utc_date("extracted_at"))).alias("versions"))


def replay_rows(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Each snapshot once per extraction day of its group at or after its own, as ``as_of``."""
    day = C.utc_date("extracted_at")
    r = raw.withColumn("_day", day)
    v = versions.select(*[F.col(k).alias(f"_v_{k}") for k in GROUP], "versions")
    cond = F.col("route_number").eqNullSafe(F.col("_v_route_number")) & F.col("departure_date").eqNullSafe(
        F.col("_v_departure_date"))
    joined = r.join(v, cond, "inner")
    return joined.select(
        *raw.columns, F.explode(F.filter("versions", lambda x: x >= F.col("_day"))).alias("as_of"))


def flag_counts(flags: DataFrame, keys: list[str]) -> DataFrame:
    flagged = F.col("flag") == "FLAGGED"
    return flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("focal_rows"),
        F.count_if(F.col("flag") != "NO COMPARABLES").alias("with_comparables"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & (F.col("direction") == "TOO HIGH")).alias("too_high"),
        F.count_if(flagged & (F.col("direction") == "TOO LOW")).alias("too_low"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
    )


def replay_flags(raw: DataFrame, versions: DataFrame, match_cfg: MatchConfig = MatchConfig(),
                 flag_cfg: FlagConfig = FlagConfig()) -> DataFrame:
    """The flag rows of every group on every day it was re-flagged, with the day as ``as_of``."""
    n = normalize.normalize_listings(replay_rows(raw, versions))
    scope = ("as_of",)
    _, summary = matching.match(n, match_cfg, scope)
    return flagging.flag_prices(summary, n, match_cfg.focal, flag_cfg, scope)


def daily_flag_counts(raw: DataFrame, match_cfg: MatchConfig = MatchConfig(),
                      flag_cfg: FlagConfig = FlagConfig()) -> DataFrame:
    """One row per UTC day from the first to the last extraction day, with that day's flag counts."""
    versions = group_versions(raw)
    flags = replay_flags(raw, versions, match_cfg, flag_cfg)
    per_version = flag_counts(flags, ["as_of", *GROUP])

    last_day = raw.agg(F.max(C.utc_date("extracted_at")).alias("last_day"))
    # Each version holds from its day until the day before the group's next version.
    spans = versions.crossJoin(F.broadcast(last_day)).select(
        *GROUP, F.posexplode("versions").alias("i", "as_of"), "versions", "last_day",
    ).select(
        *GROUP, "as_of",
        F.coalesce(F.date_sub(F.try_element_at("versions", F.col("i") + 2), 1), F.col("last_day")).alias("until"),
    )
    pv = per_version.alias("pv")
    sp = spans.alias("sp")
    cond = _null_safe(pv, sp, GROUP) & (F.col("pv.as_of") == F.col("sp.as_of"))
    carried = pv.join(sp, cond, "inner").select(
        F.explode(F.sequence(F.col("pv.as_of"), F.col("sp.until"))).alias("day"),
        *[F.col(f"pv.{c}") for c in COUNTS],
    )
    per_day = carried.groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNTS])
    bounds = raw.agg(F.min(C.utc_date("extracted_at")).alias("lo"), F.max(C.utc_date("extracted_at")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(per_day, "day", "left").select(
        F.col("day").alias("as_of"), *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS])


def flag_backfill(spark: SparkSession, raw: DataFrame, store: TableStore,
                  match_cfg: MatchConfig = MatchConfig(), flag_cfg: FlagConfig = FlagConfig(),
                  days: list[_dt.date] | None = None) -> DataFrame:
    """Publish the daily counts as one ``as_of`` partition per day and return the current table.

    Each run writes its days under its own committed run folder; the table reads every day from
    the newest run that wrote it, so rerunning with ``days`` replaces only those days.
    """
    counts = daily_flag_counts(raw, match_cfg, flag_cfg)
    if days is not None:
        counts = counts.where(F.col("as_of").isin([F.lit(d) for d in days]))
    run_id = store.new_run_id()
    store.write(run_id, "flag_backfill", counts.select(*BACKFILL_COLUMNS), partition_by=["as_of"])
    store.commit(run_id)
    stored = store.read_partitions("flag_backfill", "as_of", counts)
    return stored.select(F.col("as_of").cast("date").alias("as_of"), *COUNTS)


def flag_counts_on(raw: DataFrame, day: _dt.date, match_cfg: MatchConfig = MatchConfig(),
                   flag_cfg: FlagConfig = FlagConfig()) -> DataFrame:
    """The flag counts of one day computed directly: flag the snapshots extracted before day + 1."""
    cutoff = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(), tzinfo=_dt.timezone.utc)
    known = raw.where(F.unix_micros("extracted_at") < F.lit(int(cutoff.timestamp() * 1_000_000)))
    n = normalize.normalize_listings(known)
    _, summary = matching.match(n, match_cfg)
    flags = flagging.flag_prices(summary, n, match_cfg.focal, flag_cfg)
    return flag_counts(flags.withColumn("as_of", F.lit(day).cast("date")), ["as_of"])


DEPARTURE = ["route_number", "departure_date", "departure_time", "product_key"]


def flag_persistence(raw: DataFrame, match_cfg: MatchConfig = MatchConfig(),
                     flag_cfg: FlagConfig = FlagConfig()) -> DataFrame:
    """Per focal departure and product: how its flag evolved over the days it was re-flagged.

    A departure is re-flagged on every extraction day of its route-day group (between those days
    its flags cannot change). Per such day it counts as flagged when any of its rows is FLAGGED,
    and its direction is that of its newest snapshot row. runs: re-flag days on which the
    departure existed; flagged_runs: of those, days it was flagged; first_flagged and last_flagged:
    the first and last such day; final_direction: the direction on its last run (NULL when not
    flagged then); direction_changes: runs whose direction (TOO HIGH, TOO LOW or none) differs from
    the previous run's. Repeated-snapshot noise shows as few flagged runs; lasting mispricing as
    flagged runs up to the last day.
    """
    flags = replay_flags(raw, group_versions(raw), match_cfg, flag_cfg)
    newest = F.struct(F.col("source_row_id"), F.coalesce(F.col("ctx_source_row_id"), F.lit(-(2**63))))
    per_run = flags.groupBy(*DEPARTURE, "as_of").agg(
        F.max((F.col("flag") == "FLAGGED").cast("int")).alias("flagged"),
        F.max_by(F.when(F.col("flag") == "FLAGGED", F.col("direction")), newest).alias("direction"),
    )
    # One row per departure and re-flag day: a departure has at most a few dozen such rows.
    w = Window.partitionBy(*DEPARTURE).orderBy("as_of")
    state = F.coalesce(F.col("direction"), F.lit("none"))
    marked = per_run.withColumns({
        "_changed": F.coalesce((state != F.lag(state).over(w)).cast("int"), F.lit(0)),
        "_last": F.row_number().over(w.orderBy(F.col("as_of").desc())) == 1,
    })
    return marked.groupBy(*DEPARTURE).agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.sum("flagged").cast("long").alias("flagged_runs"),
        F.min(F.when(F.col("flagged") == 1, F.col("as_of"))).alias("first_flagged"),
        F.max(F.when(F.col("flagged") == 1, F.col("as_of"))).alias("last_flagged"),
        F.max(F.when(F.col("_last"), F.col("direction"))).alias("final_direction"),
        F.sum("_changed").cast("long").alias("direction_changes"),
    )
