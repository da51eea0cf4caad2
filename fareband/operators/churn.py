"""How a focal departure's pool of comparable listings changes from one re-flag day to the next.

As snapshots arrive, a competitor listing is represented by ever better ranked ones. Instead of matching every
day anew, each representative gets the days on which it is valid; the match runs once, and a pair is in the pool
on the days on which both its sides are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareband.config import MatchConfig
from fareband.functions import columns as C
from fareband.operators.matching import POOL, comparable_pairs, competitor_listings, focal_listings, qualified_competitors

LISTING = ["operator", "route_number", "departure_date", "departure_time"]
PEER = ["peer_operator", "peer_departure_time"]


def _day(extracted_at: str = "extracted_at") -> Column:
    return F.unix_date(C.utc_date(extracted_at))


def peer_intervals(normalized: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Qualified competitor snapshots that represent their listing on some day, with ``valid_from`` and
    ``valid_until`` (exclusive, NULL: still valid) as day numbers."""
    order = F.struct(F.col("srp_rank").isNull().alias("unranked"), "srp_rank", "source_row_id")
    rows = qualified_competitors(competitor_listings(normalized, cfg.focal), cfg.min_reviews).withColumns(
        {"valid_from": _day(), "_order": order})
    by_day = Window.partitionBy(*LISTING).orderBy("valid_from")
    best = rows.withColumn("_best", F.min("_order").over(by_day.rangeBetween(Window.unboundedPreceding, 0)))
    return best.where(F.col("_order") == F.col("_best")).withColumn("valid_until", F.lead("valid_from").over(by_day)).drop("_order", "_best")


def _alike(focal: DataFrame, departures: DataFrame) -> DataFrame:
    """One row for all snapshots of a departure that have the same peers, since they agree in all that is compared.

    ``flagged`` lists the re-flag days from the first of these snapshots on: number ``i``, ``day`` and how many
    ``snapshots`` there were by then.
    """
    compared = [*POOL, "dep_min", "duration_min", "rating"]
    rest = [F.min(c).alias(c) for c in ("source_row_id", "srp_rank", "bus_type", "price", "reviews")]
    alike = focal.groupBy(*compared).agg(*rest, F.collect_list("day").alias("on")).join(departures, POOL)
    by_day = F.transform("days", lambda d, i: F.struct(i.alias("i"), d.alias("day"), F.size(F.filter("on", lambda o: o <= d)).alias("snapshots")))
    none = F.lit(None).cast("int")
    return alike.withColumns({"flagged": F.filter(by_day, lambda f: f["snapshots"] > 0), "valid_from": none, "valid_until": none})


def _steps(rows: DataFrame, member: list[str], name: str, more: list[Column]) -> list[DataFrame]:
    """Per departure and day number ``i``: members of the pool, those that joined and those that left."""
    w = Window.partitionBy(*POOL, *member).orderBy("i")
    seen = rows.withColumns({"kept": F.coalesce(F.lag("i").over(w) == F.col("i") - 1, F.lit(False)), "before": F.lag("price").over(w),
                             "stays": F.coalesce(F.lead("i").over(w) == F.col("i") + 1, F.lit(False))})
    return [seen.groupBy(*POOL, "i").agg(F.count("*").alias(name), F.count_if(~F.col("kept")).alias(f"{name}_joined"), *more),
            seen.where("not stays").groupBy(*POOL, (F.col("i") + 1).alias("i")).agg(F.count("*").alias(f"{name}_left"))]


def flag_days(normalized: DataFrame, cfg: MatchConfig) -> DataFrame:
    """(route, date, time, product, days): the re-flag days of each focal departure, as day numbers in order.

    A departure is re-flagged, from its first snapshot on, on each day on which any listing of its route and date was
    seen.
    """
    seen = normalized.groupBy("route_number", "departure_date").agg(F.array_sort(F.collect_set(_day())).alias("seen"))
    first = focal_listings(normalized, cfg.focal).dropna(subset=POOL).groupBy(*POOL).agg(F.min(_day()).alias("first"))
    return first.join(seen, ["route_number", "departure_date"]).select(*POOL, F.filter("seen", lambda d: d >= F.col("first")).alias("days"))


def daily_pools(normalized: DataFrame, departures: DataFrame, cfg: MatchConfig) -> DataFrame:
    """The listings in each departure's pool on its re-flag day number ``i``, with their price and the number of
    focal ``snapshots`` they were compared with. ``departures``: from :func:`flag_days`."""
    focal = focal_listings(normalized, cfg.focal).dropna(subset=POOL).withColumn("day", _day())
    peers = peer_intervals(normalized, cfg).withColumn("flagged", F.lit(None))
    pairs = comparable_pairs(_alike(focal, departures), peers, cfg, carried=("flagged", "valid_from", "valid_until"))
    since, until = F.col("peer_valid_from"), F.col("peer_valid_until")
    daily = pairs.select(*POOL, *PEER, F.col("peer_price").alias("price"), F.inline(F.filter(
        "flagged", lambda f: (f["day"] >= since) & (until.isNull() | (f["day"] < until)))))
    return daily.groupBy(*POOL, "i", *PEER).agg(F.max("price").alias("price"), F.sum("snapshots").alias("snapshots"))


def pool_churn(departures: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per focal departure and re-flag day but its first, compared with the re-flag day before.

    ``departures`` and ``listings``: stored :func:`flag_days` and :func:`daily_pools`, which are read several times.
    ``listings`` and ``operators`` count the pool's peers, ``_joined`` and ``_left`` those new or gone since;
    ``kept_before`` and ``kept_after`` are the median prices, on both days, of the listings that stayed and have a
    price on both: they differ only if prices moved, while ``peer_median`` also moves with the pool.
    """
    operators = listings.groupBy(*POOL, "i", "peer_operator").agg(F.max("price").alias("price"))
    both = F.col("kept") & F.col("before").isNotNull() & F.col("price").isNotNull()
    medians = listings.groupBy(*POOL, "i").agg(C.round_half_even(F.percentile("price", 0.5, F.col("snapshots")), 2).alias("peer_median"))
    facts = [medians, medians.select(*POOL, (F.col("i") + 1).alias("i"), F.col("peer_median").alias("previous_median")),
             *_steps(listings, PEER, "listings", [F.median(F.when(both, F.col("before"))).alias("kept_before"),
                                                  F.median(F.when(both, F.col("price"))).alias("kept_after")]),
             *_steps(operators, ["peer_operator"], "operators", [])]
    united = facts[0]
    for fact in facts[1:]:
        united = united.unionByName(fact, allowMissingColumns=True)
    counts = [f"{n}{kind}" for n in ("listings", "operators") for kind in ("", "_joined", "_left")]
    prices = ["previous_median", "peer_median", "kept_before", "kept_after"]
    per_day = united.groupBy(*POOL, "i").agg(*[F.max(c).alias(c) for c in [*counts, *prices]])

    date = lambda i: F.date_from_unix_date(F.get("days", i))
    spine = departures.select(*POOL, "days", F.posexplode("days").alias("i", "day")).where("i > 0")
    return spine.join(per_day, [*POOL, "i"], "left").select(
        *POOL, date(F.col("i")).alias("as_of"), date(F.col("i") - 1).alias("previous_day"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], *prices)
