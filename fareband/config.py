"""Run parameters for matching, flagging and the brief.

Every threshold is an argument so a team can tune bands per market without code changes.
The defaults are the production settings of the pricing pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# The operator whose prices are analysed against its competitors.
DEFAULT_FOCAL = "Orvanta Express"


@dataclass(frozen=True)
class MatchConfig:
    """Which competitor listings count as comparable to a focal listing."""

    focal: str = DEFAULT_FOCAL
    dep_window_min: int = 90  # |departure minute difference| <= window
    duration_tolerance_min: float = 45.0  # |journey minute difference| <= tolerance
    min_reviews: float = 50.0  # competitor needs at least this many reviews
    rating_window: float = 0.5  # |rating difference|, rounded to 2 places, <= window

    def with_bands(self, **changes) -> "MatchConfig":
        return replace(self, **changes)


@dataclass(frozen=True)
class FlagConfig:
    """The load- and rank-adjusted price band and the severity cuts."""

    base_pct: float = 15.0  # base band, percent either side of the peer median
    abs_floor: float = 75.0  # the absolute rupee gap must also exceed this
    high_load: float = 0.80  # load above this widens the upper band
    low_load: float = 0.30  # load below this widens the lower band
    load_allowance: float = 10.0
    rank_allowance: float = 5.0  # extra upper allowance for a top-ranked listing
    top_rank_share: float = 0.20  # top fifth of the search results
    high_conf_pool: int = 5
    medium_conf_pool: int = 3
    critical_excess: float = 30.0
    high_excess: float = 15.0
    medium_excess: float = 5.0


@dataclass(frozen=True)
class BriefConfig:
    """How many critical flags the daily brief shows."""

    top_k: int = 20
