"""Settings shared by the feature, training and reporting jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from fractions import Fraction

# Report day from which rows belong to the test (scoring) period.
DEFAULT_CUTOFF = dt.date(2019, 6, 23)


@dataclass(frozen=True)
class PriceConfig:
    """Column names and modelling defaults.

    ``trim_quantile`` is the CPM quantile kept by outlier trimming,
    ``cardinality_limit`` splits categorical ids into low (one-hot) and high
    (frequency-encoded) cardinality, and ``rare_share_pct`` is the share of
    trimmed rows an advertiser needs to keep its own one-hot slot.
    """

    key: str = "row_key"
    date: str = "date"
    arrival: str = "loaded_at"
    revenue: str = "total_revenue"
    measurable: str = "measurable_impressions"
    viewable: str = "viewable_impressions"
    impressions: str = "total_impressions"
    advertiser: str = "advertiser_id"
    frequency_columns: tuple[str, ...] = ("geo_id", "ad_unit_id", "order_id")
    correlated: tuple[str, ...] = ("total_revenue", "total_impressions", "viewable_impressions")
    cutoff: dt.date = DEFAULT_CUTOFF
    trim_quantile: Fraction = Fraction(95, 100)
    cardinality_limit: int = 15
    rare_share_pct: float = 1.0
    # Revenue units: CPM = revenue * revenue_scale / measurable * per_mille.
    revenue_scale: float = 100.0
    per_mille: float = 1000.0
    unprofiled: tuple[str, ...] = field(default=("row_key", "loaded_at"))


DEFAULT = PriceConfig()
