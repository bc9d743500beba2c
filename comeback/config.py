"""Analysis parameters shared by every operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RetentionConfig:
    """Frozen set of analysis parameters.

    ``start``/``end`` bound the analysis window half-open on purchase time;
    ``snapshot_date`` is the day recency is measured to.
    """

    status: str = "delivered"
    start: dt.date = dt.date(2017, 1, 1)
    end: dt.date = dt.date(2019, 1, 1)
    snapshot_date: dt.date = dt.date(2018, 9, 1)
    # Upper bounds (inclusive) in days of the first three return windows.
    return_edges: tuple[int, int, int] = (30, 60, 90)
    # Categories need strictly more buyers than this to be reported.
    min_customers: int = 100
    top_k: int = 15
    max_months: int = 12
    # Mean lifetime value tier edges: below the first is low, below the second mid.
    clv_edges: tuple[float, float] = (200.0, 300.0)
    # Conversion percentages assumed per segment in the campaign estimate.
    campaign_rates: tuple[tuple[str, float], ...] = (
        ("High Value New", 10.0),
        ("At Risk - Repeat", 30.0),
    )
    benchmark_low: float = 20.0
    benchmark_high: float = 30.0
    rank_partitions: int | None = None

    def with_(self, **changes) -> "RetentionConfig":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return RetentionConfig(**values)


DEFAULT_CONFIG = RetentionConfig()
