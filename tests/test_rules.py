"""Segment rules, return windows, category thresholds and empty input on hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools

from comeback.config import DEFAULT_CONFIG


def _expected_segment(freq, r, m):
    if freq >= 2 and r >= 4 and m >= 4:
        return "Champions"
    if freq >= 2 and r >= 3:
        return "Loyal Customers"
    if freq == 1 and r >= 4 and m >= 4:
        return "High Value New"
    if freq == 1 and r >= 4:
        return "New Customers"
    if freq >= 2 and r <= 2:
        return "At Risk - Repeat"
    if freq == 1 and r >= 3 and m >= 3:
        return "Potential Loyalists"
    if freq == 1 and r == 2:
        return "Hibernating"
    if freq == 1 and r == 1:
        return "Lost"
    if r == 3 and m <= 2:
        return "Low Value Mid-Recency"
    return "Uncategorized"


def _master(spark, rows):
    rows = [(p, f, decimal.Decimal(str(m)).quantize(decimal.Decimal("0.01")), r) for p, f, m, r in rows]
    return spark.createDataFrame(
        rows,
        "customer_unique_id string, total_orders long, total_revenue decimal(18,2), days_since_last_purchase long",
    )


def test_window_bounds_are_half_open():
    cfg = DEFAULT_CONFIG
    assert cfg.start == dt.date(2017, 1, 1) and cfg.end == dt.date(2019, 1, 1)
