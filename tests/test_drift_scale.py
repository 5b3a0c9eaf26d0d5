"""Tests for the shuffles performed when comparing two builds, using synthetic companies."""

from __future__ import annotations

import pytest

from firmvalue import Build
from firmvalue.audits.drift import attribute_drift
from tests.plans import physical_plan, find_shuffles_with_columns
from tests.tables import make_usd_market


def test_market_metrics_are_not_shuffled_with_monthly_rows(spark):
    sources = (
        make_usd_market(spark, {("A", "01"): [1, price], ("B", "01"): [1, 1]})
        for price in (1, 3)
    )
    drift_df = attribute_drift(
        *(Build.from_source(source, labels=()) for source in sources)
    )
    plans = [physical_plan(drift_df)]
    assert len(
        find_shuffles_with_columns(plans, "gvkey")
    ) == 1 and not find_shuffles_with_columns(plans, "mkttsr")
    assert dict(drift_df.select("gvkey", "drift").collect()) == pytest.approx(
        {"A": 1, "B": -1}
    )
