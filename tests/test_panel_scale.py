"""Tests for labelling the monthly panel when the company table is too large to broadcast, using synthetic data."""

from __future__ import annotations

from firmvalue import Build
from tests.compare import assert_same_rows
from tests.plans import physical_plan, recorded_plans, find_shuffles_with_columns
from tests.tables import InMemorySource, make_usd_market, collect_sorted_tuples


def test_label_join_does_not_shuffle_returns(spark, at_scale):
    market_tables = make_usd_market(
        spark, {("A", "01"): [1, 2]}, {("A", "01"): [1, 2, 3]}
    ).given
    company_tables = {
        f"{feed}_companies": [{"gvkey": "A", "conm": feed}] for feed in ("na", "global")
    }
    source = InMemorySource(spark, {**market_tables, **company_tables})
    with recorded_plans() as plans:
        panel_df = Build.from_source(source).panel
    assert not find_shuffles_with_columns(
        [*plans, physical_plan(panel_df)], "gvkey", "tsr"
    )
    assert collect_sorted_tuples(panel_df, "month", "conm") == [
        (201812, "na"),
        (201901, "global"),
    ]

    market_first_build = Build.from_source(source)
    assert market_first_build.market.count() == 2
    assert_same_rows(market_first_build.panel, panel_df)
