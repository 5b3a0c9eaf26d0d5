"""Tests for shuffles in a parameter sweep. All companies are synthetic."""

from __future__ import annotations

from firmvalue.config import BuildConfig
from firmvalue.plans import staging, variants
from tests.plans import recorded_plans, find_shuffles_with_columns
from tests.tables import make_usd_market, collect_sorted_tuples


def test_scenarios_share_one_shuffle_but_apply_their_own_size_floor(spark):
    source = make_usd_market(spark, {("A", "01"): [1, 2, 9], ("B", "01"): [6, 6, 6]})
    scenarios = {
        "large": BuildConfig(size_floor=5),
        "large_early": BuildConfig(size_floor=5, years=(2018, 2018)),
        "without_b": BuildConfig(excluded_companies=("B",)),
    }
    with recorded_plans() as plans:
        totals = variants.parameter_sweep(
            staging.build_staged_datasets(source), scenarios
        )
    assert len(find_shuffles_with_columns(plans, "gvkey", "month")) == 1
    expected = [
        ("large", "A", 2),
        ("large", "B", 2),
        ("large_early", "B", 1),
        ("without_b", "A", 2),
    ]
    assert collect_sorted_tuples(totals, "scenario", "gvkey", "nmo") == expected
