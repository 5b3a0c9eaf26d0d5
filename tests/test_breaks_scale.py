"""Test break measurement on synthetic companies when the breaks table is too large to broadcast."""

from __future__ import annotations

from firmvalue import Build
from firmvalue.audits import blind_spots
from firmvalue.operators.tables import sift
from tests.tables import make_usd_market, collect_sorted_tuples


def test_quotes_are_filtered_to_break_endpoints_before_join(
    spark, at_scale, monkeypatch
):
    candidate_keys = []

    def spy_sift(df, keys):
        candidates_df, unmatched_df = sift(df, keys)
        candidate_keys.extend(collect_sorted_tuples(candidates_df, "gvkey", "month"))
        return candidates_df, unmatched_df

    monkeypatch.setattr(blind_spots, "sift", spy_sift)
    source = make_usd_market(
        spark, {("A", "01"): [1, 2, None, 6, 7], ("B", "01"): [1] * 5}
    )
    breaks = blind_spots.unmeasured_value(Build.from_source(source, labels=()))
    assert collect_sorted_tuples(breaks, "gvkey", "from_month", "to_month", "tsr") == [
        ("A", 201812, 201902, 2.0)
    ]
    assert candidate_keys == [("A", 201812), ("A", 201902)]
