"""Test weight capping based on size-bucket totals, using synthetic market caps."""

from __future__ import annotations

import numpy as np
import pytest

from firmvalue.analytics import benchmarks
from firmvalue.operators.ranking import number_rows
from tests.tables import make_dataframe, collect_sorted_tuples


def reference_capped_weights(market_caps, multiple):
    max_weight = multiple / len(market_caps)
    weights = market_caps / market_caps.sum()
    while (weights > max_weight + 1e-16).any():
        uncapped = weights < max_weight
        weights = np.where(
            uncapped,
            market_caps
            * (1 - max_weight * (~uncapped).sum())
            / max(market_caps[uncapped].sum(), 1e-300),
            max_weight,
        )
    return weights


@pytest.mark.parametrize("multiple", [1, 1.5, 10])
def test_capping_ranks_few_companies_and_matches_reference_weights(
    spark, monkeypatch, multiple
):
    rng = np.random.default_rng(3)
    caps_by_month = [
        rng.lognormal(0, 3, 3000),
        rng.lognormal(0, 2, 3000).round() + 1,
        np.ones(20),
        np.array([1.0, 9.0]),
    ]
    rows = [
        (month, f"{index:06d}", cap, 0.0)
        for month, caps in enumerate(caps_by_month)
        for index, cap in enumerate(caps)
    ]
    ranked_row_counts = []

    def spy_number_rows(df, **kwargs):
        ranked_row_counts.append(df.count())
        return number_rows(df, **kwargs)

    monkeypatch.setattr(benchmarks, "number_rows", spy_number_rows)
    returns = make_dataframe(
        spark, "month int, gvkey string, mcbeg double, tsr double", rows
    )
    capped = benchmarks.capped_market_weights(returns, multiple)
    weights = [
        weight
        for *_, weight in collect_sorted_tuples(capped, "month", "gvkey", "weight")
    ]
    assert weights == pytest.approx(
        np.concatenate(
            [reference_capped_weights(caps, multiple) for caps in caps_by_month]
        ),
        abs=1e-12,
    )
    assert sum(ranked_row_counts) < len(rows) / 4
