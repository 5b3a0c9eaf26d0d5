"""Test shuffle and skew behaviour of quote scoring, using synthetic quotes and anomalies."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from firmvalue import schemas
from firmvalue.models import anomalies
from tests.compare import assert_same_rows
from tests.plans import physical_plan, recorded_plans, find_shuffles_with_columns
from tests.tables import make_dataframe


@pytest.fixture
def feeds(spark):
    rng = random.Random(2)
    quotes = [
        {
            "gvkey": f"{size:06d}",
            "iid": "01",
            "datadate": date(2020, 1, 1) + timedelta(rng.randrange(size)),
            "curcdd": rng.choice(["USD"] * 9 + [None]),
            "prccd": rng.choice(
                [None, 0.0, 90.0, *(rng.uniform(9, 10) for _ in range(9))]
            ),
            "cshoc": rng.choice([None, 5.0, 5.0, 6.0]),
            "ajexdi": 1.0,
            "trfd": 1.0,
        }
        for size in (1, 2, 3, 4, 30, 60, 300)
        for _ in range(size)
    ]
    daily_quotes = make_dataframe(spark, schemas.DAILY_QUOTES, quotes + quotes[::3])
    return {
        "global": daily_quotes,
        "na": make_dataframe(spark, schemas.MONTHLY_QUOTES, []),
    }


def test_scoring_shuffles_quotes_once(feeds, at_scale):
    with recorded_plans() as plans:
        plans.append(physical_plan(anomalies.score_quotes(feeds)))
    assert len(find_shuffles_with_columns(plans, "datadate")) == 1


def test_skew_handling_does_not_change_scores(feeds, monkeypatch):
    expected = anomalies.score_quotes(feeds)
    monkeypatch.setattr(anomalies, "_CROWDED_ROWS", 3)
    assert_same_rows(anomalies.score_quotes(feeds), expected)
