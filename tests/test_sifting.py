"""Tests for pre-filtering rows that cannot match in a join."""

from __future__ import annotations

import pytest

from firmvalue.operators.tables import sift, semi_join, anti_join
from tests.tables import collect_sorted_tuples


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    candidates, non_matches = sift(spark.range(200_000), spark.range(0, 200_000, 10))
    assert candidates.filter("id % 10 = 0").count() == 20_000
    assert 200_000 - non_matches.count() == candidates.count() < 20_100


@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_null_and_duplicate_keys_match_without_broadcast(spark, at_scale, kind):
    df = spark.range(8).selectExpr("id", "nullif(id % 4, 0) AS key")
    keys_df = spark.range(4).selectExpr(f"{kind}(nullif(id % 2, 0)) AS key")
    assert collect_sorted_tuples(semi_join(df, keys_df)) == [
        (0, None),
        (1, 1),
        (4, None),
        (5, 1),
    ]
    assert collect_sorted_tuples(anti_join(df, keys_df)) == [
        (2, 2),
        (3, 3),
        (6, 2),
        (7, 3),
    ]
