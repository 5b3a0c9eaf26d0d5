"""Tests for hash-based duplicate key detection."""

from __future__ import annotations

from firmvalue.audits.tables import find_duplicate_keys
from tests.plans import recorded_plans, find_shuffles_with_columns
from tests.tables import make_dataframe, collect_sorted_tuples


def test_find_duplicate_keys_counts_by_hash_and_resolves_collisions(spark):
    # Spark's hash functions skip nulls, so the first two keys collide.
    rows = [
        ("a", None, 1),
        (None, "a", 1),
        ("b", "b", 1),
        ("b", "b", 1),
        ("b", "b", 2),
        ("c", "c", 1),
    ]
    with recorded_plans() as plans:
        duplicates_df = find_duplicate_keys(
            make_dataframe(spark, "gvkey string, iid string, price int", rows),
            ("gvkey", "iid"),
        )
    assert plans and not find_shuffles_with_columns(plans, "gvkey")
    assert collect_sorted_tuples(duplicates_df) == [("b|b", 3, 2)]
