"""Tests for repartitioning quote histories by key in a single shuffle of packed rows, using synthetic data."""

from __future__ import annotations

import random
from datetime import date

from firmvalue import Build
from firmvalue.operators.gathering import repartition_by_key
from firmvalue.operators.selection import COMPANY, one_quote_per_month
from tests.compare import assert_same_rows
from tests.plans import recorded_plans, find_shuffles_with_columns
from tests.tables import make_usd_market, make_dataframe


def test_build_shuffles_quotes_once(spark):
    source = make_usd_market(spark, {("A", "01"): [1, 2, 3], ("B", "01"): [3, 2, 1]})
    with recorded_plans() as plans:
        assert Build.from_source(source).linked_months.count() == 6
    assert len(find_shuffles_with_columns(plans, "gvkey", "month")) == 1


def test_repartitioned_deduplication_matches_aggregation(spark):
    choice = random.Random(1).choice
    numbers = [None, float("nan"), float("inf"), -1.0, 2.0]
    quotes = [
        (
            choice(["A", "é", None]),
            month,
            choice(["01", "02"]),
            choice(["na", "global"]),
            date(2020, 1, choice([1, 2])),
        )
        + (
            choice(numbers),
            choice(numbers),
            choice([None, 1, 2]),
            choice([None, 1.0, 5.0]),
        )
        for month in range(300)
        for _ in range(month)
    ]
    schema = "gvkey string, month int, iid string, feed string, datadate date, mcend double, adj double, label_id int"
    quotes_df = make_dataframe(spark, f"{schema}, peak double", quotes).selectExpr(
        "*", "gvkey <=> 'A' AND month = 99 AS has_gap"
    )
    aggregated_df = one_quote_per_month(quotes_df, labels=("label_id",))
    company_max_exprs = [
        f"max({name}) OVER (PARTITION BY gvkey) AS {name}"
        for name in ("peak", "has_gap")
    ]
    repartitioned_df = one_quote_per_month(
        quotes_df.repartition(3), labels=("label_id",), gather_by=COMPANY
    )
    assert_same_rows(
        repartitioned_df,
        aggregated_df.selectExpr(*aggregated_df.columns[:-2], *company_max_exprs),
    )


def test_repartition_by_key_preserves_rows_across_chunks(spark):
    input_df = spark.range(1_500_000, numPartitions=1).selectExpr(
        "nullif(id % 7, 0) AS company", "id"
    )
    totals = [
        df.groupBy("company").agg({"id": "sum", "*": "count"})
        for df in (repartition_by_key(input_df, ["company"]), input_df)
    ]
    assert_same_rows(*totals)
