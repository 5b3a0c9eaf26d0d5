"""Tests for partitioning and materialization in a run from the raw feeds. All companies and quotes are synthetic."""

from __future__ import annotations

import pytest

from firmvalue.plans import staging
from firmvalue.plans.reports import run_from_feeds
from firmvalue.sources.files import PARQUET
from firmvalue.sources.workspace import materialize
from tests.plans import recorded_plans
from tests.tables import InMemorySource, make_usd_market


def test_staging_uses_multiple_tasks_per_core(spark, configure, tmp_path):
    configure({"spark.sql.files.openCostInBytes": "1k"})
    cores = spark.sparkContext.defaultParallelism
    market = make_usd_market(
        spark, {(f"{company:06d}", "01"): [1, 2] for company in range(100 * cores)}
    )
    quotes = materialize(market.table("monthly_quotes").repartition(8 * cores))
    source = InMemorySource(spark, {**market.given, "monthly_quotes": quotes})
    staged = staging.stage_sources(source, str(tmp_path), datasets=["na"], fmt=PARQUET)[
        "na"
    ]
    assert staged.count() == 200 * cores and len(staged.inputFiles()) > 2 * cores
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_run_materializes_only_monthly_columns_needed_for_yearly_totals(
    spark, tmp_path
):
    source = make_usd_market(spark, {("A", "01"): [1, 3], ("B", "01"): [1, 1]})
    named_source = InMemorySource(
        spark,
        {
            **source.given,
            "na_companies": [{"gvkey": name, "conm": name} for name in "AB"],
        },
    )
    with recorded_plans() as plans:
        leaderboards = run_from_feeds(named_source, str(tmp_path))
    (monthly_plan,) = (plan for plan in plans if "MapInArrow" in plan)
    plan_output = monthly_plan.rpartition("AdaptiveSparkPlan")[2]
    assert (
        "tsr#" in plan_output
        and "iid#" not in plan_output
        and "peak#" not in plan_output
    )
    companies = leaderboards.filter("board = 'Companies'").select("name", "xval")
    assert dict(companies.collect()) == pytest.approx({"A": 1, "B": -1})
