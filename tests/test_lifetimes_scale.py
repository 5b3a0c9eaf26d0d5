"""Tests for the data shuffled and materialized when computing lifetime totals, using synthetic inputs."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from firmvalue import Build
from firmvalue.config import BuildConfig
from firmvalue.operators.gathering import materialize_repartitioned
from firmvalue.operators.selection import COMPANY, one_quote_per_month
from firmvalue.parallel import fallback_settings
from firmvalue.plans.build import TotalsBuild
from tests.compare import assert_same_rows
from tests.plans import recorded_plans, find_shuffles_with_columns
from tests.tables import (
    InMemorySource,
    make_usd_market,
    make_dataframe,
    collect_sorted_tuples,
)

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_quotes_are_shuffled_by_company_once_without_broadcast_joins(spark, at_scale):
    source = make_usd_market(spark, {("A", "01"): [1, 2, 3]}, {("B", "01"): [3, 2, 1]})
    with recorded_plans() as plans:
        assert Build.from_source(source).linked_months.count() == 6
    assert (
        sum(
            "hashpartitioning(gvkey" in shuffle
            for shuffle in find_shuffles_with_columns(plans, "datadate")
        )
        == 1
    )


def test_monthly_selection_and_size_screen_ignore_quotes_excluded_by_their_company_master(
    spark,
):
    na_prices = {
        (gvkey, "01"): [9, 9]
        for gvkey in ("unknown", "abroad", "tiny", "twice", "excluded", None)
    }
    global_prices = {
        key: [0.02, 0.03] if "tiny" in key else [1, 2] for key in na_prices
    }
    companies = [
        ("abroad", "BRA"),
        ("tiny", "BRA"),
        ("twice", "BRA"),
        *[("twice", None)] * 2,
        ("excluded", "USA"),
    ]
    master_rows = [{"gvkey": gvkey, "loc": loc} for gvkey, loc in companies]
    source = InMemorySource(
        spark,
        {
            **make_usd_market(spark, na_prices, global_prices).given,
            "na_companies": master_rows,
        },
    )
    months_df = Build.from_source(
        source, BuildConfig(excluded_companies=("excluded",))
    ).linked_months
    expected = [("abroad", 2, 2), ("twice", 9, 9), ("unknown", 2, 2)]
    assert (
        collect_sorted_tuples(
            months_df.filter("month = 201812"), "gvkey", "mcend", "peak"
        )
        == expected
    )


@pytest.mark.parametrize("gather_by", [(), COMPANY])
def test_monthly_selection_uses_only_eligible_feeds(spark, gather_by):
    build = Build.from_source(
        make_usd_market(spark, {("A", "01"): [1], ("B", "01"): [1]}, {("A", "01"): [2]})
    )
    eligible_df = make_dataframe(spark, "gvkey string, feed string", [("A", "global")])
    selected_df = one_quote_per_month(
        build.candidates, gather_by=gather_by, admitted=eligible_df
    )
    assert collect_sorted_tuples(selected_df, "gvkey", "feed", "mcend") == [
        ("A", "global", 2)
    ]


def test_totals_build_prunes_issue_and_peak_columns(spark):
    source = make_usd_market(spark, {("A", "01"): [1, 2, 3], ("B", "01"): [3, 2, 1]})
    totals_build = TotalsBuild.from_source(source)
    assert_same_rows(totals_build.lifetimes, Build.from_source(source).lifetimes)
    assert not {"iid", "prev_iid", "peak"} & set(totals_build.linked_months.columns)


@pytest.mark.parametrize(
    ("own", "seen"),
    [
        ({}, str(2**31 - 1)),
        ({ARROW_BATCH_BYTES_KEY: "1m"}, "1m"),
        ({ARROW_BATCH_ROWS_KEY: "0"}, None),
    ],
)
def test_arrow_byte_limit_override_is_temporary_and_respects_session_config(
    spark, configure, own, seen
):
    configure(own)
    config_key = ARROW_BATCH_BYTES_KEY
    byte_limit_udf = F.udf(lambda _: TaskContext.get().getLocalProperty(config_key))
    assert collect_sorted_tuples(
        materialize_repartitioned(
            spark.range(1).select(byte_limit_udf("id").alias("bytes"))
        )
    ) == [(seen,)]
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == own.get(ARROW_BATCH_BYTES_KEY)


def test_fallback_settings_are_unset_on_error(spark):
    with pytest.raises(ConnectionError), fallback_settings(
        spark, {ARROW_BATCH_BYTES_KEY: "1m"}
    ):
        raise ConnectionError
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
