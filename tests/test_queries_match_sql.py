"""Tests that each query with a reference SQL implementation returns the same rows as that SQL."""

from __future__ import annotations

import re

import pytest

from firmvalue import Folder
from firmvalue.queries import catalogue, sql
from tests.compare import assert_same_rows
from tests.plans import physical_plan, recorded_plans
from tests.tables import run_reference_sql
from tests.unruly import write_dirty_market_data

QUERIES_WITH_SQL = [name for name in catalogue() if name in sql.names()]
# Cross joins and row-at-a-time Python UDFs.
FORBIDDEN_PLAN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def unruly(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("unruly")
    write_dirty_market_data(folder, seed=2)
    return Folder(spark, str(folder))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample, name):
    expected = run_reference_sql(name, sample)
    assert expected.num_rows > 0
    with recorded_plans() as plans:
        result_df = catalogue()[name](spark, sample.path)
    assert_same_rows(result_df, expected)
    assert not any(
        FORBIDDEN_PLAN_OPERATORS.search(plan)
        for plan in [*plans, physical_plan(result_df)]
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_large_input_plan_matches_reference_sql_on_dirty_data(
    spark, unruly, at_scale, name
):
    assert_same_rows(
        catalogue()[name](spark, unruly.path), run_reference_sql(name, unruly)
    )


def test_standings_match_reference_sql_filtered_by_python_regex(spark, sample):
    ranked = run_reference_sql("ranked_names", sample)
    standings = catalogue()["company_standings"](spark, sample.path).toArrow()
    for search_text in ("", r"(l)\1", r"^(.).* \1"):
        match_mask = [
            bool(re.search(search_text, name or "", re.IGNORECASE))
            for name in ranked["name"].to_pylist()
        ]
        actual = standings.filter(
            [text == search_text for text in standings["search_text"].to_pylist()]
        )
        assert_same_rows(actual.drop("search_text"), ranked.filter(match_mask))
