"""Tests for source mixing with pivotal rounding."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from firmvalue.llm import queries
from firmvalue.llm.mixing import Mixture, mix_sources, plan_mixture
from tests.compare import assert_same_rows
from tests.llm.corpus import clashing_columns_preserved, table, with_clashing_columns
from tests.plans import physical_plan, recorded_plans

SCHEMA = "doc_id long, text string, source string"


def make_sized_documents(spark, sources_and_sizes):
    return table(
        spark,
        SCHEMA,
        [
            (n, "w " * size, source)
            for n, (source, size) in enumerate(sources_and_sizes)
        ],
    )


def assert_near_targets(plan):
    for _, group in plan.groupby("source", dropna=False):
        target = group["target"].iloc[0]
        rate = group["target"] / group["source_size"]
        assert (
            abs((group["size"] * group["copies"]).sum() - target)
            <= group["size"].max() / 2 + 1e-6
        )
        assert ((group["copies"] - rate).abs() < 1).all()


def test_sample_mixture_meets_sql_targets_without_python_udfs(spark, sample):
    with recorded_plans() as plans:
        result = queries.source_mixture(spark, sample.path)
    assert not any(
        "Python" in plan or "Arrow" in plan for plan in [*plans, physical_plan(result)]
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{sample.path}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.MIXTURE_TARGETS_SQL).to_arrow_table()
    assert_same_rows(result.select(expected.column_names), expected)
    assert_near_targets(result.toPandas())


def test_excess_from_capped_sources_is_redistributed(spark):
    # 'B' would get 5/13 of the 1,000 words but is capped at 30. Redistributing the excess pushes 'a'
    # from 154 past its cap of 210, so the remaining 760 words are split 1:5.
    plan = plan_mixture(
        make_sized_documents(spark, [("B", 10), ("a", 70), ("é", 520), (None, 400)]),
        Mixture((5, 2, 1)),
    )
    targets = dict(plan.select("source", "target").collect())
    assert targets == pytest.approx(
        {"B": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    )


def test_deep_tree_preserves_probabilities_and_totals_regardless_of_partitioning(
    spark, at_scale
):
    rng = random.Random(7)
    docs = make_sized_documents(
        spark, [("hot" if n % 3 else "cold", rng.choice([1, 30])) for n in range(6000)]
    )
    config = Mixture({"hot": 1, "cold": 4}, fan_in=16)
    plan = plan_mixture(docs, config).toArrow()
    assert_same_rows(plan_mixture(docs.repartition(5), config), plan)
    assert_near_targets(plan.to_pandas())
    for _, group in plan.to_pandas().groupby(["source", "size"]):
        assert group["copies"].mean() == pytest.approx(
            (group["target"] / group["source_size"]).mean(), abs=0.04
        )


def test_mix_sources_replicates_edge_case_rows_as_planned(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z", None),
        (None, "z", "a"),
    ]
    rows += [(4, "long " * 500_000, "unwanted"), (5, "", "wordless")]
    docs = with_clashing_columns(table(spark, SCHEMA, rows))
    config = Mixture({"a": 1, None: 1, "wordless": 1})
    assert sorted(row.copies for row in plan_mixture(docs, config).collect()) == [
        0,
        0,
        0,
        0,
        3,
        3,
        3,
        3,
    ]
    mixed_df = mix_sources(docs, config)
    assert Counter(row[:3] for row in mixed_df.collect()) == {
        rows[2]: 6,
        rows[4]: 3,
        rows[5]: 3,
    }
    assert clashing_columns_preserved(mixed_df)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_yields_zero_copies(spark, rows):
    plan = plan_mixture(table(spark, SCHEMA, rows), Mixture((1,)))
    assert plan.select("target", "copies").collect() == [(0, 0)] * len(rows)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        Mixture({"a": -1})
