"""Tests for column expressions, regex translation and ranking operators."""

from __future__ import annotations

import math
import random
from contextlib import suppress
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmvalue.functions.aggregates import min_row, precise_sum
from firmvalue.functions.numbers import industry_group, to_significant_digits
from firmvalue.functions.patterns import to_java_pattern
from firmvalue.functions.periods import month_after
from firmvalue.functions.text import parse_date, parse_finite_number, tidy_text
from firmvalue.operators import ranking
from firmvalue.operators.ranking import number_rows, rank_from_both_ends
from tests.compare import assert_same_rows
from tests.tables import make_dataframe


def assert_maps(spark, dtype, expression, cases):
    df = make_dataframe(spark, {"value": dtype}, [(value,) for value in cases])
    assert dict(df.select("value", expression).collect()) == cases


def test_tidy_text(spark):
    cases = {
        " \t a \tb\t ": "a \tb",
        " NA ": None,
        "\t": None,
        "": None,
        None: None,
        "na": "na",
        "\nx": "\nx",
    }
    assert_maps(spark, "string", tidy_text("value"), cases)


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    invalid = [
        "20190231",
        "2019-13-01",
        "2019-1-5",
        "2019",
        "31/01/2019",
        "2019-01-31T00",
        "0000-01-01",
        None,
    ]
    cases = {
        "2020-02-29": date(2020, 2, 29),
        "20190131": date(2019, 1, 31),
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, "string", parse_date(F.col("value")), cases)


def test_parse_finite_number_accepts_only_finite_decimal_numbers(spark):
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "1,000.5",
        "1d",
        "0x1p3",
        "#VALUE",
        ".",
        None,
    ]
    cases = {"4.5e7": 4.5e7, "-.5": -0.5, "+3.": 3.0, **dict.fromkeys(invalid)}
    assert_maps(spark, "string", parse_finite_number(F.col("value")), cases)


def test_industry_group_and_month_after(spark):
    assert_maps(
        spark,
        "int",
        industry_group("value"),
        {35209999: 3520, 5: 0, -1: -1, None: None},
    )
    assert_maps(spark, "int", month_after("value"), {201811: 201812, 201812: 201901})


def test_significant_digits(spark):
    cases = {0.1 + 0.2: 0.3, 0.99999999999999: 1.0, 123456.7890123456: 123456.789012}
    assert_maps(spark, "double", to_significant_digits(F.col("value"), 12), cases)


@pytest.mark.parametrize("partitions", [1, 7])
def test_precise_sum_avoids_cancellation_error_in_any_order(spark, partitions):
    rng = random.Random(1)
    large_values = [rng.uniform(1, 1e5) for _ in range(2000)]
    values = [*large_values, 0.1, *(-value for value in large_values)]
    df = make_dataframe(
        spark, "value double", [(value,) for value in values]
    ).repartition(partitions)
    assert df.agg(precise_sum("value")).first()[0] == math.fsum(values) == 0.1


def test_min_row_orders_nulls_last(spark):
    df = make_dataframe(spark, "rank int, name string", [(2, "a"), (1, None), (1, "z")])
    assert df.agg(min_row("rank", nullable=("name",))).first()[0].name == "z"


@pytest.mark.parametrize(
    ("search_text", "matches", "misses"),
    [
        ("É", "café", "cafe"),
        ("[[:digit:]]", "3m", "tig"),
        ("^[[:alpha:]]+$", "Île", "a1"),
        ("[^[:space:]a-c]", "d", "A b"),
        ("[]x]", "]", "["),
        (r"[\d]", "\\", "1"),
        ("[a&&b]", "&", "c"),
        ("[a-]", "-", "b"),
        ("^(ab){2,3}$", "ABab", "ab"),
        ("^a++a$", "aa", "a"),
        (r"\<co\>", "a co ltd", "corp"),
        (r"s\.a", "s.a", "sea"),
        ("inc$", "x inc", "inc\n"),
        ("a)", "(a)", "a"),
        ("[[=a=]]", "A", "=]"),
        ("[[.-.]]", "a-b", ".]"),
        ("[[.].][.a.]-[.c.]]", "b]", "d"),
        ("^.{1,256}$", "x" * 256, "x" * 257),
        ("^a{2,2147483647}$", "aaa", "a"),
        (r"(l)\1", "Lloyds", "l1"),
        (r"^((.).)* \2", "Bora rum", "Bora brewing"),
        (r"(a)\10", "aa0", "aa"),
        (r"^(.).* \1", "😀 😀", "😀 a"),
    ],
)
def test_to_java_pattern_preserves_posix_semantics(spark, search_text, matches, misses):
    assert_maps(
        spark,
        "string",
        F.col("value").rlike(to_java_pattern(search_text)),
        {matches: True, misses: False},
    )


@pytest.mark.parametrize(
    "search_text",
    [
        *r"(a [a [] *a a|+ (?i)a [z-a] [[:no:]] a{3,1} a{2147483648} [[.ab.]] [[=a] \1 (a\1) (a)\2".split(),
        "a\\",
    ],
)
def test_invalid_patterns_are_rejected(search_text):
    with pytest.raises(ValueError):
        to_java_pattern(search_text)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab1é²[]^$-\\(){},|*+?.:=&<Q ", max_size=8), min_size=100, max_size=100
    )
)
def test_accepted_patterns_compile_in_spark(spark, search_texts):
    patterns = []
    for search_text in search_texts:
        with suppress(ValueError):
            patterns.append((to_java_pattern(search_text),))
    assert len(
        make_dataframe(spark, "pattern string", patterns)
        .selectExpr("'ab 1' RLIKE pattern")
        .collect()
    ) == len(patterns)


@pytest.fixture
def lopsided(spark):
    """Return skewed data: most rows share one group, about half share one value, and one group key is null."""
    rng = random.Random(2)
    groups = ["giant"] * 6 + ["small", None]
    rows = [
        (rng.choice(groups), n, float(rng.choice([0, rng.randint(-40, 40)])))
        for n in range(900)
    ]
    return make_dataframe(spark, "kind string, id int, xval double", rows)


def test_number_rows_matches_window_functions(lopsided, at_scale):
    numbered_df = number_rows(lopsided, ["kind"], [F.desc("xval"), "id"], amount="xval")
    window_spec = "PARTITION BY kind ORDER BY xval DESC, id"
    expected_df = lopsided.selectExpr(
        "*",
        f"bigint(row_number() OVER ({window_spec})) AS place",
        "count(*) OVER (PARTITION BY kind) AS group_size",
        f"sum(xval) OVER ({window_spec}) AS running_total",
        "sum(xval) OVER (PARTITION BY kind) AS group_total",
    )
    assert_same_rows(numbered_df, expected_df)


def test_number_rows_distributes_skewed_data_across_partitions(lopsided, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_sizes_df = (
        number_rows(lopsided, ["kind"], ["xval", "id"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 900 / 5


@pytest.mark.parametrize("depth", [1, 30, 5000])
def test_rank_from_both_ends_matches_window_functions(lopsided, at_scale, depth):
    df = lopsided.dropna()
    rank_exprs = [
        f"bigint(rank() OVER (PARTITION BY kind ORDER BY xval {direction}))"
        for direction in ("DESC", "ASC")
    ]
    ranked_df = df.selectExpr(
        "*",
        f"IF({rank_exprs[0]} <= {depth}, {rank_exprs[0]}, NULL) AS top_place",
        f"IF({rank_exprs[1]} <= {depth}, {rank_exprs[1]}, NULL) AS bottom_place",
    )
    expected_df = ranked_df.dropna(how="all", subset=["top_place", "bottom_place"])
    assert_same_rows(rank_from_both_ends(df, ["kind"], depth), expected_df)


@pytest.mark.parametrize("giant_depth", [30, 450, 2**30])
def test_add_cutoffs_uses_per_group_depth(lopsided, at_scale, monkeypatch, giant_depth):
    monkeypatch.setattr(ranking, "_DEPTH_THINNED_BY_SPARK", 100)
    df = lopsided.dropna().withColumn(
        "depth", F.expr(f"IF(kind = 'giant', {giant_depth}, 3)")
    )
    expected = set()
    for kind, group in df.toPandas().groupby("kind"):
        values = sorted(group["xval"])
        depth = min(group["depth"].max(), len(group))
        expected.add((kind, len(values), values[-depth], values[depth - 1]))
    cutoffs_df = ranking.add_cutoffs(df, ["kind"], giant_depth)
    assert (
        set(cutoffs_df.select("kind", "group_size", "top_cut", "bottom_cut").collect())
        == expected
    )


def test_rank_range_for_ties_matches_window_functions(lopsided, at_scale):
    over = "OVER (PARTITION BY kind ORDER BY xval DESC)"
    expected_df = lopsided.selectExpr(
        "*", f"bigint(rank() {over}) AS first_place", f"count(*) {over} AS last_place"
    )
    assert_same_rows(
        ranking.add_rank_range(lopsided, ["kind"], "xval", "id"), expected_df
    )
