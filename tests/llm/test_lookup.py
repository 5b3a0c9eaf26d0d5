"""Tests for lookups with skewed join keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmvalue.llm.lookup import SkewAwareLookup
from tests.compare import assert_same_rows
from tests.plans import physical_plan


def count_words(df):
    return (
        df.groupBy("word")
        .agg(F.count("*").alias("uses"))
        .withColumn("value", F.col("word") * 2)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id % 500), 7) AS word", "id"
    )
    lookup_df = count_words(df).filter("word IS NULL OR word < 400")
    assert_same_rows(
        SkewAwareLookup(lookup_df, "word").attach(df, how),
        df.join(lookup_df.drop("uses"), "word", how),
    )


def test_splits_identical_hot_key_rows_across_partitions_without_aqe(
    spark, at_scale, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    df = spark.range(60_000, numPartitions=22).selectExpr(
        "IF(id % 3 = 0, 0, id) AS word"
    )
    joined_df = SkewAwareLookup(count_words(df), "word").attach(df, hashed=True)
    partition_sizes = dict(joined_df.groupBy(F.spark_partition_id()).count().collect())
    assert (
        sum(partition_sizes.values()) == 60_000 and max(partition_sizes.values()) < 8000
    )


def test_uniform_keys_are_not_salted(spark, at_scale):
    df = spark.range(1000).toDF("word")
    assert "salt" not in physical_plan(
        SkewAwareLookup(count_words(df), "word").attach(df)
    )


def test_empty_lookup_returns_no_matches(spark):
    df = spark.range(3).toDF("word")
    empty_lookup = SkewAwareLookup(count_words(df.limit(0)), "word")
    assert empty_lookup.is_empty and sorted(
        empty_lookup.attach(df, "left").collect()
    ) == [(0, None), (1, None), (2, None)]
