"""Tests for shard assignment using a Feistel permutation."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmvalue.llm import queries
from firmvalue.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import (
    make_documents,
    clashing_columns_preserved,
    with_clashing_columns,
)
from tests.plans import physical_plan, recorded_plans


def assert_shards_balanced_and_contiguous(rows, num_shards):
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row.shard < num_shards for row in rows)


def test_permute_index_is_bijective_for_each_count(spark):
    counts_df = spark.range(1, 150).union(spark.range(10_001, 10_002))
    indices_df = counts_df.selectExpr(
        "id AS count", "explode(sequence(0, id - 1)) AS number"
    )
    permutations = defaultdict(list)
    for count, position in indices_df.select(
        "count", permute_index(F.col("number"), F.col("count"), seed=3)
    ).collect():
        permutations[count].append(position)
    assert len(permutations) == 150 and all(
        sorted(positions) == list(range(count))
        for count, positions in permutations.items()
    )


def test_permute_index_supports_trillions_of_rows(spark):
    count = 3 * 10**12 + 1
    positions = [
        row[0]
        for row in spark.range(1000)
        .select(permute_index(F.col("id"), F.lit(count), seed=0))
        .collect()
    ]
    assert (
        len(set(positions)) == 1000
        and 0 <= min(positions) < 0.01 * count
        and 0.99 * count < max(positions) < count
    )


def test_shuffle_is_pseudorandom_and_depends_only_on_rows_and_seed(spark):
    def collect_slots(df, seed):
        return [
            row.slot for row in assign_shards(df, 1, seed).orderBy("doc_id").collect()
        ]

    df = spark.range(2000).toDF("doc_id")
    baseline = collect_slots(df, seed=1)
    assert baseline == collect_slots(df.repartition(7), seed=1)
    for other_order in (range(2000), np.roll(baseline, 1), collect_slots(df, seed=2)):
        assert abs(np.corrcoef(baseline, other_order)[0, 1]) < 0.1


def test_sample_is_sharded_without_python_udfs(spark, sample):
    with recorded_plans() as plans:
        result = queries.document_shards(spark, sample.path)
    assert not any(
        "Python" in plan or "Arrow" in plan for plan in [*plans, physical_plan(result)]
    )
    rows = result.collect()
    docs = queries.read_table(spark, sample.path, "documents").collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    expected = [
        (row.doc_id, len(row.text.encode()) + 1, zlib.crc32(row.text.encode()), "rows")
        for row in docs
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)


def test_handles_edge_case_rows_skew_and_clashing_columns(spark, at_scale):
    rows = [
        (None, None),
        (None, ""),
        (1, "x" * 3_000_000),
        *[(2, "same")] * 100,
        *((n, "text") for n in range(200)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).withColumns(
        {"shard": F.lit("old"), "map": F.create_map()}
    )
    result = assign_shards(docs, 4)
    assert_shards_balanced_and_contiguous(result.collect(), 4)
    assert result.count() == len(rows) and clashing_columns_preserved(result)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(make_documents(spark, []), 0)


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 2),
        str(tmp_path / "shards"),
        rows_per_file=10,
    )
    (file,) = (tmp_path / "shards" / "shard=1" / "part=1").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(10, 20))
