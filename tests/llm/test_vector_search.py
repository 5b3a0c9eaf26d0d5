"""Tests for exact and approximate vector search against a brute-force reference."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from firmvalue.llm import queries, router
from firmvalue.llm.maxscore import IndexSegment, top_inner_products
from firmvalue.llm.neighbours import PartitionIndex, nearest_neighbours
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"
INVALID_ROWS = [
    (None, [1, 1]),
    (10, None),
    (11, [1, None]),
    (12, [np.nan, 1]),
    (13, [-np.inf, 1]),
]


def make_embeddings(spark, vectors):
    return table(spark, SCHEMA, enumerate(np.asarray(vectors, float).tolist()))


def sample_vectors(spark, folder):
    rows = (
        queries.read_table(spark, folder.path, "embeddings").orderBy("vec_id").collect()
    )
    assert [row.vec_id for row in rows] == list(range(len(rows)))
    return np.array([row.embedding for row in rows])


def brute_force_knn(vectors, every, k):
    results = []
    for query_id in range(0, len(vectors), every):
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("threshold", [-np.inf, -40, -1, 0, 15, 60, 10**6])
def test_pruning_keeps_all_rows_above_threshold(threshold):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (400, 12)) * (rng.random((400, 12)) < 0.4)
    segment = IndexSegment(np.arange(400), vectors)
    for query in vectors[:60]:
        ids, scores = segment.beating(query, threshold)
        assert (
            ids.tolist() == np.flatnonzero(vectors @ query > threshold).tolist()
            and (scores == vectors[ids] @ query).all()
        )


def test_exact_search_matches_brute_force(spark, large):
    expected = brute_force_knn(
        np.floor(256 * sample_vectors(spark, large)), every=50, k=5
    )
    assert (
        sorted(queries.quantised_top_matches(spark, large.path).collect()) == expected
    )


def test_exact_search_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample.path}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(queries.QUANTISED_TOP_MATCHES_SQL).to_arrow_table()
    assert_same_rows(queries.quantised_top_matches(spark, sample.path), expected)


def test_reloaded_index_returns_same_neighbours(spark, tmp_path):
    df = make_embeddings(spark, np.random.default_rng(5).normal(size=(400, 6))).toDF(
        "name", "point"
    )
    index = PartitionIndex.build(df, id_col="name", vector_col="point")
    index.save(str(tmp_path))
    assert_same_rows(
        *(
            idx.search(df, 3, probes=2)
            for idx in (PartitionIndex.load(spark, str(tmp_path)), index)
        )
    )


def test_both_searches_break_ties_by_id_on_skewed_data(spark, at_scale):
    vectors = np.random.default_rng(2).choice([-2, -1, 1, 2], (1500, 5))
    vectors[::3] = 2
    df = make_embeddings(spark, vectors)
    query_df = df.filter("vec_id % 10 = 0")
    expected = brute_force_knn(vectors, every=10, k=7)
    assert (
        sorted(top_inner_products(query_df, df, 7, cell_rows=400).collect()) == expected
    )
    index = PartitionIndex.build(df, cell_rows=200)
    assert (
        sorted(index.search(query_df, 7, probes=len(index.sizes)).collect()) == expected
    )


def test_exact_search_handles_edge_case_rows(spark):
    edge_cases = [
        (1, [1.5, -0.5]),
        (2, [-1]),
        (2, [-1]),
        (3, []),
        (4, [0, 0, 9]),
        (4, [1, 0, 9]),
        *INVALID_ROWS,
    ]
    df = with_clashing_columns(table(spark, SCHEMA, edge_cases))
    actual = top_inner_products(df, df, 5).collect()
    assert sorted(row for row in actual if row.query_id == 1) == [
        (1, 1, 4, 1),
        (1, 2, 3, 0),
        (1, 3, 2, -1),
    ]
    assert len(actual) == 4 * 3


def test_approximate_search_meets_recall_target_with_exact_scores(spark, large):
    vectors = sample_vectors(spark, large)
    actual = sorted(queries.embedding_neighbours(spark, large.path).collect())
    expected = brute_force_knn(vectors, 20, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    assert all(
        row.score == (vectors[row.query_id] * vectors[row.vec_id]).cumsum()[-1]
        for row in actual
    )


def test_clustered_vectors_need_few_probes_and_unsampled_rows_are_indexed(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.2 * rng.normal(
        size=(6000, 16)
    )
    df = make_embeddings(spark, vectors)
    index = PartitionIndex.build(df, sample_rows=1500)
    query_df = df.filter("vec_id % 40 = 0")
    measured_recall = recall(
        index.search(query_df, 10, probes=4).collect(), brute_force_knn(vectors, 40, 10)
    )
    assert (
        index.sizes.sum() == 6000 and len(index.sizes) > 30 and measured_recall >= 0.9
    )
    assert index.recall_curve(query_df, 10)[3] == pytest.approx(measured_recall)


def test_graph_partitioning_is_balanced_and_cuts_fewer_edges_than_random():
    rng = np.random.default_rng(4)
    points = router.l2_normalise(rng.normal(size=(1000, 4)))
    graph = router.build_knn_graph(points)
    partition_ids = router.partition_graph(points, graph, 10, rng)
    assert (
        np.bincount(partition_ids).max() <= 105
        and (partition_ids[graph] == partition_ids[:, None]).mean() > 0.65
    )


def test_approximate_search_handles_edge_case_rows(spark):
    edge_cases = [
        (1, [1.5, -0.5]),
        (2, [-1]),
        (2, [-1]),
        (3, [0, 0]),
        (4, [1, 0, 9]),
        (5, []),
        *INVALID_ROWS,
    ]
    df = with_clashing_columns(table(spark, SCHEMA, edge_cases))
    actual = nearest_neighbours(PartitionIndex.build(df), df, 5).collect()
    assert sorted(row for row in actual if row.query_id == 1) == [
        (1, 1, 4, 1.5),
        (1, 2, 2, -1.5),
    ]
    assert len(actual) == 3 * 2


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    rows = table(spark, SCHEMA, rows)
    assert top_inner_products(rows, rows, 3).collect() == []
    assert nearest_neighbours(PartitionIndex.build(rows), rows, 3).collect() == []
