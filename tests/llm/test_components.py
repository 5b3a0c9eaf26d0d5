"""Tests for connected components and the bucket tiling that bounds task size."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from firmvalue.llm import buckets
from firmvalue.llm.arrays import rebatch_by_group
from firmvalue.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpus import components, table


def test_connects_chains_stars_and_random_edges_across_partitions(spark, at_scale):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**40), 2**40), 900)
    edges = [*pairwise(nodes[:300]), *((nodes[300], leaf) for leaf in nodes[301:600])]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(150)]
    actual = connected_components(
        table(spark, EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges * 2])
    )
    expected = components(nodes, edges)
    assert sorted(actual.collect()) == sorted(
        (node, min(members)) for node, members in expected.items() if len(members) > 1
    )


def test_handles_partitions_exceeding_edge_batch_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng, nodes = random.Random(2), range(60)
    edges = [tuple(sorted(rng.sample(nodes, 2), reverse=True)) for _ in range(50)]
    actual = connected_components(table(spark, EDGE_SCHEMA, edges), run_links=20)
    expected = components(nodes, edges)
    assert sorted(actual.collect()) == sorted(
        (node, min(members)) for node, members in expected.items() if len(members) > 1
    )


def test_rebatch_splits_only_at_group_boundaries():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2, 2], [3, 4], [5])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(iter(batches), "key", 3)
    ] == [
        [1, 1, 1],
        [2, 2, 2, 3],
        [4, 5],
    ]


def test_empty_graph_has_no_components(spark):
    assert connected_components(table(spark, EDGE_SCHEMA, [])).collect() == []


def test_tiles_are_bounded_and_cover_all_cross_component_pairs(spark):
    members = spark.range(300).selectExpr(
        "id AS node", "0L AS bucket", "IF(id < 200, 0, id) AS component"
    )
    tiles = defaultdict(list)
    for row in buckets.assign_cross_component_tiles(members, tile_rows=60).collect():
        tiles[row.tile].append(row.node)
    covered_pairs = {
        pair for nodes in tiles.values() for pair in combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {
        pair for pair in combinations(range(300), 2) if pair[1] >= 200
    }
    assert all(len(nodes) < 90 and max(nodes) >= 200 for nodes in tiles.values())


def test_connects_skewed_duplicate_cluster_with_linear_shuffle_volume(
    spark, monkeypatch
):
    def link_to_original(batch, tile_ends, union_find):
        for original in np.flatnonzero(batch["node"].to_numpy() == 7):
            tile_members = np.flatnonzero(tile_ends == tile_ends[original])
            union_find.unite(tile_members, np.full(len(tile_members), original))

    shuffle_row_counts = []
    original_spread = buckets.spread
    monkeypatch.setattr(
        buckets,
        "spread",
        lambda df, key: shuffle_row_counts.append(df.count())
        or original_spread(df, key),
    )
    members = spark.range(9000).selectExpr(
        "id AS node", "IF(id < 3000, 0, id) AS bucket", "int(id = 7) AS copies"
    )
    actual = connected_components(
        buckets.link_within_buckets(members, link_to_original, tile_rows=20)
    )
    assert sorted(actual.collect()) == [(node, 0) for node in range(3000)]
    assert sum(shuffle_row_counts) < 6000 + 3 * 3000
