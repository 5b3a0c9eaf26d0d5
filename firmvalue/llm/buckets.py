"""Find edges between similar rows in each bucket, using tiles whose size is bounded regardless of bucket size.

Most buckets fit in one tile. An oversized bucket is usually a group of near duplicates, which a first pass over random
tiles is enough to connect. Only rows left outside the bucket's largest component are then compared with all the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.llm.arrays import rebatch_by_group
from firmvalue.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from firmvalue.llm.frames import store
from firmvalue.llm.lookup import SkewAwareLookup
from firmvalue.parallel import spread

# Takes a batch, the end offset of each row's tile and a UnionFind, and unions the similar rows within each tile.
Linker = Callable[[pa.RecordBatch, np.ndarray, UnionFind], None]


def assign_random_tiles(members: DataFrame, oversized: SkewAwareLookup) -> DataFrame:
    """Assign each row of an ``oversized`` bucket to up to two of its ``tiles``, and its ``hub`` node to all of them."""
    two_salts = "array_distinct(array(pmod(xxhash64(node, 0), tiles), pmod(xxhash64(node, 1), tiles)))"
    salts = f"CASE WHEN node = hub THEN sequence(0, tiles - 1) WHEN node != hub THEN {two_salts} END"
    salted = oversized.attach(members, "left").withColumn(
        "draw", F.explode_outer(F.expr(salts))
    )
    return salted.selectExpr(
        *members.columns, "node AS component", "xxhash64(bucket, draw) AS tile"
    )


def assign_cross_component_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Assign tiles so that any two rows in a bucket share a tile if their ``component`` differs.

    Rows in the bucket's largest component and the remaining rows are hashed into separate blocks. Each pair of blocks
    forms a tile, unless both belong to the largest component.
    """
    block_rows = max(tile_rows // 2, 1)
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    layout = (
        component_sizes.agg(
            F.expr("max(struct(count, component)) AS main"),
            F.expr("sum(count) - max(count) AS outsiders"),
        )
        .filter("outsiders > 0")
        .selectExpr(
            "bucket",
            "main.component AS main",
            f"ceil(main.count / {block_rows}) AS main_blocks",
            f"ceil(outsiders / {block_rows}) AS open_blocks",
            "main.count + outsiders AS uses",
        )
    )
    block_id_sql = "IF(component = main, -1 - pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), open_blocks))"
    return (
        SkewAwareLookup(layout, "bucket")
        .attach(members)
        .withColumn("own", F.expr(block_id_sql))
        .withColumn(
            "other",
            F.expr("explode(sequence(IF(own < 0, 0, -main_blocks), open_blocks - 1))"),
        )
        .filter("other != own")
        .selectExpr(
            *members.columns,
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        )
    )


def _link_tiles(tiled: DataFrame, linker: Linker) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            tiles = batch["tile"].to_numpy()
            union_find = UnionFind(batch["component"].to_numpy())
            linker(batch, np.searchsorted(tiles, tiles, side="right"), union_find)
            yield union_find.links()

    # A total ordering ensures that a retried task produces identical edges, not just equivalent ones.
    ordered = spread(tiled.drop("bucket", "copies"), "tile").sortWithinPartitions(
        "tile", "node"
    )
    return ordered.mapInArrow(find_edges, EDGE_SCHEMA)


def link_within_buckets(
    members: DataFrame, linker: Linker, tile_rows: int
) -> DataFrame:
    """Return edges connecting the rows that ``linker`` matches in each ``bucket``. A tile has fewer edges than rows.

    ``members`` has one row per ``node`` and bucket, with its number of ``copies`` and the columns that ``linker``
    compares. The node with the most copies is the most likely original of the others, so it is the bucket's hub.
    """
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("uses"), F.max_by("node", "copies").alias("hub")
    )
    oversized = SkewAwareLookup(
        buckets.withColumn("tiles", F.ceil(2 * F.col("uses") / tile_rows)).filter(
            "tiles > 2"
        ),
        "bucket",
    )
    edges = _link_tiles(assign_random_tiles(members, oversized), linker)
    if oversized.is_empty:
        return edges
    components = connected_components(edges)
    oversized_members = oversized.attach(members, "left_semi").join(
        components, "node", "left"
    )
    labelled = store(
        oversized_members.withColumn("component", F.coalesce("component", "node"))
    )
    return _link_tiles(assign_cross_component_tiles(labelled, tile_rows), linker).union(
        components.filter("node > component")
    )
