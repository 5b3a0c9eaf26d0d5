"""Approximate nearest neighbour (ANN) search by inner product, using an index of learned partitions.

A :class:`~firmvalue.llm.router.PartitionRouter` assigns each row to its most probable partition and routes each query
to several partitions, whose rows are ranked exactly. The number of probes needed depends on how clustered the data is,
so it is tuned by measuring recall.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue.llm.arrays import sizes_to_offsets, to_list_array, make_chunked_udf
from firmvalue.llm.frames import store
from firmvalue.llm.router import PartitionRouter
from firmvalue.llm.vectors import (
    CELL_ROWS,
    top_k_matches,
    hash_bucket,
    select_finite_vectors,
    grid_shape,
    to_matrix,
    deduplicate_by_id,
    search_cells,
)
from firmvalue.sources import filesystem

_log = logging.getLogger(__name__)

_MIN_SAMPLE_PER_PARTITION = 32
_SCORES_PER_BATCH = 2**21
# Matrix multiplication may round differently per row, so rows within this tolerance of the k-th score are also rescored.
_ROUNDING_TOLERANCE = 1e-10


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return deduplicate_by_id(
        select_finite_vectors(rows, id_col, vector_col).filter(
            "exists(vector, x -> x != 0)"
        )
    )


def _sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows by id hash. A pre-filter limits the sort to about twice that many rows."""
    unit_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / 2.0**53
    return (
        rows.filter(unit_hash * rows.count() < 2 * size + 20)
        .orderBy(unit_hash, "id")
        .limit(size)
    )


def _rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows for each query from the partitions listed in its ``probes`` column."""
    rows = rows.sort_by("part")
    ids = rows["id"].to_numpy()
    part_ids = rows["part"].to_numpy()
    vectors = to_matrix(rows["vector"])
    unique_part_ids, starts = np.unique(part_ids, return_index=True)
    part_slices = [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(ids)])
    ]
    max_norm = np.linalg.norm(vectors, axis=1).max()
    top_k = min(k, len(ids))
    results = []
    for batch in queries.to_batches(max_chunksize=ceil(_SCORES_PER_BATCH / len(ids))):
        query_ids, query_vectors = batch["id"].to_numpy(), to_matrix(
            batch["vector"], vectors.shape[1]
        )
        probe_query_idx = pc.list_parent_indices(batch["probes"]).to_numpy()
        probe_part_ids = batch["probes"].flatten().to_numpy()
        approx_scores = np.full((len(query_vectors), len(ids)), -np.inf)
        for part_id, part_slice in zip(unique_part_ids, part_slices):
            part_query_idx = probe_query_idx[probe_part_ids == part_id]
            approx_scores[part_query_idx, part_slice] = (
                query_vectors[part_query_idx] @ vectors[part_slice].T
            )
        approx_scores[query_ids[:, None] == ids] = -np.inf
        cutoff = np.partition(approx_scores, -top_k, axis=1)[
            :, -top_k
        ] - _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(query_vectors, axis=1)
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )

        scores = sum(
            query_vectors[query_idx, dim] * vectors[row_idx, dim]
            for dim in range(vectors.shape[1])
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        columns = [
            query_ids[query_idx[top_idx]],
            ids[row_idx[top_idx]],
            scores[top_idx],
            part_ids[row_idx[top_idx]],
        ]
        results.append(
            pa.record_batch(columns, names=["query_id", "vec_id", "score", "part"])
        )
    return pa.Table.from_batches(results)


@dataclass(frozen=True)
class PartitionIndex:
    """An ANN index holding the valid rows with their ``part``, the partition sizes and the trained router.

    Rows and queries are dropped if the id or vector is null, the vector is zero, or a component is null or non-finite.
    Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded.
    """

    rows: DataFrame
    sizes: np.ndarray
    router: PartitionRouter
    id_col: str
    vector_col: str
    cell_rows: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        sample_rows: int = 16_384,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        cell_rows: int = CELL_ROWS,
    ) -> PartitionIndex:
        """Train the router on the driver using at most ``sample_rows`` rows, then index all rows.

        The partition count is about half the square root of the row count, provided the sample is large enough.
        ``cell_rows`` bounds per-task memory regardless of partition skew and does not affect results.
        """
        valid_df = _select_valid_vectors(rows, id_col, vector_col)
        sample = to_matrix(_sample(valid_df, sample_rows, seed).toArrow()["vector"])
        num_partitions = max(
            min(isqrt(valid_df.count()) // 2, len(sample) // _MIN_SAMPLE_PER_PARTITION),
            1,
        )
        router = PartitionRouter.fit(sample, num_partitions, seed)

        def assign_partitions(batch: pa.Array) -> pa.Array:
            return pa.array(
                router.logits(to_matrix(batch, router.dimensions)).argmax(axis=1)
            )

        indexed_df = store(
            valid_df.withColumn(
                "part",
                make_chunked_udf(lambda: assign_partitions, "long")(F.col("vector")),
            )
        )
        counts = dict(indexed_df.groupBy("part").count().collect())
        sizes = np.array([counts.get(part_id, 0) for part_id in range(num_partitions)])
        return cls(indexed_df, sizes, router, id_col, vector_col, cell_rows)

    def save(self, path: str) -> None:
        """Write the index to a new directory for reuse across applications. The metadata file is written last."""
        self.rows.write.parquet(f"{path}/rows")
        settings = {
            "id_col": self.id_col,
            "vector_col": self.vector_col,
            "cell_rows": self.cell_rows,
        }
        metadata = {
            "sizes": self.sizes.tolist(),
            "weights": self.router.weights.tolist(),
            "settings": settings,
        }
        filesystem.write_bytes(
            self.rows.sparkSession, f"{path}/index.json", json.dumps(metadata).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PartitionIndex:
        """Load an index written by :meth:`save`."""
        rows = spark.read.parquet(f"{path}/rows")
        metadata = json.loads(filesystem.read_bytes(spark, f"{path}/index.json"))
        return cls(
            rows,
            np.array(metadata["sizes"]),
            PartitionRouter(np.array(metadata["weights"], np.float32)),
            **metadata["settings"],
        )

    def recall_curve(
        self, queries: DataFrame, k: int, sample_queries: int = 256
    ) -> np.ndarray:
        """Return recall@k when probing 1, 2, 3, ... partitions.

        The ground truth comes from a brute-force search of all rows for at most ``sample_queries`` queries.
        """
        sample_df = _sample(
            _select_valid_vectors(queries, self.id_col, self.vector_col),
            sample_queries,
            seed=-1,
        )
        routed_df = store(
            sample_df.withColumn("probes", self._probes(len(self.sizes), k))
        )
        ground_truth_df = self._search(routed_df, routed_df.count(), k).join(
            routed_df.selectExpr("id AS query_id", "probes"), "query_id"
        )
        hits_by_probe_rank = dict(
            ground_truth_df.groupBy(F.expr("array_position(probes, part)"))
            .count()
            .collect()
        )
        cumulative_hits = np.cumsum(
            [
                hits_by_probe_rank.get(probe_idx + 1, 0)
                for probe_idx in range(len(self.sizes))
            ]
        )
        return (
            cumulative_hits / cumulative_hits[-1]
            if cumulative_hits[-1]
            else np.ones(len(cumulative_hits))
        )

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its ``probes`` most probable partitions.

        More partitions are probed if those hold too few rows. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``
        (the double-precision inner product). Ties are broken by the smaller id. The row with the query's own id is
        excluded; if fewer than ``k`` rows remain, all are returned.
        """
        valid_df = _select_valid_vectors(queries, self.id_col, self.vector_col)
        return self._search(
            valid_df.withColumn("probes", self._probes(probes, k)), valid_df.count(), k
        ).drop("part")

    def _probes(self, probes: int, k: int) -> Column:
        router, sizes = self.router, self.sizes

        def route_queries(batch: pa.Array) -> pa.Array:
            order = np.argsort(
                -router.logits(to_matrix(batch, router.dimensions)),
                axis=1,
                kind="stable",
            )
            rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            probe_mask = (np.arange(len(sizes)) < probes) | (rows_before <= k)
            return to_list_array(
                order[probe_mask], sizes_to_offsets(probe_mask.sum(axis=1))
            )

        return make_chunked_udf(lambda: route_queries, "array<long>")(F.col("vector"))

    def _search(self, routed_df: DataFrame, query_count: int, k: int) -> DataFrame:
        """Search the probed partitions in equal-sized shards: small partitions share a task, large ones are split."""
        if k < 1:
            raise ValueError("k must be positive")
        total_rows = int(self.sizes.sum())
        num_blocks, num_shards = grid_shape(
            routed_df.sparkSession, query_count, total_rows, self.cell_rows
        )
        rows_per_shard = max(ceil(total_rows / num_shards), 1)
        starts = F.lit(sizes_to_offsets(self.sizes))
        sizes = F.lit(np.maximum(self.sizes, 1))

        def get_shard(part_id: Column, offset: Column) -> Column:
            return F.floor((starts[part_id] + offset) / rows_per_shard)

        shard_ranges = F.transform(
            "probes",
            lambda part_id: F.sequence(
                get_shard(part_id, F.lit(0)), get_shard(part_id, sizes[part_id] - 1)
            ),
        )
        matches_df = search_cells(
            routed_df.withColumn(
                "shard", F.explode(F.array_distinct(F.flatten(shard_ranges)))
            ),
            self.rows.withColumn(
                "shard", get_shard(F.col("part"), hash_bucket(sizes[F.col("part")]))
            ),
            num_blocks,
            partial(_rerank, k=k),
            "query_id long, vec_id long, score double, part long",
        )
        return top_k_matches(matches_df, k)


def nearest_neighbours(
    index: PartitionIndex, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Run :meth:`PartitionIndex.search` with the fewest probes whose measured recall reaches ``recall``."""
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    curve = index.recall_curve(queries, k)
    probes = int(np.searchsorted(curve, recall)) + 1
    _log.info(
        "probing %d of %d partitions, for a measured recall of %.3f",
        probes,
        len(curve),
        curve[probes - 1],
    )
    return index.search(queries, k, probes)
