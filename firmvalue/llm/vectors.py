"""Shared vector search helpers: input cleaning, grid partitioning into bounded cells, and top-k merging.

A search partitions the corpus into shards and the queries into blocks. Each task processes one cell (a shard and a
block), so neither side is broadcast or fully loaded into memory, and emits only each query's top matches in that shard.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmvalue.llm.frames import store
from firmvalue.parallel import spread

# Approximate maximum number of rows per shard and of queries per block.
CELL_ROWS = 2**16
# Below this shard size, the fixed per-query overhead outweighs the computation.
_SMALL_SHARD_ROWS = 2**14


def select_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null or any component is null, NaN or infinite."""
    # Keep single-precision vectors as floats to halve the data transferred. Tasks upcast them to double.
    dtype = (
        "array<float>"
        if df.select(vector_col).dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(dtype).alias("vector"),
    )
    return vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the lexicographically largest vector, and materialize the result."""
    return store(vectors.groupBy("id").agg(F.max("vector").alias("vector")))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as float64 matrix rows, zero-padded or truncated to ``width`` (default: the longest vector)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def grid_shape(
    spark: SparkSession, num_queries: int, num_rows: int, cell_rows: int
) -> tuple[int, int]:
    """Return ``(num_blocks, num_shards)``, chosen to limit the cell size and give every task a cell.

    Each query block replicates the whole corpus, so blocks beyond those the size limit requires are added only to use
    tasks that would otherwise be idle.
    """
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        ceil(num_rows / cell_rows),
        min(num_tasks, ceil(num_rows / _SMALL_SHARD_ROWS)),
        ceil(sqrt(num_tasks)),
    )
    return max(ceil(num_queries / cell_rows), num_tasks // num_shards, 1), num_shards


def hash_bucket(num_buckets: Column | int) -> Column:
    """Assign each row to one of ``num_buckets`` buckets by hashing its ``id``."""
    return F.pmod(F.xxhash64("id"), F.lit(num_buckets))


def search_cells(
    queries: DataFrame,
    corpus: DataFrame,
    num_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block of a shard's ``queries`` with all ``corpus`` rows of that shard and apply ``search_fn``."""
    query_blocks = queries.withColumn("block", hash_bucket(num_blocks))
    replicated = corpus.withColumn(
        "block", F.expr(f"explode(sequence(0L, {num_blocks - 1:d}))")
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    sides = (
        spread(df.toDF(*df.columns), "shard", "block").groupBy("shard", "block")
        for df in (query_blocks, replicated)
    )

    def search_unless_empty(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_fn(block, shard) if len(block) and len(shard) else pa.table({})

    return next(sides).cogroup(next(sides)).applyInArrow(search_unless_empty, schema)


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches across shards, ranked from 1 by descending score, then by ``vec_id``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), *matches.columns[1:]).filter(
        F.col("rank") <= k
    )
