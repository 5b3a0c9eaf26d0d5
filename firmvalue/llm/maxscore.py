"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

A term is a (dimension, sign) pair, and its postings are the rows whose component in that dimension has that sign. Only
terms that match the query's signs can raise a score, each by at most a known upper bound. Once a top-k threshold is
set, the terms whose combined bounds cannot exceed it are non-essential. Candidates come only from the postings of
essential terms, and are probed for non-essential terms only while they can still exceed the threshold.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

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

# Search each shard in geometrically growing segments, so the pruning threshold rises early and cheaply.
_FIRST_SEGMENT_ROWS, _SEGMENT_GROWTH = 512, 32


class IndexSegment:
    """An inverted index over part of a shard, with negative and positive postings (rows, magnitudes) per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self._columns = np.ascontiguousarray(vectors.T)
        self._postings = [
            [
                (rows, np.abs(column[rows]))
                for rows in (np.flatnonzero(column < 0), np.flatnonzero(column > 0))
            ]
            for column in self._columns
        ]
        self._least = vectors.min(axis=0, initial=0)
        self._greatest = vectors.max(axis=0, initial=0)

    def beating(
        self, query: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the rows that score above ``threshold``."""
        upper_bounds = np.maximum(query * self._least, query * self._greatest)
        terms = sorted(
            np.flatnonzero(query).tolist(), key=upper_bounds.tolist().__getitem__
        )
        weights = query.tolist()
        # Entry i is the maximum total contribution of the i terms with the lowest upper bounds.
        cumulative_bounds = [0, *accumulate(upper_bounds[terms].tolist())]
        num_non_essential = sum(total <= threshold for total in cumulative_bounds[1:])

        gains, losses = np.zeros((2, len(self.ids)), np.int64)
        for term in terms[num_non_essential:]:
            is_positive = weights[term] > 0
            for totals, sign in ((gains, is_positive), (losses, not is_positive)):
                rows, magnitudes = self._postings[term][sign]
                np.add.at(totals, rows, magnitudes * abs(weights[term]))
        # With a negative threshold, even a row that matches none of the terms can qualify.
        rows = np.flatnonzero(gains) if threshold >= 0 else np.arange(len(self.ids))
        scores = (gains - losses)[rows]

        for remaining in range(num_non_essential, 0, -1):
            competitive = np.flatnonzero(
                scores > threshold - cumulative_bounds[remaining]
            )
            rows = rows[competitive]
            term = terms[remaining - 1]
            scores = scores[competitive] + self._columns[term][rows] * weights[term]
            if not len(rows):
                break
        return self.ids[rows[scores > threshold]], scores[scores > threshold]


def _quantise(queries: pa.Table, rows: pa.Table, scale: float) -> list[np.ndarray]:
    corpus_vectors = to_matrix(rows["vector"])
    matrices = [
        np.floor(scale * matrix)
        for matrix in (
            to_matrix(queries["vector"], corpus_vectors.shape[1]),
            corpus_vectors,
        )
    ]
    # By Cauchy-Schwarz, no full or partial score exceeds the product of the two vectors' norms.
    if (
        np.prod([np.linalg.norm(matrix, axis=1).max(initial=1) for matrix in matrices])
        >= 2**63
    ):
        raise OverflowError(
            f"some vectors are too long for 64-bit scores at the scale {scale}; choose a smaller one"
        )
    return [matrix.astype(np.int64) for matrix in matrices]


def _search_shard(queries: pa.Table, rows: pa.Table, k: int, scale: float) -> pa.Table:
    # Sort by id to break ties: a later row must score strictly higher to displace an earlier one.
    rows = rows.sort_by("id")
    ids, (query_vectors, corpus_vectors) = rows["id"].to_numpy(), _quantise(
        queries, rows, scale
    )
    segments, start, stop = [], 0, _FIRST_SEGMENT_ROWS
    while start < len(ids):
        segments.append(IndexSegment(ids[start:stop], corpus_vectors[start:stop]))
        start, stop = stop, stop * _SEGMENT_GROWTH

    results = []
    for query_id, query in zip(queries["id"].to_pylist(), query_vectors):
        top_k = np.empty((2, 0), np.int64)
        for segment in segments:
            threshold = int(top_k[1, -1]) if top_k.shape[1] == k else -np.inf
            candidates = np.stack(segment.beating(query, threshold))
            top_k = np.hstack([top_k, candidates[:, candidates[0] != query_id]])
            top_k = top_k[:, np.argsort(-top_k[1], kind="stable")[:k]]
        results.append(np.vstack([np.full(top_k.shape[1], query_id), top_k]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    scale: float = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return the top ``k`` rows by inner product for each query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component ``x`` is quantized to the integer ``floor(scale * x)``. Scores may be negative, and ties go to the
    smaller id. The row with the query's own id is excluded; if fewer than ``k`` others remain, all are returned.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Rows are deduplicated by id,
    keeping the greatest vector. Shorter vectors are zero-padded. ``cell_rows`` limits the memory per task and does not
    affect the result. If scores could overflow a long, the search fails rather than return an incorrect ranking.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_df, corpus_df = (
        deduplicate_by_id(select_finite_vectors(df, id_col, vector_col))
        for df in (queries, rows)
    )
    num_blocks, num_shards = grid_shape(
        rows.sparkSession, query_df.count(), corpus_df.count(), cell_rows
    )
    matches = search_cells(
        query_df.selectExpr("*", f"explode(sequence(0L, {num_shards - 1:d})) AS shard"),
        corpus_df.withColumn("shard", hash_bucket(num_shards)),
        num_blocks,
        partial(_search_shard, k=k, scale=scale),
        "query_id long, vec_id long, score long",
    )
    return top_k_matches(matches, k)
