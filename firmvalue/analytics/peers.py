"""Find each company's closest peers in its country and industry by excess return correlation.

Results are exact, so every pair in a group is scored, but the pairs are never materialized as rows. Each group is split
into blocks of bounded size. Each task scores one pair of blocks (a tile) with a few matrix products and emits only the
top-k peers per company. A skewed group is therefore spread across many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmvalue.functions.aggregates import latest_values
from firmvalue.functions.numbers import industry_group
from firmvalue.parallel import register_pickle_by_value, spread
from firmvalue.sources.workspace import broadcast_if_small, checkpoint

register_pickle_by_value(__name__)

_PEER_GROUP_COLUMNS = ["loc", "industry"]
# Large blocks reduce row replication in the shuffle; scoring them in batches keeps task memory low.
_ROWS_AT_ONCE = 400
# Correlations equal to this many decimals are treated as ties; further digits depend on summation order.
_TIE_DECIMALS = 12
# A variance below this fraction of its sum of squares suffers catastrophic cancellation and is recomputed directly.
_CANCELLATION_THRESHOLD = 1e-4
_CANDIDATE_SCHEMA = pa.schema(
    {
        "gvkey": "string",
        "peer_gvkey": "string",
        "n_months": "int64",
        "correlation": "double",
        "score": "double",
    }
)


def _build_return_matrix(companies: pa.Table) -> np.ndarray:
    """Pivot returns into a matrix with one row per company and one column per observed month; NaN where missing."""
    months = companies["months"].combine_chunks()
    returns = companies["returns"].combine_chunks()
    distinct_months, col_indices = np.unique(
        months.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.full((len(companies), len(distinct_months)), np.nan)
    matrix[months.value_parent_indices().to_numpy(), col_indices] = (
        returns.flatten().to_numpy(zero_copy_only=False)
    )
    return matrix


def _direct_correlations(series: np.ndarray, peer_series: np.ndarray) -> np.ndarray:
    """Correlate a series with each peer, centring on their overlapping months; NaN if either is constant there."""
    pairs = np.where(
        np.isnan(series + peer_series), np.nan, np.broadcast_arrays(series, peer_series)
    )
    has_variance = (np.nanmin(pairs, axis=2) < np.nanmax(pairs, axis=2)).all(axis=0)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    return (x * y).sum(axis=1) / np.where(
        has_variance, np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1)), np.nan
    )


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_months: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping month count and the correlation over those months (or NaN) for each left-right pair."""
    mask_x, mask_y = (~np.isnan(matrix) * 1.0 for matrix in (left, right))
    x, y = (
        np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        for matrix in (left, right)
    )
    n_months = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sxx = sum_sq_x - sum_x**2 / n_months
        syy = sum_sq_y - sum_y**2 / n_months
        correlation = (x @ y.T - sum_x * sum_y / n_months) / np.sqrt(sxx * syy)
    has_min_months = n_months >= min_months
    is_unstable = has_min_months & (
        (sxx <= _CANCELLATION_THRESHOLD * sum_sq_x)
        | (syy <= _CANCELLATION_THRESHOLD * sum_sq_y)
    )
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        correlation[row, is_unstable[row]] = _direct_correlations(
            left[row], right[is_unstable[row]]
        )
    return n_months, np.where(has_min_months, np.clip(correlation, -1, 1), np.nan)


def _select_top_peers(
    ids: np.ndarray,
    peer_ids: np.ndarray,
    n_months: np.ndarray,
    correlation: np.ndarray,
    count: int,
) -> pa.Table:
    """Select the top ``count`` peers for each row. ``peer_ids`` must be sorted so that ties go to the smallest id."""
    scores = np.where(np.isnan(correlation), -np.inf, correlation.round(_TIE_DECIMALS))
    top_peers = [_CANDIDATE_SCHEMA.empty_table()]
    for _ in range(min(count, len(peer_ids))):
        best_cols = scores.argmax(axis=1)
        valid_rows = np.flatnonzero(np.isfinite(scores[np.arange(len(ids)), best_cols]))
        indices = valid_rows, best_cols[valid_rows]
        arrays = [
            ids[valid_rows],
            peer_ids[best_cols[valid_rows]],
            n_months[indices],
            correlation[indices],
            scores[indices],
        ]
        top_peers.append(pa.table(arrays, schema=_CANDIDATE_SCHEMA))
        scores[indices] = -np.inf
    return pa.concat_tables(top_peers)


def _score_tile(tile: pa.Table, count: int, min_months: int) -> pa.Table:
    """Return each company's top peer candidates from its ``partner`` block, which may be its own block."""
    tile = tile.sort_by("gvkey")
    ids = tile["gvkey"].to_numpy()
    return_matrix = _build_return_matrix(tile)
    blocks = tile["block"].to_numpy()
    partners = tile["partner"].to_numpy()
    left_rows = np.flatnonzero(blocks <= partners)
    right_rows = np.flatnonzero(blocks >= partners)
    candidates = [_CANDIDATE_SCHEMA.empty_table()]
    for start in range(0, len(left_rows), _ROWS_AT_ONCE):
        batch_rows = left_rows[start : start + _ROWS_AT_ONCE]
        n_months, correlation = _pairwise_correlations(
            return_matrix[batch_rows], return_matrix[right_rows], min_months
        )
        correlation[batch_rows[:, None] == right_rows] = np.nan
        candidates.append(
            _select_top_peers(
                ids[batch_rows], ids[right_rows], n_months, correlation, count
            )
        )
        if blocks[0] != partners[0]:
            candidates.append(
                _select_top_peers(
                    ids[right_rows], ids[batch_rows], n_months.T, correlation.T, count
                )
            )
    return pa.concat_tables(candidates)


def return_peers(
    panel: DataFrame, count: int = 3, min_months: int = 24, block_size: int = 3000
) -> DataFrame:
    """Find each company's top ``count`` peers by ``ler`` correlation over at least ``min_months`` overlapping months.

    Companies are grouped by the country and industry group of their latest month, and excluded if either is null.
    """
    series = checkpoint(
        panel.withColumn("industry", industry_group())
        .groupBy("gvkey")
        .agg(
            *latest_values("month", *_PEER_GROUP_COLUMNS),
            F.expr("collect_list(struct(month, ler)) AS history"),
        )
        .dropna(subset=_PEER_GROUP_COLUMNS)
        .selectExpr(
            "gvkey",
            *_PEER_GROUP_COLUMNS,
            "history.month AS months",
            "history.ler AS returns",
        )
        .where(
            (F.size("months") >= min_months)
            & (F.array_min("returns") < F.array_max("returns"))
        )
    )
    group_sizes = (
        series.groupBy(_PEER_GROUP_COLUMNS)
        .count()
        .where("count > 1")
        .withColumn("blocks", F.ceil(F.col("count") / block_size))
    )
    tiled = (
        series.join(broadcast_if_small(group_sizes), _PEER_GROUP_COLUMNS)
        .selectExpr(
            "*",
            "pmod(xxhash64(gvkey), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) * blocks + greatest(block, partner) AS tile"
        )
    )
    by_tile = spread(tiled, *_PEER_GROUP_COLUMNS, "tile").groupBy(
        *_PEER_GROUP_COLUMNS, "tile"
    )
    candidates = by_tile.applyInArrow(
        lambda tile: _score_tile(tile, count, min_months),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    rank_expr = "row_number() OVER (PARTITION BY gvkey ORDER BY score DESC, peer_gvkey) AS place"
    return candidates.selectExpr(
        "gvkey", rank_expr, "peer_gvkey", "n_months", "correlation"
    ).where(F.col("place") <= count)
