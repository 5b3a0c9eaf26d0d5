"""Low-overhead shuffles for long, narrow time series.

Every shuffled row carries its own key and serialization overhead, which cost as much as a few numeric columns. To
reduce that, each task packs its rows for a key into one row of arrays, optionally deduplicating them map-side first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmvalue.parallel import (
    balanced_scans,
    fallback_settings,
    register_pickle_by_value,
    spread,
)
from firmvalue.sources.workspace import materialize

register_pickle_by_value(__name__)

# Approximate amount of input that a task buffers at a time.
_CHUNK_BYTES = 16 * 2**20
# The byte limit that Spark treats as unlimited, and the maximum rows per batch that is safe without a byte limit.
_NO_BATCH_BYTE_LIMIT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}
_SAFE_BATCH_ROWS = 100_000


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _dictionary_codes(values: pa.Array) -> pa.Array:
    """Dictionary-encode values, including nulls, as integer codes that are much cheaper to compare than strings."""
    return pc.dictionary_encode(values, null_encoding="encode").indices


def _sort_chunk(
    chunk: pa.RecordBatch, group_cols: Sequence[str], order_cols: Sequence[str]
) -> pa.RecordBatch:
    """Cluster rows by ``group_cols`` and sort by ``order_cols`` in Spark's ascending order (nulls first, NaN last)."""
    keys = {f"code of {name}": _dictionary_codes(chunk[name]) for name in group_cols}
    for name in (name for name in order_cols if name not in group_cols):
        if (
            pa.types.is_floating(chunk[name].type)
            and pc.any(is_nan := pc.is_nan(chunk[name])).as_py()
        ):
            keys[f"{name} is NaN"] = is_nan
        keys[name] = chunk[name]
    sort_order = [(name, "ascending") for name in keys]
    return chunk.take(
        pc.sort_indices(
            pa.record_batch(keys), sort_keys=sort_order, null_placement="at_start"
        )
    )


def _run_starts(chunk: pa.RecordBatch, group_cols: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal values in ``group_cols``."""
    codes = (_dictionary_codes(chunk[name]).to_numpy() for name in group_cols)
    return np.flatnonzero(
        np.any([np.diff(code, prepend=-1) != 0 for code in codes], axis=0)
    )


def _run_maxima(values: pa.Array, starts: np.ndarray) -> pa.Array:
    """Return the ``max`` of each run of doubles or booleans. As in Spark, nulls are ignored and NaN is largest."""
    maxima = np.maximum.reduceat(
        values.cast(pa.float64()).fill_null(-np.inf).to_numpy(), starts
    )
    all_null = np.logical_and.reduceat(
        values.is_null().to_numpy(zero_copy_only=False), starts
    )
    return pa.array(maxima, mask=all_null).cast(values.type)


def _first_row_per_group(
    chunk: pa.RecordBatch, group_cols: Sequence[str], max_cols: Sequence[str]
) -> pa.RecordBatch:
    """Keep the first row of each group in a sorted chunk, replacing each of ``max_cols`` with its group maximum."""
    starts = _run_starts(chunk, group_cols)
    first_values = {
        name: chunk[name].take(starts)
        for name in chunk.schema.names
        if name not in max_cols
    }
    return pa.record_batch(
        first_values | {name: _run_maxima(chunk[name], starts) for name in max_cols}
    )


def _pack_chunk(
    chunk: pa.RecordBatch,
    group_cols: Sequence[str],
    array_cols: Sequence[str],
    max_cols: Sequence[str],
) -> pa.RecordBatch:
    """Pack each group of a sorted chunk into one row, taking the max of ``max_cols`` and collecting ``array_cols``."""
    starts = _run_starts(chunk, group_cols)
    offsets = pa.array(np.append(starts, len(chunk)), pa.int32())
    return pa.record_batch(
        {name: chunk[name].take(starts) for name in group_cols}
        | {name: _run_maxima(chunk[name], starts) for name in max_cols}
        | {name: pa.ListArray.from_arrays(offsets, chunk[name]) for name in array_cols}
    )


def _shuffle_packed(
    df: DataFrame,
    key: Sequence[str],
    group_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Pack rows by ``group_cols`` and shuffle them by ``key``.

    If ``order_cols`` is set, each chunk keeps only its first row per group and value of ``order_cols[0]``.
    """
    scalar_cols = [*group_cols, *max_cols]
    dtypes = dict(df.dtypes)
    array_cols = [name for name in df.columns if name not in scalar_cols]

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            chunk = _sort_chunk(chunk, group_cols, order_cols)
            yield _pack_chunk(
                (
                    _first_row_per_group(chunk, [*group_cols, order_cols[0]], max_cols)
                    if order_cols
                    else chunk
                ),
                group_cols,
                array_cols,
                max_cols,
            )

    fields = [
        *(f"{name} {dtypes[name]}" for name in scalar_cols),
        *(f"{name} array<{dtypes[name]}>" for name in array_cols),
    ]
    return spread(df.mapInArrow(pack_batches, ", ".join(fields)), *key)


def _unpack_rows(
    packed: DataFrame, columns: Sequence[str], scalar_cols: Sequence[str]
) -> DataFrame:
    """Explode packed rows back into individual rows. All ``columns`` except ``scalar_cols`` are arrays."""
    array_cols = [name for name in columns if name not in scalar_cols]
    exploded = packed.selectExpr(
        "*", f"posexplode({array_cols[0]}) AS (place_in_list, list_item)"
    )
    return exploded.selectExpr(
        *(
            f"{name}[place_in_list] AS {name}" if name in array_cols else name
            for name in columns
        )
    )


def _semi_join_packed(
    packed: DataFrame, key: Sequence[str], allowlist: DataFrame
) -> DataFrame:
    """Semi-join packed rows to ``allowlist`` on all of its columns, preserving the partitioning by ``key``."""
    aliased = allowlist.toDF(*(f"admitted_{name}" for name in allowlist.columns))
    # Use BETWEEN for columns outside the partition key, as equality would make them join keys and add a shuffle.
    conditions = (
        f"{name} = {alias}" if name in key else f"{name} BETWEEN {alias} AND {alias}"
        for name, alias in zip(allowlist.columns, aliased.columns)
    )
    return packed.join(aliased, F.expr(" AND ".join(conditions)), "left_semi")


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key``, so that aggregations and windows whose keys include it need no further shuffle."""
    return _unpack_rows(_shuffle_packed(df, key, key), df.columns, key)


def select_first_per_period(
    df: DataFrame,
    key: Sequence[str],
    group_cols: Sequence[str],
    period_col: str,
    order_cols: Sequence[str],
    max_cols: Sequence[str],
    allowlist: DataFrame | None = None,
) -> DataFrame:
    """Keep the first row by ``order_cols`` per group and period, partitioned by ``key`` (a subset of ``group_cols``).

    Each of ``max_cols`` is replaced with its maximum over the whole group. Each input chunk emits one row per group
    and period, so skewed periods are reduced before the shuffle. ``period_col`` must not contain nulls.

    If ``allowlist`` is set, only rows that match it on all of its columns are considered. Those columns must include
    ``key``. The semi-join runs on the packed rows, so they are not shuffled again, whatever the allowlist's size.
    """
    pack_key = list(
        dict.fromkeys(
            [*group_cols, *(allowlist.columns if allowlist is not None else ())]
        )
    )
    packed = _shuffle_packed(df, key, pack_key, [period_col, *order_cols], max_cols)
    if allowlist is not None:
        packed = _semi_join_packed(packed, key, allowlist)
    group_window = Window.partitionBy(*group_cols)
    packed = packed.withColumns(
        {name: F.max(name).over(group_window) for name in max_cols}
    )
    is_first = (
        ~F.lag(period_col)
        .over(group_window.orderBy(period_col, *order_cols))
        .eqNullSafe(F.col(period_col))
    )
    candidates = _unpack_rows(packed, df.columns, [*pack_key, *max_cols])
    return (
        candidates.withColumn("is_first", is_first).filter("is_first").drop("is_first")
    )


def materialize_repartitioned(df: DataFrame) -> DataFrame:
    """:func:`materialize` a DataFrame built on a packed shuffle, limiting Arrow batches by row count only.

    To enforce a byte limit, Spark recomputes the batch size after every row. Narrow rows never approach the limit, and
    the check costs more than reading them. The byte limit still applies if the session sets it explicitly or has no
    safe row limit.
    """
    spark = df.sparkSession
    has_safe_row_limit = (
        0
        < int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        <= _SAFE_BATCH_ROWS
    )
    with balanced_scans(spark), fallback_settings(
        spark, _NO_BATCH_BYTE_LIMIT_CONF if has_safe_row_limit else {}
    ):
        return materialize(df)
