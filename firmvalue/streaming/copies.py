"""Deduplication for streams with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmvalue.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` within each Arrow batch, without state or a shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` across the entire stream.

    Unlike a batch query, a stream would shuffle every duplicate to the single task that holds the key's state, so rows
    are deduplicated map-side first.
    """
    return deduplicate_within_batches(df, key).dropDuplicates(list(key))
