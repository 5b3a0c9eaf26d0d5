"""General-purpose DataFrame operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue.parallel import spread
from firmvalue.sources.workspace import store_join_side

# Maximum number of copies of a row generated by a single explode.
_COPIES_PER_CHUNK = 100_000
# Maximum Bloom filter size in 64-bit words. It is independent of the key count, so the filter is safe to broadcast.
_BLOOM_FILTER_WORDS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _bloom_word_and_mask(key_cols: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and its three-bit mask within that word."""
    key_hash = f"xxhash64({', '.join(key_cols)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return F.expr(f"{key_hash} & {_BLOOM_FILTER_WORDS - 1}"), F.expr(mask)


def sift(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches using a Bloom filter on all columns of ``keys``.

    ``df`` is not shuffled, and only the possible matches need to be joined to ``keys``. The false positive rate grows
    with the number of keys.
    """
    if df.select(keys.columns).dtypes != keys.dtypes:
        # Skip the filter, as equal numbers of different types hash differently.
        return df, df.limit(0)
    word_index, mask = _bloom_word_and_mask(keys.columns)
    bloom_filter = keys.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    joined = df.join(
        F.broadcast(bloom_filter), word_index == F.col("sieve_word"), "left"
    )
    may_match = mask.bitwiseAND(F.bitwise_not(F.zeroifnull("sieve_bits"))) == 0
    return joined.filter(may_match).select(df.columns), joined.filter(
        ~may_match
    ).select(df.columns)


def _join_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Spark skips skew join optimization if a downstream aggregation could reuse the join's partitioning. Joining on a
    # struct of the key prevents that reuse, so the aggregation gets its own shuffle, with a map-side combine before it.
    join_key = F.struct(*keys.columns)
    distinct_keys, is_small = store_join_side(
        keys.select(join_key.alias("listed")).distinct()
    )
    if is_small:
        return df.join(distinct_keys, join_key == F.col("listed"), how)
    candidates, unmatched = sift(df, distinct_keys.select("listed.*"))
    joined = candidates.join(distinct_keys, join_key == F.col("listed"), how)
    return joined.union(unmatched) if how == "left_anti" else joined


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi-join ``df`` to ``keys`` on all columns of ``keys``. Safe for heavily skewed keys.

    If ``keys`` is too large to broadcast, only the rows that pass the Bloom filter in :func:`sift` are shuffled.
    """
    return _join_keys(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`semi_join` excludes. ``df`` may be scanned twice."""
    return _join_keys(df, keys, "left_anti")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times and drop that column. Large counts are split across tasks to avoid skew."""
    fits_in_chunk = F.col(count_col) <= _COPIES_PER_CHUNK
    chunks = df.filter(~fits_in_chunk).withColumn(
        "made", F.expr(f"explode(sequence(0, {count_col} - 1, {_COPIES_PER_CHUNK}))")
    )
    repartitioned = spread(chunks, "made").withColumn(
        count_col, F.expr(f"least({count_col} - made, {_COPIES_PER_CHUNK})")
    )
    all_chunks = df.filter(fits_in_chunk).unionByName(repartitioned.drop("made"))
    return all_chunks.withColumn(
        count_col, F.expr(f"explode(sequence(1, {count_col}))")
    ).drop(count_col)
