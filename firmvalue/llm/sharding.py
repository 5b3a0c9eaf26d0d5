"""Deterministically shuffle a table into shards of equal row counts, using only Spark built-in functions.

Rows are numbered in id order, and a keyed Feistel permutation maps each row index to its position in the shuffled
order (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Shard and slot are derived from the position
by integer division, so they can be computed for any row and seed without sorting by a random key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue.llm.frames import pack_rows, unpack_rows
from firmvalue.operators.ranking import number_rows

# Each pass is two Feistel rounds: update one half of the index with a hash of the other, then vice versa.
_FEISTEL_PASSES = 4


def _quotient(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def permute_index(index: Column, count: Column, seed: int) -> Column:
    """Map ``index`` through a pseudo-random permutation of 0 to ``count - 1`` determined only by ``seed``.

    The Feistel network permutes the cells of a nearly square grid just large enough for ``count`` values. Out-of-range
    results are permuted again until they are in range (cycle walking). No out-of-range cell is visited twice, which
    bounds the number of steps exactly. The grid has fewer such cells than columns, so very few indices need this.
    """
    num_cols = F.ceil(F.sqrt(count))
    num_rows = _quotient(count + num_cols - 1, num_cols)

    def apply_pass(cell: Column, pass_num: Column) -> Column:
        row = _quotient(cell, num_cols)
        column = cell % num_cols
        row = (
            row + F.pmod(F.xxhash64(F.lit(seed), pass_num, column), num_rows)
        ) % num_rows
        return (
            row * num_cols
            + (column + F.pmod(F.xxhash64(F.lit(seed), -pass_num, row), num_cols))
            % num_cols
        )

    def apply_feistel(cell: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_PASSES)), cell, apply_pass
        )

    permuted = apply_feistel(index.cast("long"))
    steps = F.sequence(F.lit(1), num_rows * num_cols - count)
    cycle_walked = F.aggregate(
        steps,
        permuted,
        lambda cell, _: F.when(cell < count, cell).otherwise(apply_feistel(cell)),
    )
    return F.when(permuted < count, permuted).otherwise(cycle_walked)


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    The result depends on the data and the seed, not on input order or partitioning. Null ids are numbered first, and
    ties on id are broken by a hash of the row. Duplicate rows each get their own slot. All columns pass through
    unchanged, including null or long texts, except that an existing ``shard`` or ``slot`` is overwritten. Empty input
    produces empty output.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    # Identical rows are interchangeable, so break ties by input partition id to spread a skewed key across tasks.
    tiebreakers = {
        "content": F.xxhash64(F.to_json("row")),
        "origin": F.spark_partition_id(),
    }
    numbered_df = number_rows(
        pack_rows(df, F.col(id_col)).withColumns(tiebreakers),
        by=[],
        order=["key", *tiebreakers],
    )
    permuted_df = numbered_df.withColumn(
        "position", permute_index(F.col("place") - 1, F.col("group_size"), seed)
    )
    position = F.col("position")
    return unpack_rows(
        permuted_df,
        shard=(position % shards).cast("int"),
        slot=_quotient(position, F.lit(shards)),
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet directory, as ``shard=S/part=P`` files in slot order.

    Part ``P`` starts at slot ``P * rows_per_file``, so a reader can resume at any slot and no task has to hold a whole
    shard. An existing ``part`` column is overwritten.
    """
    parts_df = sharded_df.withColumn(
        "part", _quotient(F.col("slot"), F.lit(rows_per_file))
    )
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
