"""Exact ranks and running totals for groups of any size.

A window function processes a whole group, such as all companies in a month, in a single task. These operators
distribute the work across tasks instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmvalue.sources.workspace import broadcast_if_small, checkpoint

# Largest row_number limit that Spark automatically applies before the shuffle (window group limit pushdown).
_DEPTH_THINNED_BY_SPARK = 1000


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    amount: str | None = None,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    If ``amount`` is set, also add that column's inclusive ``running_total`` and its ``group_total``. ``order`` must
    be unique within a group. Range partitioning on the full sort key splits large groups and long runs of ties into
    evenly sized slices, and each slice then needs only the totals of the preceding slices.
    """
    sort_keys = [*by, *order]
    partitioned = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("slice", F.struct(*by, F.spark_partition_id().alias("part")))
        .withColumn("seq", F.monotonically_increasing_id())
    )
    slice_stats = partitioned.groupBy("slice").agg(
        F.expr("count(*) AS size"),
        F.expr("min(seq) AS first_seq"),
        F.expr(f"sum({amount or '0D'}) AS amount"),
    )
    group_window = Window.partitionBy(*(f"slice.{name}" for name in by))
    preceding_window = group_window.orderBy("slice.part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slice_stats.select(
        "slice",
        (
            F.zeroifnull(F.sum("size").over(preceding_window)) + 1 - F.col("first_seq")
        ).alias("shift"),
        F.zeroifnull(F.sum("amount").over(preceding_window)).alias("carried"),
        F.sum("size").over(group_window).alias("group_size"),
        F.sum("amount").over(group_window).alias("group_total"),
    )
    output_exprs = ["seq + shift AS place", "group_size"]
    if amount:
        slice_running_total = f"sum({amount}) OVER (PARTITION BY slice ORDER BY seq ROWS UNBOUNDED PRECEDING)"
        output_exprs += [
            f"carried + {slice_running_total} AS running_total",
            "group_total",
        ]
    return partitioned.join(broadcast_if_small(offsets), "slice").selectExpr(
        *df.columns, *output_exprs
    )


def quantile_class(num_buckets: int) -> Column:
    """Return each row's 1-based quantile bucket within its group. Requires the output of :func:`number_rows`."""
    return F.expr(f"CAST(1 + {num_buckets:d} * (place - 1) DIV group_size AS INT)")


def add_rank_range(
    df: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Rank each group by ``value`` descending, adding the min (``first_place``) and max (``last_place``) rank of ties.

    ``first_place`` is the standard SQL rank. The column given by ``name`` must be unique within a group.
    """
    ranked = number_rows(df, by, order=[F.desc(value), name]).withColumn(
        "tie", F.struct(*by, value)
    )
    ties = ranked.groupBy("tie").agg(
        F.expr("min(place) AS first_place"), F.expr("max(place) AS last_place")
    )
    return ranked.join(
        broadcast_if_small(ties.filter("first_place < last_place")), "tie", "left"
    ).selectExpr(
        *df.columns,
        "coalesce(first_place, place) AS first_place",
        "coalesce(last_place, place) AS last_place",
    )


def _top_and_bottom_values(
    totals: DataFrame, by: Sequence[str], max_depth: int
) -> DataFrame:
    """Return each group's top (``side`` 1) and bottom (-1) ``depth`` values, with their ``place`` from that end.

    Groups with a small ``depth`` use a map-side top-N, and the rest use :func:`number_rows`. Neither a large tie nor a
    large ``depth`` ends up in a single task, and one group's large ``depth`` adds no cost to the others.
    """
    exploded = totals.filter("xval IS NOT NULL").selectExpr(
        *by, "depth", "xval", "explode(array(1, -1)) AS side"
    )
    group_cols = [*by, "side"]
    sort_key = F.expr("side * xval").desc()
    limit = min(max_depth, _DEPTH_THINNED_BY_SPARK)
    row_number = F.row_number().over(Window.partitionBy(group_cols).orderBy(sort_key))
    ranked = (
        exploded.filter(F.col("depth") <= limit)
        .withColumn("place", row_number)
        .filter(F.col("place") <= limit)
    )
    if max_depth > limit:
        # Equal values are interchangeable, so the source partition id is a safe tie-breaker.
        over_limit = exploded.filter(F.col("depth") > limit).withColumn(
            "origin", F.spark_partition_id()
        )
        ranked = ranked.union(
            number_rows(over_limit, group_cols, [sort_key, "origin"]).select(
                ranked.columns
            )
        )
    return ranked.filter("place <= depth")


def _aggregate_by_side(top: str, bottom: str, suffix: str) -> list[Column]:
    return [
        F.expr(f"{top} FILTER (WHERE side = 1) AS top_{suffix}"),
        F.expr(f"{bottom} FILTER (WHERE side = -1) AS bottom_{suffix}"),
    ]


def add_cutoffs(totals: DataFrame, by: Sequence[str], max_depth: int) -> DataFrame:
    """Add ``group_size`` and the ``xval`` cutoffs for the top and bottom ``depth`` rows of each group.

    The ``depth`` column must be constant within a group and at most ``max_depth``. A row ranks within that depth,
    including ties, if ``xval >= top_cut`` or ``xval <= bottom_cut``. The totals are checkpointed so that every pass
    reads the same sums.
    """
    totals = checkpoint(totals)
    sizes = totals.groupBy(*by).agg(F.expr("count(*) AS group_size"))
    grouped = (
        _top_and_bottom_values(totals, by, max_depth)
        .unionByName(sizes, allowMissingColumns=True)
        .groupBy(*by)
    )
    cutoffs = grouped.agg(
        F.expr("max(group_size) AS group_size"),
        *_aggregate_by_side("min(xval)", "max(xval)", "cut"),
    )
    return totals.join(broadcast_if_small(cutoffs), list(by))


def rank_from_both_ends(totals: DataFrame, by: Sequence[str], depth: int) -> DataFrame:
    """Return the rows ranked in the top or bottom ``depth`` of their group by ``xval``. Ties share the minimum rank.

    The ranks are ``top_place`` and ``bottom_place``. Each is null if it exceeds ``depth``.
    """
    totals = checkpoint(totals)
    by_value = _top_and_bottom_values(
        totals.withColumn("depth", F.lit(depth)), by, depth
    ).groupBy(*by, "xval")
    ranks = by_value.agg(
        *_aggregate_by_side("min(bigint(place))", "min(bigint(place))", "place")
    )
    return totals.join(broadcast_if_small(ranks), [*by, "xval"]).select(
        *totals.columns, "top_place", "bottom_place"
    )
