"""Entity resolution: group company ids that are transitively linked by shared names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.functions.text import display_name
from firmvalue.operators.tables import union_all
from firmvalue.sources.workspace import broadcast_if_small, checkpoint

# Maximum number of salt buckets per key.
_SALT_BUCKETS = 1024


def _with_group_minimum(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add ``least``, the minimum ``value_col`` per ``key_col``. Salting spreads skewed keys across tasks."""
    salted = df.withColumn("salt", F.pmod(F.xxhash64(value_col), F.lit(_SALT_BUCKETS)))
    partial_minima = salted.groupBy(key_col, "salt").agg(
        F.min(value_col).alias("least")
    )
    minima = partial_minima.withColumn(
        "least", F.expr(f"min(least) OVER (PARTITION BY {key_col})")
    )
    return salted.join(minima, [key_col, "salt"]).drop("salt")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    larger_neighbours = _with_group_minimum(
        bidirectional_edges, "node", "other"
    ).filter("other > node")
    return larger_neighbours.selectExpr(
        "other AS high", "least(node, least) AS low", "least < node AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_edges = _with_group_minimum(edges, "high", "low").selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return relinked_edges.groupBy("high", "low").agg(F.expr("bool_or(moved) AS moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges with ``high > low`` to one edge from each node to the smallest node in its component.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until no edge changes. They never increase the edge count and shorten paths geometrically.
    """
    edges = checkpoint(edges.selectExpr("high", "low", "true AS moved").distinct())
    while not edges.filter("moved").isEmpty():
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.drop("moved")


def company_identity_groups(
    company_years: DataFrame, masters: Iterable[DataFrame]
) -> DataFrame:
    """Return each id's ``group_id`` (the smallest id linked by shared display names), group size and group value.

    Ids that share a name are linked only to the smallest of them, so the edge count stays linear for common names.
    """
    master_records = [
        master.selectExpr("gvkey", "conm", "0D AS xval") for master in masters
    ]
    records = union_all(
        [company_years.select("gvkey", "conm", "xval"), *master_records]
    )
    name_variants = records.groupBy("gvkey", "conm").agg(F.expr("sum(xval) AS xval"))
    names = checkpoint(
        name_variants.select("gvkey", display_name("conm").alias("name"), "xval")
    )

    name_matches = _with_group_minimum(
        names.filter("name != ''"), "name", "gvkey"
    ).filter("gvkey > least")
    components = connected_components(
        name_matches.selectExpr("gvkey AS high", "least AS low")
    )
    members = checkpoint(
        names.selectExpr("gvkey", "gvkey AS group_id", "xval")
        .unionByName(
            components.selectExpr("high AS gvkey", "low AS group_id", "0D AS xval")
        )
        .groupBy("gvkey")
        .agg(F.expr("min(group_id) AS group_id"), F.expr("sum(xval) AS xval"))
    )
    groups = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"), F.expr("sum(xval) AS group_xval")
    )
    return members.join(broadcast_if_small(groups), "group_id").select(
        "gvkey", "group_id", "group_size", "group_xval"
    )
