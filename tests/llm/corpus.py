"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns, plus two that require quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "node",
    "bucket",
    "line",
    "lines",
    "place",
    "size",
    "copy",
    "count",
    "id",
    "a.b",
    "x `y`",
)
_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vor", "e", "ni", "dal", "ü", "po")


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add the :data:`CLASHING_COLUMNS`, each with its own name as the value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def clashing_columns_preserved(df: DataFrame) -> bool:
    """Return whether ``df`` is non-empty and the columns added by :func:`with_clashing_columns` are unchanged."""
    rows = df.collect()
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


def random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a sentence of random synthetic words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random insertions, deletions or substitutions to ``text``."""
    for _ in range(num_edits):
        pos, (num_inserted, num_deleted) = rng.randint(0, len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = (
            text[:pos]
            + rng.choice("abz水😀") * num_inserted
            + text[pos + num_deleted :]
        )
    return text


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component, computed by merging sets."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node
