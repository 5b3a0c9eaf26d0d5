"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue.sources.stored import OverwriteTable
from firmvalue.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write.

    These files are never read again. By default they remain until the next garbage collection, so a multi-step job
    would need enough disk space for the shuffle files of all its steps at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory.

    The table has a known size, which Spark uses to decide whether to broadcast it in a join. In a shuffle join,
    adaptive query execution can split a skewed key on the other side, which it cannot do directly after an aggregate.
    """
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def load_or_compute(
    spark: SparkSession, path: str, origin: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table persisted at ``<path>/current``, computing it unless a complete one has the same ``origin``."""
    table = OverwriteTable(spark, path, schema={})
    if not table.is_from(origin):
        df = compute()
        with freeing_shuffles(spark):
            OverwriteTable(spark, path, dict(df.dtypes)).replace(df, origin=origin)
    return spark.read.parquet(table.current)


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key(id_col: str, *content: str) -> Column:
    """Build a compact, non-null surrogate key for sorting documents and joining results back to them.

    Keys sort by id, nulls last. A hash of the ``content`` columns distinguishes rows with null or duplicate ids.
    """
    content_hash = F.xxhash64(*content, *map(F.isnull, content))
    return F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        content_hash.alias("content"),
    )


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and pack all input columns into a ``row`` struct to avoid name clashes with temporary columns."""
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct into columns. Each of ``results`` replaces the same-named column or is appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns |= {name.lower(): value.alias(name) for name, value in results.items()}
    return df.select(*columns.values())
