"""Intermediate results stored in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from firmvalue.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Fixed size of each field in Spark's row format, excluding variable-length data.
_FIELD_BYTES = 8


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode can fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="firmvalue-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that exists for the lifetime of the application."""
    return filesystem.make_transient_folder(spark, shared_root(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so later reads avoid recomputation and benefit from column pruning."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint. Intended for narrow tables that are later read in full."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def _size_in_bytes(column: Column, dtype: DataType) -> Column:
    """Return an expression for a value's size in Spark's row format."""
    if isinstance(dtype, StringType | BinaryType):
        data_size = F.octet_length(column)
    elif isinstance(dtype, StructType):
        data_size = (
            sum(_size_in_bytes(column[field.name], field.dataType) for field in dtype)
            + _FIELD_BYTES
        )
    elif isinstance(dtype, ArrayType):
        data_size = F.aggregate(
            column,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _size_in_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, MapType):
        keys_type = ArrayType(dtype.keyType)
        values_type = ArrayType(dtype.valueType)
        data_size = _size_in_bytes(F.map_keys(column), keys_type) + _size_in_bytes(
            F.map_values(column), values_type
        )
    else:
        data_size = F.lit(0)
    return F.zeroifnull(data_size).cast("long") + _FIELD_BYTES


def _total_bytes(rows: DataFrame) -> Column:
    return F.zeroifnull(F.sum(_size_in_bytes(F.struct("*"), rows.schema))).alias(
        "bytes"
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast threshold. It must be cheap to scan twice."""
    threshold = _broadcast_threshold(df.sparkSession)
    return threshold >= 0 and df.agg(_total_bytes(df)).first()["bytes"] <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a join input and add a broadcast hint if its measured size is within the session's threshold.

    The threshold is ``spark.sql.autoBroadcastJoinThreshold``. Spark can only estimate the size of a derived DataFrame,
    so it is measured during checkpointing. A larger one becomes a plain shuffle join input, which lets Spark split
    skewed keys on the other side.
    """
    return store_join_side(df)[0]


def store_join_side(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the result of :func:`broadcast_if_small` and whether it has a broadcast hint."""
    observation = Observation()
    threshold = _broadcast_threshold(df.sparkSession)
    checkpointed_df = checkpoint(df.observe(observation, _total_bytes(df)))
    is_small = observation.get["bytes"] <= threshold
    return (
        F.broadcast(checkpointed_df) if is_small else checkpointed_df.hint("merge")
    ), is_small
