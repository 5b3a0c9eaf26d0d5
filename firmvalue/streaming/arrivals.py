"""Streaming sources for incoming Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from firmvalue import schemas
from firmvalue.sources import filesystem
from firmvalue.sources.catalog import Source

# By default Spark skips files a week older than the newest it has seen, but late files must still be processed.
_MAX_FILE_AGE = "36500d"
_FILES_PER_BATCH = 1000
_MAX_ROWS_PER_FILE = 2_000_000


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Stream files from ``input_dir`` using the declared schema of ``table``.

    A backlog is processed ``files_per_batch`` files at a time, which also bounds the rows per key in a micro-batch.
    """
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLES[table]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(input_dir)


def replay(source: Source, table: str, input_dir: str, batches: int = 3) -> DataFrame:
    """Backfill a stream by copying a stored table to a new ``input_dir`` and reading it in ``batches`` micro-batches."""
    spark, df = source.spark, source.table(table)
    rows_per_file = math.ceil(
        df.count() / (batches * spark.sparkContext.defaultParallelism)
    )
    df.write.option(
        "maxRecordsPerFile", min(rows_per_file, _MAX_ROWS_PER_FILE)
    ).parquet(input_dir)
    num_files = len(filesystem.glob(spark, f"{input_dir}/*.parquet"))
    return read_file_stream(
        spark, input_dir, table, min(math.ceil(num_files / batches), _FILES_PER_BATCH)
    )
