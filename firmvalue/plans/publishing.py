"""Read and write the published company-year table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmvalue import schemas
from firmvalue.operators.extract import normalise_values
from firmvalue.sources import files
from firmvalue.sources.stored import OverwriteTable


def published_table(spark: SparkSession, output: str) -> OverwriteTable:
    """Return the company-year table in the ``output`` folder."""
    return OverwriteTable(spark, f"{output}/company_years", schemas.COMPANY_YEARS)


def publish(
    company_years: DataFrame,
    output: str,
    fmt: str = files.CSV,
    origin: str | None = None,
) -> DataFrame:
    """Overwrite the company-year table in ``output`` with its ten columns in schema order, then read it back.

    Parquet is partitioned by year so that reports can prune partitions. ``origin`` is the input's fingerprint.
    """
    table = published_table(company_years.sparkSession, output)
    table.replace(
        normalise_values(company_years), fmt, partition_by=("year",), origin=origin
    )
    return table.read()
