"""Data quality checks that run before any output is written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.config import ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE
from firmvalue.errors import DuplicateKeyError, ZeroSumError
from firmvalue.functions.aggregates import precise_sum

_MAX_REPORTED_KEYS = 5


def check_unique_key(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise :class:`DuplicateKeyError` with a few example keys if any key has more than one row."""
    duplicate_keys = df.groupBy(*key).count().filter("count > 1").select(*key)
    if examples := duplicate_keys.take(_MAX_REPORTED_KEYS):
        details = ", ".join("|".join(map(str, example)) for example in examples)
        raise DuplicateKeyError(
            f"{table} repeats {', '.join(key)}, for example {details}"
        )


def compute_yearly_balance(
    company_years: DataFrame, tolerance: float = ABSOLUTE_TOLERANCE
) -> DataFrame:
    """Compute yearly ``total`` and ``gross`` (absolute) excess value; ``ok`` means the total is zero within tolerance.

    The market is the weighted mean of the same companies being measured, so gains and losses must cancel. The tolerance
    scales with the gross value because rounding error does too. A missing or infinite value fails that year's check.
    """
    totals = company_years.groupBy("year").agg(
        F.expr("count(*) AS n_rows"),
        precise_sum("xval").alias("total"),
        precise_sum("abs(xval)").alias("gross"),
    )
    threshold = F.greatest(F.lit(tolerance), F.col("gross") * RELATIVE_TOLERANCE)
    return totals.withColumn("ok", F.coalesce(F.abs("total") < threshold, F.lit(False)))


def check_zero_sum(
    company_years: DataFrame, tolerance: float = ABSOLUTE_TOLERANCE
) -> None:
    """Raise :class:`ZeroSumError` listing the failing years if any year's excess value does not sum to zero."""
    failures = (
        compute_yearly_balance(company_years, tolerance)
        .filter("NOT ok")
        .select("year", "total")
        .collect()
    )
    if failures:
        details = ", ".join(
            sorted(f"{year} (total {total})" for year, total in failures)
        )
        raise ZeroSumError(f"excess value does not sum to zero in {details}")
