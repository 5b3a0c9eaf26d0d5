"""Numeric column expressions. The feeds use NaN for missing values, whereas Spark sorts NaN above every number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def whole_number(number: Column) -> Column:
    """Cast a double to an integer, returning null for fractional values or on overflow."""
    return F.when(number == F.rint(number), number.try_cast("int"))


def all_at_least(min_value: float, *columns: str) -> Column:
    """Check that every column is at least ``min_value`` and not NaN. The comparisons support predicate pushdown."""
    return F.expr(
        " AND ".join(
            f"{name} >= {float(min_value)!r}D AND NOT isnan({name})" for name in columns
        )
    )


def to_significant_digits(number: Column, digits: int) -> Column:
    """Round a positive number to ``digits`` significant digits, so that floating-point noise cannot break ties."""
    scale = F.pow(F.lit(10.0), digits - 1 - F.floor(F.log10(number)))
    return F.rint(number * scale) / scale


def industry_group(code_col: str = "gsubind") -> Column:
    """Extract the first four digits of an eight-digit industry code."""
    return F.expr(f"CAST(floor({code_col} / 10000) AS INT)")
