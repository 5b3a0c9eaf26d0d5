"""Column expressions for dates and months. Months are stored as yyyymm integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmvalue.config import DateRange


def is_within(date_range: DateRange, date_col: str = "datadate") -> Column:
    """Check whether a date column falls within the range, inclusive."""
    return F.expr(
        f"{date_col} BETWEEN DATE '{date_range.start}' AND DATE '{date_range.end}'"
    )


def month_of(date_col: str = "datadate") -> Column:
    """Convert a date column to a yyyymm month."""
    return F.expr(f"year({date_col}) * 100 + month({date_col})")


def year_of(month_col: str = "month") -> Column:
    """Extract the calendar year from a yyyymm column."""
    return F.expr(f"CAST({month_col} DIV 100 AS INT)")


def month_after(month_col: str = "month") -> Column:
    """Return the next calendar month for a yyyymm column."""
    return F.expr(f"{month_col} + IF({month_col} % 100 = 12, 89, 1)")
