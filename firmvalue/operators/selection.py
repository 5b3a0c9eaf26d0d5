"""Choosing the companies that count and the one quote that stands for each of their months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.functions.aggregates import min_row
from firmvalue.operators.gathering import select_first_per_period

COMPANY = ("gvkey",)
ISSUE = ("gvkey", "iid")

# Among a month's quotes the first in this order is chosen: the lowest issue id, the North American feed, the earliest
# date. The values come last, only to keep the choice independent of row order.
_PRECEDENCE = ("iid", "is_global", "datadate", "mcend", "adj")
_CURRENCY_COLUMNS = ("usdconv", "curcd")
_MAX_AGG_COLUMNS = ("peak", "has_gap")


def one_quote_per_month(
    valued: DataFrame,
    unit: Sequence[str] = COMPANY,
    labels: tuple[str, ...] = (),
    with_currency: bool = False,
    gather_by: Sequence[str] = (),
    admitted: DataFrame | None = None,
) -> DataFrame:
    """One whole quote per ``unit`` and month, with the ``peak`` and ``has_gap`` of all the quotes it stands for.

    A fund with a vast number of issues shrinks to a row per month before any shuffle. Quotes of equal value go by
    currency and then by ``labels``; if neither is asked for, they are interchangeable.

    With ``gather_by``, a part of the unit, whole histories are brought together by those columns, so that windows over
    them need no second shuffle. ``peak`` and ``has_gap`` are then those of the unit's whole history.

    With ``admitted``, a table of ``gvkey`` and ``feed``, a company's quotes count only in the feeds listed for it.
    """
    order = [name for name in _PRECEDENCE if name not in unit]
    if with_currency or set(labels) & set(schemas.COMPANY_LABELS):
        order += _CURRENCY_COLUMNS
    is_global = F.col("feed") != schemas.NORTH_AMERICA.name
    quotes = valued.withColumn("is_global", is_global)
    if admitted is not None:
        admitted = admitted.select("gvkey", is_global.alias("is_global"))
    if gather_by:
        missing = {
            f"{name}_missing": F.isnull(name)
            for name in labels
            if quotes.schema[name].nullable
        }
        ties = [
            part
            for name in labels
            for part in (f"{name}_missing", name)
            if part in (name, *missing)
        ]
        narrow = quotes.withColumns(missing).select(
            *unit, "month", *order, *ties, *_MAX_AGG_COLUMNS
        )
        chosen = select_first_per_period(
            narrow,
            gather_by,
            unit,
            "month",
            [*order, *ties],
            _MAX_AGG_COLUMNS,
            admitted,
        )
    else:
        if admitted is not None:
            quotes = quotes.join(admitted, admitted.columns, "left_semi")
        choice = min_row(*order, nullable=labels).alias("quote"), *(
            F.max(name).alias(name) for name in _MAX_AGG_COLUMNS
        )
        chosen = (
            quotes.groupBy(*unit, "month")
            .agg(*choice)
            .select(*unit, "month", "quote.*", *_MAX_AGG_COLUMNS)
        )
    feed = f"IF(is_global, '{schemas.GLOBAL.name}', '{schemas.NORTH_AMERICA.name}') AS feed"
    fields = [name for name in (*order, *labels) if name != "is_global"]
    return chosen.selectExpr(*unit, "month", feed, *fields, *_MAX_AGG_COLUMNS)


def company_peak(period: str = "month", unit: Sequence[str] = COMPANY) -> Column:
    """The greatest cap that the row's company ever has; null if even one of its quotes is of unknown value.

    This is a window over each company, for tables in which the calendar bounds a company's rows. Ordering it by
    ``period`` changes no result, but lets it share one pass with the window that computes returns.
    """
    history = f"PARTITION BY {', '.join(unit)} ORDER BY {period}"
    life = f"({history} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return F.expr(f"IF(max(has_gap) OVER {life}, NULL, max(peak) OVER {life})")


def size_screen(
    company_months: DataFrame, size_floor: float, unit: Sequence[str] = COMPANY
) -> DataFrame:
    """All months of the companies that ever reach the floor, with the company's ``peak``.

    A table that holds several versions of each company names the columns that tell them apart as its ``unit``.
    """
    with_peak = company_months.withColumn("peak", company_peak(unit=unit))
    return with_peak.filter(F.col("peak") >= size_floor).drop("has_gap")


def peak_market_cap(valued: DataFrame) -> DataFrame:
    """:func:`company_peak` as a table of ``gvkey, peak``, for which a company may have any number of rows."""
    return valued.groupBy("gvkey").agg(
        F.expr("IF(bool_or(has_gap), NULL, max(peak)) AS peak")
    )
