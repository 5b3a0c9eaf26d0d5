"""Deterministic aggregates that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = 2**20


def split_for_precise_sum(expr: str) -> tuple[str, str]:
    """Split a SQL expression into a fixed-point part (a multiple of 2^-20) that sums exactly and a small remainder."""
    fixed_point = f"rint(({expr}) * {_FIXED_POINT_SCALE}) / {_FIXED_POINT_SCALE}"
    return fixed_point, f"({expr}) - {fixed_point}"


def precise_sum(expr: str) -> Column:
    """Sum a column or SQL expression to near machine precision, returning null if any value is null.

    A plain floating-point sum depends on the partitioning, which would break ties between equal companies
    nondeterministically and let the error in the zero-sum check grow with the data volume.
    """
    fixed_point, remainder = split_for_precise_sum(expr)
    return F.expr(
        f"IF(count({expr}) = count(*), sum({fixed_point}) + sum({remainder}), NULL)"
    )


def latest_values(order_by: str, *columns: str) -> list[Column]:
    """Return ``columns``, nulls included, from the row with the maximum ``order_by`` (must be unique per group)."""
    return [F.expr(f"max_by({name}, {order_by}) AS {name}") for name in columns]


def earliest_values(order_by: str, *columns: str) -> list[Column]:
    """Return ``columns``, nulls included, from the row with the minimum ``order_by`` (must be unique per group)."""
    return [F.expr(f"min_by({name}, {order_by}) AS {name}") for name in columns]


def min_row(*columns: str, nullable: tuple[str, ...] = ()) -> Column:
    """Return the group's first row as a struct, ordered by ``columns`` and then by ``nullable`` (nulls last).

    Unlike a ranking window, this aggregates partially before the shuffle, so a skewed group cannot overload one task.
    """
    fields = [
        *columns,
        *(f"{name} IS NULL AS {name}_missing, {name}" for name in nullable),
    ]
    return F.expr(f"min(struct({', '.join(fields)}))")
