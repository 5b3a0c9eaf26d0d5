"""Principal component analysis of industry excess returns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.functions.numbers import industry_group
from firmvalue.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


def industry_excess_returns(panel: DataFrame) -> DataFrame:
    """Compute the cap-weighted excess return per month and industry group, or 0 if the group has no market cap."""
    return panel.groupBy("month", industry_group().alias("gics4d")).agg(
        F.expr(
            "coalesce(try_divide(sum(tsr * mcbeg), sum(mcbeg)) - max(mkttsr), 0) AS excess"
        )
    )


def _principal_components(returns: pa.Table, n_components: int) -> pa.Table:
    """Compute the top components of the month-by-industry matrix. Null-industry rows contribute only their month."""
    months = np.unique(returns["month"].to_numpy())
    returns = returns.drop_null()
    industries, col_idx = np.unique(returns["gics4d"].to_numpy(), return_inverse=True)
    matrix = np.zeros((len(months), len(industries)))
    matrix[np.searchsorted(months, returns["month"].to_numpy()), col_idx] = returns[
        "excess"
    ].to_numpy()

    n_components = min(n_components, len(industries))
    # Zero padding leaves the components unchanged and ensures the SVD returns enough of them even with very few months.
    centred = np.vstack(
        [matrix - matrix.mean(axis=0), np.zeros((n_components, len(industries)))]
    )
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    variance_shares = singular_values[:n_components] ** 2 / (
        np.sum(singular_values**2) or 1.0
    )
    loadings = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components[:n_components]
    ]
    return pa.table(
        {
            "component": np.arange(1, n_components + 1, dtype=np.int32).repeat(
                len(industries)
            ),
            "gics4d": np.tile(industries, n_components),
            "loading": np.ravel(loadings),
            "variance_share": variance_shares.repeat(len(industries)),
        }
    )


def industry_return_factors(panel: DataFrame, n_components: int = 3) -> DataFrame:
    """Return each industry's ``loading`` on the first ``n_components`` principal components of excess returns.

    Spark aggregates the panel to one row per month and industry group. The matrix size is bounded by the number of
    months and four-digit codes, regardless of the number of companies, so a single task decomposes it.
    """
    return (
        industry_excess_returns(panel)
        .groupBy()
        .applyInArrow(
            lambda returns: _principal_components(returns, n_components),
            "component int, gics4d int, loading double, variance_share double",
        )
    )
