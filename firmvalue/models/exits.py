"""Predict which companies are about to exit the database through takeover, delisting or failure."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmvalue.sources.workspace import checkpoint

_log = logging.getLogger(__name__)

HORIZON_YEARS = 2

# Small and recently underperforming companies exit most often. Losses matter more than gains, so get separate slopes.
_FEATURES = (
    "ln(greatest(mcend, 0.001))",
    "this_year",
    "least(this_year, 0)",
    "last_year",
    "least(last_year, 0)",
)
_MAX_LOG_RETURN = 3.0
# Coefficient digits beyond this precision depend on task completion order.
_COEFFICIENT_DECIMALS = 6


def build_exit_dataset(company_years: DataFrame) -> DataFrame:
    """Return 12-month company-years with point-in-time ``features`` and an ``exited`` label for the horizon."""
    company_window = Window.partitionBy("gvkey").orderBy("year")
    clipped_return = F.greatest(
        F.least("ler", F.lit(_MAX_LOG_RETURN)), F.lit(-_MAX_LOG_RETURN)
    )
    df = company_years.withColumns(
        {
            "this_year": clipped_return,
            "last_year": F.zeroifnull(
                F.max(clipped_return).over(company_window.rangeBetween(-1, -1))
            ),
            "exited": F.count("year").over(
                company_window.rangeBetween(HORIZON_YEARS, HORIZON_YEARS)
            )
            == 0,
        }
    )
    return df.filter("nmo = 12").selectExpr(
        "gvkey", "year", "exited", f"array({', '.join(_FEATURES)}) AS features"
    )


def fit_exit_risk(training: DataFrame) -> Column:
    """Fit a logistic regression and return it as an expression on ``features``, or 0.5 if ``training`` is empty."""
    if training.isEmpty():
        _log.warning("there are no cases to learn from, so every exit risk is 0.5")
        return F.lit(0.5)
    examples = training.withColumns(
        {
            "label": F.expr("double(exited)"),
            "features": array_to_vector(F.col("features")),
        }
    )
    model = LogisticRegression(regParam=1e-3, family="binomial").fit(examples)
    log_odds = F.lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    for index, weight in enumerate(model.coefficients):
        log_odds += F.col("features")[index] * round(
            float(weight), _COEFFICIENT_DECIMALS
        )
    return 1 / (1 + F.exp(-log_odds))


def predict_exit_risk(
    company_years: DataFrame, scored_years: tuple[int, int] = (2015, 2019)
) -> DataFrame:
    """Return the predicted two-year exit ``risk`` and the actual outcome for each company in ``scored_years``.

    The model is trained only on examples whose outcome was known in the first scored year.
    """
    dataset = checkpoint(
        build_exit_dataset(company_years).filter(F.col("year") <= scored_years[1])
    )
    risk = fit_exit_risk(
        dataset.filter(F.col("year") <= scored_years[0] - HORIZON_YEARS)
    )
    return dataset.filter(F.col("year").between(*scored_years)).select(
        "gvkey", "year", "exited", risk.alias("risk")
    )
