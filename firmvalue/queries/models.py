"""Queries that fit models and return their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmvalue import schemas
from firmvalue.audits.tables import reconcile_masters
from firmvalue.models import (
    anomalies,
    clusters,
    effects,
    exits,
    factors,
    forecast,
    industries,
)
from firmvalue.plans.build import Build
from firmvalue.sources.catalog import Folder


def company_industry_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model published excess returns as a company effect plus an industry-year effect.

    Separates persistent company performance from industry-wide movements and noise.
    """
    return effects.fit_company_industry_effects(
        Folder(spark, data_dir).table("published_years")
    )


def excess_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate out-of-sample forecasts of next year's excess return.

    Tests whether return and size have any predictive power for the following year.
    """
    return forecast.forecast_excess_returns(
        Folder(spark, data_dir).table("published_years")
    )


def exit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's risk of exiting the database within two years, for 2015 to 2019.

    Flags companies whose coverage is likely to end.
    """
    return exits.predict_exit_risk(Folder(spark, data_dir).table("published_years"))


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into six performance profiles.

    Each cluster label summarises performance level, volatility and size.
    """
    return clusters.cluster_companies(Folder(spark, data_dir).table("published_years"))


def impute_industry_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the industry group from the company name for unlabelled companies and a 20% holdout set.

    The predictions fill gaps in sector reports, and the holdout set measures their accuracy.
    """
    source = Folder(spark, data_dir)
    master = reconcile_masters(
        source.table("na_companies"), source.table("global_companies")
    )
    return industries.impute_industry_group(master)


def industry_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of industry excess returns.

    The components show which industries have correlated returns.
    """
    return factors.industry_return_factors(
        Build.from_source(Folder(spark, data_dir), labels=("gsubind",)).panel
    )


def quote_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an anomaly score to every raw quote in both feeds.

    Identifies individual bad quotes, whereas an exclusion list drops entire companies.
    """
    source = Folder(spark, data_dir)
    return anomalies.score_quotes(
        {feed.name: source.table(feed.quote_table) for feed in schemas.FEEDS}
    )
