"""Analytical queries over a newly built monthly panel or the published company-years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmvalue import schemas
from firmvalue.analytics import (
    attribution,
    benchmarks,
    histories,
    identity,
    peers,
    rankings,
    sampling,
    spells,
    summaries,
)
from firmvalue.operators.fx import price_at_asof_rate
from firmvalue.plans.build import Build
from firmvalue.plans.reports import labelled_years
from firmvalue.sources.catalog import Folder
from firmvalue.sources.stored import overwrite_table
from firmvalue.sources.workspace import scratch_folder


def _build(spark: SparkSession, data_dir: str, *labels: str) -> Build:
    return Build.from_source(Folder(spark, data_dir), labels=labels)


def _read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return Folder(spark, data_dir).table("published_years")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_years(Folder(spark, data_dir))


def value_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each listing spell's excess value into opening capital, closing capital and cash distributions.

    Separates value paid out from value retained in the share price.
    """
    return spells.value_decomposition(_build(spark, data_dir).panel)


def money_weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the internal rate of return for each listing spell.

    Unlike a compounded return, this weights each month by the capital invested at the time.
    """
    return spells.money_weighted_returns(_build(spark, data_dir).panel)


def industry_benchmark_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split yearly excess value into industry and company-specific components.

    Separates management performance from industry performance.
    """
    return attribution.industry_benchmark_value(
        _build(spark, data_dir, "gsubind").panel
    )


def currency_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split yearly USD returns into local-currency and FX components.

    Shows how much of a foreign company's return is due to exchange rate movements.
    """
    return attribution.currency_attribution(_build(spark, data_dir).company_months)


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's market beta.

    Excess value treats all companies as equally risky; beta shows where that overstates performance.
    """
    return attribution.market_betas(_build(spark, data_dir).panel)


def size_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly return and excess value of each size decile.

    Shows whether small or large companies outperform the market.
    """
    return benchmarks.size_decile_returns(_build(spark, data_dir).panel)


def capped_market_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly benchmark weights, capped at ten times the equal weight.

    The cap prevents a few large companies from dominating the market return.
    """
    return benchmarks.capped_market_weights(_build(spark, data_dir).returns)


def clipped_market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly market return without outliers.

    A large difference from the unadjusted market return suggests bad quotes.
    """
    return benchmarks.clipped_market_returns(_build(spark, data_dir).returns)


def return_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's three most correlated peers in the same country and industry.

    Peers are a fairer benchmark than the whole market.
    """
    return peers.return_peers(_build(spark, data_dir, "loc", "gsubind").panel)


def asof_usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily quotes to USD using the latest FX rate within a one-week lookback.

    The as-of join covers quotes that an exact date join would drop.
    """
    source = Folder(spark, data_dir)
    return price_at_asof_rate(source.table("daily_quotes"), source.table("fx_rates"))


def rolling_period_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten companies for each rolling five-, ten- and twenty-year period.

    Shows how sensitive a leaderboard is to the choice of period.
    """
    return rankings.rolling_period_leaders(_read_published(spark, data_dir))


def value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of value creation and destruction across companies.

    Shows whether a few companies account for most of a total.
    """
    return rankings.value_concentration(_read_published(spark, data_dir))


def performance_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value quintile transitions between consecutive five-year periods.

    Shows whether outperformance persists.
    """
    return rankings.performance_persistence(_read_published(spark, data_dir))


def value_return_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between dollar value and return rankings in each sector.

    Low agreement indicates that company size drives the leaderboard.
    """
    return rankings.value_return_rank_agreement(_labelled(spark, data_dir))


def value_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's maximum drawdown in cumulative excess value.

    A strong total can hide a long, deep drawdown.
    """
    return histories.value_drawdowns(_read_published(spark, data_dir))


def listing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly survival and value for each entry cohort.

    Quantifies survivorship bias.
    """
    return histories.listing_cohorts(_read_published(spark, data_dir))


def country_sector_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cube of totals and subtotals by year, country and sector.

    Dashboards can query these aggregates instead of scanning the company-years.
    """
    return overwrite_table(
        summaries.country_sector_cube(_labelled(spark, data_dir)),
        f"{scratch_folder(spark)}/cube",
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of excess value per year and sector.

    Use these to compare a company's yearly result with its sector's distribution.
    """
    return summaries.estimate_value_quantiles(_labelled(spark, data_dir))


def bootstrap_sector_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's mean excess value per company, with bootstrap error estimates.

    Shows which differences between sectors could be due to chance.
    """
    return sampling.bootstrap_sector_errors(_labelled(spark, data_dir))


def stratified_company_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% sample of companies, stratified by country, with sampling weights.

    The sample is small enough for local analysis while still representing every country.
    """
    return sampling.stratified_company_sample(_read_published(spark, data_dir))


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company IDs into connected components linked by shared names.

    Tracks a business across relistings and name changes.
    """
    source = Folder(spark, data_dir)
    masters = [source.table(feed.master_table) for feed in schemas.FEEDS]
    return identity.company_identity_groups(source.table("published_years"), masters)


def exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's leave-one-out impact on the market and on other companies' excess value.

    Shows which entries in an exclusion list matter, without a rebuild for each.
    """
    return benchmarks.exclusion_impact(_build(spark, data_dir).panel)


def sector_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value moved between sectors by relabelling or industry changes over the latest twenty years.

    Reconciles the sector leaderboard with totals based on each year's industry code.
    """
    return summaries.sector_value_bridge(
        labelled_years(Folder(spark, data_dir), retired={})
    )
