"""Queries for the build pipeline and its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmvalue.operators import fx, market
from firmvalue.parallel import run_concurrently
from firmvalue.plans import build, releases, reports, staging, variants
from firmvalue.plans.build import Build, TotalsBuild
from firmvalue.schemas import COMPANY_LABELS, FX_DATASET
from firmvalue.sources.catalog import Folder
from firmvalue.sources.files import PARQUET
from firmvalue.sources.workspace import scratch_folder


def usd_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exchange rates in local currency units per USD, sorted by currency and date.

    The vendor quotes against a different base currency, but all values are measured in USD.
    """
    return fx.usd_cross_rates(Folder(spark, data_dir).table("fx_rates")).orderBy(
        *fx.RATE_KEY
    )


def clean_usd_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid quotes from both feeds, converted to USD.

    Drops excluded companies and countries, and incomplete or imprecise quotes, which would distort the market.
    """
    return build.clean_usd_quotes(
        staging.build_staged_datasets(Folder(spark, data_dir))
    ).select(
        "gvkey",
        "iid",
        "feed",
        "datadate",
        "month",
        *COMPANY_LABELS,
        "curcd",
        "usdconv",
        "prc",
        "mcend",
        "adj",
    )


def company_month_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one quote per month for each company that passes the size screen, sorted by company and month.

    This excludes very small companies and avoids double counting.
    """
    selected_quotes = Build.from_source(Folder(spark, data_dir)).company_months.select(
        "gvkey",
        "month",
        "iid",
        "feed",
        "datadate",
        *COMPANY_LABELS,
        "curcd",
        "usdconv",
        "mcend",
        "adj",
    )
    return selected_quotes.orderBy("gvkey", "month")


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly total shareholder return in USD.

    Returns are split-adjusted and include dividends and exchange rate movements.
    """
    return Build.from_source(Folder(spark, data_dir)).returns


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly market return, the index level and the factor that converts amounts to the base month.

    This is the benchmark against which every company is measured.
    """
    return Build.from_source(Folder(spark, data_dir), labels=()).market.select(
        *market.INDEX_COLUMNS
    )


def monthly_value_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company-month panel of performance relative to the market.

    All yearly totals and most analyses are derived from this panel.
    """
    return Build.from_source(Folder(spark, data_dir)).panel


def build_company_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feeds, build and validate the company-year table, publish it as CSV and read it back.

    This is the main job; all reports depend on its output.
    """
    work_dir = scratch_folder(spark)
    staging.stage_sources(Folder(spark, data_dir), work_dir, fmt=PARQUET)
    return build.build_from_staged_files(spark, work_dir, work_dir)


def publish_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a complete release from three CSV input directories, read it back and summarise it by year.

    The release is self-contained: it includes its lookup tables and column descriptions.
    """
    source = Folder(spark, data_dir)
    work_dir = scratch_folder(spark)

    def stage_dataset(dataset: str) -> tuple[str, str]:
        staging.stage_sources(
            source,
            f"{work_dir}/{dataset}-delivery",
            datasets=[dataset],
            csv_codec="lz4",
        )
        return dataset, f"{work_dir}/{dataset}-delivery/{dataset}"

    input_paths = dict(run_concurrently(spark, stage_dataset, staging.DATASETS))
    lookup_paths = (f"{data_dir}/{name}.{PARQUET}" for name in ("sectors", "countries"))
    release = releases.publish_release(
        spark, input_paths, *lookup_paths, f"{work_dir}/release"
    )
    return releases.summarise_release(reports.labelled_years(release))


def build_from_manual_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company-year table for the market covered by the manually downloaded files.

    Applies the main build's rules when no database extract is available.
    """
    source = Folder(spark, data_dir)
    rates = staging.build_staged_dataset(source, FX_DATASET)
    return build.build_from_downloads(
        source.table("download_lines"), rates, scratch_folder(spark)
    )


def build_company_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by lifetime excess value and add a running total.

    The running total shows how concentrated value is among a few companies.
    """
    return TotalsBuild.from_source(Folder(spark, data_dir)).lifetimes


def build_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's totals under the standard scenarios.

    Shows which results are sensitive to the size threshold, period, base year or exclusions.
    """
    return variants.parameter_sweep(
        staging.build_staged_datasets(Folder(spark, data_dir))
    )


def all_issues_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly excess value across all share issues.

    Shows what the default selection of one issue per month omits.
    """
    return variants.AllIssuesBuild.from_source(
        Folder(spark, data_dir), labels=()
    ).company_years
