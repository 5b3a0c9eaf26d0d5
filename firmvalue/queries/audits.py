"""Data quality audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmvalue import schemas
from firmvalue.audits import (
    attrition,
    blind_spots,
    currencies,
    drift,
    quotes,
    release,
    tables,
)
from firmvalue.operators import checks, cleaning
from firmvalue.plans.build import Build
from firmvalue.plans.staging import build_staged_dataset, build_staged_datasets
from firmvalue.sources.catalog import Folder


def zero_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether excess value sums to zero in each published year.

    An imbalance means the year has lost or gained rows since it was built.
    """
    return checks.compute_yearly_balance(
        Folder(spark, data_dir).table("published_years")
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the input tables and classify them as exact duplicates or conflicts.

    Exact duplicates are harmless, whereas conflicts force the build to choose a record.
    """
    return tables.audit_duplicate_keys(Folder(spark, data_dir))


def reconcile_company_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the two company master tables and report their mismatches.

    Where they differ, a company's labels depend on which feed quotes it.
    """
    source = Folder(spark, data_dir)
    return tables.reconcile_masters(
        source.table("na_companies"), source.table("global_companies")
    )


def lookup_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and unused codes in the sector and country lookup tables.

    The affected value indicates which entries to fix first.
    """
    source = Folder(spark, data_dir)
    return tables.lookup_coverage(
        source.table("published_years"),
        source.table("sectors"),
        source.table("countries"),
    )


def build_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw quotes dropped by each rule, by feed and year.

    A sudden change suggests a faulty data delivery.
    """
    return attrition.build_attrition(Folder(spark, data_dir))


def size_screen_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's peak market cap and why the size screen keeps or drops it.

    Exposes large companies that were dropped because of a single invalid exchange rate.
    """
    return attrition.classify_size_screen_outcomes(
        Build.from_source(Folder(spark, data_dir))
    )


def vendor_return_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly returns that differ from the vendor-reported return.

    A mismatch suggests an incorrect price or adjustment factor.
    """
    return quotes.find_vendor_return_mismatches(
        Folder(spark, data_dir).table("monthly_quotes")
    )


def month_end_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issue-months with a missing, duplicate or early month-end flag.

    The extract relies on the flag, so these months are dropped or priced incorrectly.
    """
    return quotes.find_month_end_flag_errors(
        Folder(spark, data_dir).table("daily_quotes")
    )


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and payouts from the daily feed's adjustment factors.

    A large return across a split indicates a factor that is inconsistent with the price.
    """
    return quotes.detect_corporate_actions(
        Folder(spark, data_dir).table("daily_quotes")
    )


def suspect_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with implausible jumps in price or share count.

    These are candidates for the exclusion list, reported with the affected value.
    """
    return quotes.find_suspect_companies(
        Build.from_source(Folder(spark, data_dir), labels=()).panel
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct companies and issues in the raw feeds.

    This is a cheap completeness check for a data delivery.
    """
    source = Folder(spark, data_dir)
    return quotes.estimate_feed_coverage(
        {feed.name: source.table(feed.quote_table) for feed in schemas.FEEDS}
    )


def fx_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of days without a dollar rate, and the staged quotes in them.

    The build loses those quotes, and sometimes their companies.
    """
    staged = build_staged_datasets(Folder(spark, data_dir))
    return currencies.find_fx_rate_gaps(
        cleaning.union_feeds(staged), staged[schemas.FX_DATASET]
    )


def collapsing_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries whose companies are quoted in a currency that lost half its value within a year.

    These are candidates for the country exclusion list.
    """
    source = Folder(spark, data_dir)
    month_ends = cleaning.conform_feed(
        build_staged_dataset(source, schemas.GLOBAL.name), schemas.GLOBAL
    )
    return currencies.find_currency_collapses(month_ends, source.table("fx_rates"))


def release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a fresh build with the published release.

    Shows how closely the release can be reproduced from current data.
    """
    source = Folder(spark, data_dir)
    rebuilt = Build.from_source(source, labels=("loc", "gsubind")).company_years
    return drift.release_drift(source.table("published_years"), rebuilt)


def validate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published company-years that fail format or prior-year continuity checks, or duplicate another ID's record.

    Catches errors that the zero-sum check can miss.
    """
    return release.find_rule_violations(
        Folder(spark, data_dir).table("published_years")
    )


def unmeasured_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmeasured excess value at each gap or issue change in a company's return series.

    Shows which companies' totals omit a large change in value.
    """
    return blind_spots.unmeasured_value(
        Build.from_source(Folder(spark, data_dir), labels=())
    )


def reconcile_quote_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare USD market caps and returns wherever both feeds quote a company.

    The build keeps only one of the two quotes, so mismatches would otherwise go undetected.
    """
    return blind_spots.reconcile_feeds(
        Build.from_source(Folder(spark, data_dir), labels=()).candidates
    )
