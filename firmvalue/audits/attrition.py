"""Report which rows the extract and the build drop, and by which rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.config import BuildConfig, DateRange
from firmvalue.operators import cleaning, extract, fx
from firmvalue.operators.selection import company_peak, peak_market_cap
from firmvalue.operators.tables import union_all
from firmvalue.plans.build import Build
from firmvalue.sources.catalog import Source


def _flag_quotes(source: Source, feed: schemas.Feed, dates: DateRange) -> DataFrame:
    """Return all of a feed's quotes in the conformed schema, with the extract's two filters recorded as flags."""
    raw_quotes = source.table(feed.quote_table).withColumn(
        "extracted", extract.should_extract(feed, dates)
    )
    companies = extract.extract_companies(source.table(feed.master_table)).withColumn(
        "known", F.lit(True)
    )
    flagged_quotes = cleaning.conform_feed(
        extract.attach_company(extract.normalise_values(raw_quotes), companies, "left"),
        feed,
    )
    return flagged_quotes.select(*cleaning.CONFORMED_COLUMNS, "extracted", "known")


def _first_failed_rule(rules: dict[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(condition, F.lit(None)).otherwise(reason)
            for reason, condition in rules.items()
        )
    )


def build_attrition(
    source: Source, dates: DateRange = DateRange(), config: BuildConfig = BuildConfig()
) -> DataFrame:
    """Count quotes and companies by ``feed``, ``year`` and drop ``reason`` ('eligible' if not dropped).

    Every raw quote is counted exactly once. The build's own rules are evaluated in a single pass over the feeds.
    """
    quotes = union_all(_flag_quotes(source, feed, dates) for feed in schemas.FEEDS)
    quotes = fx.attach_rate_range(
        quotes, extract.extract_fx(source.table("fx_rates")), "left"
    )
    rules = {
        "not_extracted": F.col("extracted"),
        "no_company": F.col("known"),
        "no_rate": F.col("has_gap").isNotNull(),
        **cleaning.cleaning_rules(config),
    }
    company_stats = (
        cleaning.add_usd_values_from_rate_range(quotes)
        .withColumns({"year": F.year("datadate"), "failure": _first_failed_rule(rules)})
        .groupBy("gvkey", "feed", "year", "failure")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("max(peak) FILTER (WHERE failure IS NULL) AS peak"),
            F.expr("bool_or(has_gap) FILTER (WHERE failure IS NULL) AS has_gap"),
        )
    )
    size_screen_outcome = F.when(
        company_peak("year") >= config.size_floor, "eligible"
    ).otherwise("screened_out")
    return (
        company_stats.withColumn("reason", F.coalesce("failure", size_screen_outcome))
        .groupBy("feed", "year", "reason")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("count(*) AS n_companies"))
    )


def classify_size_screen_outcomes(build: Build) -> DataFrame:
    """Classify each company with usable quotes as 'admitted', 'too_small' or 'unvalued', and report its ``peak_cap``.

    A company is 'unvalued', and dropped regardless of size, if any of its quotes joins to an unusable exchange rate.
    """
    outcome = (
        F.when(F.isnull("peak"), "unvalued")
        .when(F.col("peak") >= build.config.size_floor, "admitted")
        .otherwise("too_small")
    )
    return peak_market_cap(build.candidates).select(
        "gvkey", F.col("peak").alias("peak_cap"), outcome.alias("verdict")
    )
