"""Build pipeline that computes the market index and each company's excess value from quotes and FX rates."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property, partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue.config import BuildConfig
from firmvalue.functions.periods import is_within
from firmvalue.operators import cleaning, fx, market, returns, rollups, selection
from firmvalue.operators.checks import check_zero_sum
from firmvalue.operators.gathering import materialize_repartitioned
from firmvalue.operators.tables import union_all
from firmvalue.plans import publishing
from firmvalue.plans.staging import (
    Staged,
    load_company_masters,
    extract_feed,
    read_staged,
    build_staged_datasets,
)
from firmvalue.schemas import COMPANY_LABELS, FEEDS, FX_DATASET, LABEL_ID
from firmvalue.sources import downloads, files
from firmvalue.sources.catalog import Source
from firmvalue.sources.workspace import checkpoint

Labels = tuple[str, ...]


def clean_usd_quotes(staged: Staged, config: BuildConfig = BuildConfig()) -> DataFrame:
    """Convert the usable quotes of both feeds to USD, returning one row per quote and cross rate on its date."""
    usable = cleaning.union_feeds(staged).filter(cleaning.is_usable(config))
    return cleaning.add_usd_values(fx.attach_cross_rates(usable, staged[FX_DATASET]))


def value_candidates(usable: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert usable quotes to USD for the build, keeping one row per quote even if its date has multiple rates."""
    return cleaning.add_usd_values_from_rate_range(fx.attach_rate_range(usable, rates))


class _CandidateInputs(NamedTuple):
    """Join inputs for the candidates: quotes without company attributes, FX rates and each feed's usable companies."""

    quotes: DataFrame
    rates: DataFrame
    companies: DataFrame


class Build:
    """The tables of a single build, each computed lazily on first access.

    Quotes are scanned once, reduced to each month's best candidates and shuffled once by company. Quote selection,
    the size screen and the return calculation share that partitioning. The result is materialized because the market
    index must be computed before any company is scored. The calendar and market have one row per month and are
    broadcast.

    Create a build with :meth:`from_source`, :meth:`from_staged` or :meth:`from_quotes`, which supply ``candidates``.
    ``labels`` lists the company attributes to include in the results. If ``directory``, a label lookup table keyed by
    ``gvkey`` and ``label_id``, is given, only the ID is shuffled with the monthly rows and labels are joined last.
    """

    _stored_columns = returns.LINKED_COLUMNS

    def __init__(
        self,
        candidates: DataFrame | Callable[[], DataFrame],
        config: BuildConfig = BuildConfig(),
        labels: Labels = COMPANY_LABELS,
        directory: DataFrame | None = None,
    ):
        self._candidates = candidates
        self.config = config
        self.labels = labels
        self._unjoined: _CandidateInputs | None = None
        self.directory = (
            directory.select("gvkey", LABEL_ID, *labels)
            if labels and directory is not None
            else None
        )
        self.carried = labels if self.directory is None else (LABEL_ID,)

    @classmethod
    def from_quotes(
        cls,
        quotes: DataFrame,
        rates: DataFrame,
        config: BuildConfig = BuildConfig(),
        labels: Labels = COMPANY_LABELS,
        directory: DataFrame | None = None,
    ) -> Self:
        """Create a build from conformed quotes and vendor FX rates. Labels kept on the quotes act as tiebreakers."""
        usable = quotes.filter(cleaning.is_usable(config))
        rates_in_range = rates.filter(is_within(config.dates))
        return cls(
            partial(value_candidates, usable, rates_in_range), config, labels, directory
        )

    @classmethod
    def from_staged(
        cls,
        staged: Staged,
        config: BuildConfig = BuildConfig(),
        labels: Labels = COMPANY_LABELS,
    ) -> Self:
        """Create a build from staged feeds and FX rates. Labels can vary by row, so they are keyed by a hash."""
        quotes = cleaning.union_feeds(staged)
        label_id = F.xxhash64("gvkey", *labels, *map(F.isnull, labels))
        directory = (
            quotes.select("gvkey", *labels).distinct().withColumn(LABEL_ID, label_id)
        )
        return cls.from_quotes(
            quotes.withColumn(LABEL_ID, label_id),
            staged[FX_DATASET],
            config,
            labels,
            directory,
        )

    @classmethod
    def from_source(
        cls,
        source: Source,
        config: BuildConfig = BuildConfig(),
        labels: Labels = COMPANY_LABELS,
    ) -> Self:
        """Create a build from vendor tables without staging files. Each company has one set of labels per feed."""
        masters = load_company_masters(source)
        label_id = F.hash("feed")
        staged = build_staged_datasets(source, config.dates, masters=masters)
        directory = union_all(
            master.withColumn("feed", F.lit(feed)) for feed, master in masters.items()
        )
        quotes, directory = (
            df.withColumn(LABEL_ID, label_id)
            for df in (cleaning.union_feeds(staged), directory)
        )
        build = cls.from_quotes(quotes, staged[FX_DATASET], config, labels, directory)
        extracted = {
            feed.name: extract_feed(source, feed, config.dates) for feed in FEEDS
        }
        quote_filter, company_filter = cleaning.split_rules(config)
        build._unjoined = _CandidateInputs(
            cleaning.union_feeds(extracted, cleaning.QUOTED_COLUMNS)
            .withColumn(LABEL_ID, label_id)
            .filter(quote_filter),
            staged[FX_DATASET].filter(is_within(config.dates)),
            directory.filter(company_filter),
        )
        return build

    @cached_property
    def candidates(self) -> DataFrame:
        """All usable quotes in USD, from the DataFrame or factory function passed to the constructor."""
        return self._candidates() if callable(self._candidates) else self._candidates

    def _labelled(self, df: DataFrame) -> DataFrame:
        """Replace ``label_id``, if present, with the label columns."""
        if LABEL_ID not in df.columns:
            return df
        columns = (
            column
            for name in df.columns
            for column in (self.labels if name == LABEL_ID else [name])
        )
        return df.join(self.directory, ["gvkey", LABEL_ID], "left").select(*columns)

    @cached_property
    def chosen_quotes(self) -> DataFrame:
        """One quote per company and month, before the size screen.

        Any pending company master join is deferred until after partitioning by company, to avoid joining every quote.
        """
        select_quotes = partial(
            selection.one_quote_per_month,
            labels=self.carried,
            gather_by=selection.COMPANY,
        )
        if self._unjoined is None:
            return select_quotes(self.candidates)
        quotes, rates, companies = self._unjoined
        return select_quotes(value_candidates(quotes, rates), admitted=companies)

    @cached_property
    def company_months(self) -> DataFrame:
        """The selected quotes, with currency and FX rate, for companies that pass the size screen."""
        selected = selection.one_quote_per_month(
            self.candidates, labels=self.carried, with_currency=True
        )
        return self._labelled(selection.size_screen(selected, self.config.size_floor))

    def _store_months(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Materialize :attr:`linked_months`. ``transform`` can add columns while rows are partitioned by company."""
        linked = selection.size_screen(
            returns.add_monthly_returns(self.chosen_quotes), self.config.size_floor
        )
        return materialize_repartitioned(
            transform(linked.selectExpr(*self._stored_columns, *self.carried))
        )

    @cached_property
    def linked_months(self) -> DataFrame:
        """Materialized, size-screened company-months, each with its return since the previous observation."""
        return self._store_months(lambda months: months)

    @cached_property
    def _labelled_months(self) -> DataFrame:
        """:attr:`linked_months` with labels, joined before materialization when possible to avoid a shuffle."""
        if self.directory is None or "linked_months" in vars(self):
            return self._labelled(self.linked_months)
        lookup = self.directory.withColumnsRenamed(
            {"gvkey": "company", LABEL_ID: "entry"}
        )
        # Use BETWEEN because a second equi-join key would make Spark reshuffle the monthly rows.
        condition = F.expr(f"gvkey = company AND {LABEL_ID} BETWEEN entry AND entry")
        labelled = self._store_months(
            lambda months: months.join(lookup, condition, "left").drop(
                "company", "entry"
            )
        )
        self.linked_months = labelled.drop(*self.labels)
        return labelled.drop(LABEL_ID)

    @cached_property
    def returns(self) -> DataFrame:
        """Each company's monthly total shareholder return, as a rate (``tsr``) and in USD billions (``usdtsr``)."""
        consecutive = returns.keep_consecutive(self._labelled_months, self._index)
        return consecutive.selectExpr(
            "gvkey",
            "month",
            "monthno",
            "iid",
            *self.labels,
            "mcbeg",
            "mcend",
            "tsr",
            "tsr * mcbeg AS usdtsr",
        )

    @cached_property
    def _index(self) -> DataFrame:
        return checkpoint(
            market.compute_market_index(
                market.compute_market_returns(self.linked_months),
                self.config.base_month,
            )
        )

    @cached_property
    def market(self) -> DataFrame:
        """The calendar and market index. Raises :class:`~firmvalue.errors.MarketIndexError` if the index is invalid."""
        market.check_market(self._index, self.config.base_month)
        return self._index

    def _scored(self, months: DataFrame, label_columns: Labels) -> DataFrame:
        benchmarked = market.attach_market(months, self.market).selectExpr(
            "gvkey",
            "month",
            "monthno",
            *label_columns,
            "mcbeg",
            "mcend",
            "tsr",
            "mkttsr",
            "delta",
        )
        return market.add_value_measures(benchmarked)

    @cached_property
    def scored_months(self) -> DataFrame:
        """Monthly returns with value measures relative to the market."""
        return self._scored(self.linked_months, self.carried)

    @cached_property
    def panel(self) -> DataFrame:
        """:attr:`scored_months` with company labels."""
        return self._scored(self._labelled_months, self.labels)

    def _yearly_totals(self) -> DataFrame:
        return self._labelled(rollups.company_years(self.scored_months))

    @cached_property
    def company_years(self) -> DataFrame:
        """Company-year totals. Raises :class:`~firmvalue.errors.ZeroSumError` if any year fails the zero-sum check."""
        yearly_totals = checkpoint(self._yearly_totals())
        check_zero_sum(yearly_totals, self.config.tolerance)
        return yearly_totals

    @cached_property
    def lifetimes(self) -> DataFrame:
        """Ranked lifetime totals per company. The totals are checkpointed first because ranking reads them twice."""
        return rollups.rank_companies(
            checkpoint(rollups.aggregate_company_lifetimes(self.company_years))
        )


class TotalsBuild(Build):
    """A build for yearly and lifetime totals. It materializes fewer columns, so ``returns`` is unavailable."""

    _stored_columns = ("gvkey", "month", "since", "mcbeg", "mcend", "tsr")


def build_from_staged_files(
    spark: SparkSession,
    staged: str | Mapping[str, str],
    output: str,
    config: BuildConfig = BuildConfig(),
    fmt: str = files.CSV,
) -> DataFrame:
    """Build, validate and publish the company-year table to ``output``, then read it back.

    ``staged`` is a folder containing the three datasets, or a mapping of 'na', 'global' and 'fx' to paths.
    """
    return publishing.publish(
        TotalsBuild.from_staged(read_staged(spark, staged), config).company_years,
        output,
        fmt,
    )


def build_from_downloads(
    lines: DataFrame,
    rates: DataFrame,
    output: str,
    config: BuildConfig = BuildConfig(),
    fmt: str = files.CSV,
) -> DataFrame:
    """Build and publish company-years from the valid lines of manual downloads, which include company attributes."""
    build = Build.from_quotes(downloads.parse_valid_quotes(lines), rates, config)
    return publishing.publish(build.company_years, output, fmt)
