"""Build variants for parameter sweeps and alternative methodologies."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.config import BuildConfig
from firmvalue.errors import DataError
from firmvalue.functions.periods import year_of
from firmvalue.operators import cleaning, market, returns, selection
from firmvalue.operators.gathering import materialize_repartitioned
from firmvalue.operators.tables import union_all, anti_join
from firmvalue.parallel import run_concurrently
from firmvalue.plans.build import Build, value_candidates
from firmvalue.plans.staging import Staged

# Sensitivity analysis: each scenario changes one setting from the default.
STANDARD_SCENARIOS = {
    "default": BuildConfig(),
    "large_only": BuildConfig(size_floor=1.0),
    "recent": BuildConfig(years=(2010, 2020)),
    "base_2024": BuildConfig(base_year=2024),
    "all_countries": BuildConfig(excluded_countries=()),
}


def _quote_rules(config: BuildConfig) -> BuildConfig:
    """Return ``config`` with settings that do not affect quote filtering reset to their defaults."""
    downstream_settings = ("base_year", "size_floor", "tolerance")
    return replace(
        config, **{name: getattr(BuildConfig, name) for name in downstream_settings}
    )


class _RescreenedBuild(Build):
    """A build that reuses returns computed with the same quote rules and an equal or lower size floor."""

    def __init__(
        self, candidates: DataFrame, shared_returns: DataFrame, config: BuildConfig
    ):
        super().__init__(candidates, config, labels=())
        self.linked_months = shared_returns.filter(F.col("peak") >= config.size_floor)


def _create_shared_builds(
    staged: Staged, configs: Collection[BuildConfig]
) -> dict[BuildConfig, Build]:
    """Create one build per configuration, sharing a single scan and shuffle of the feeds.

    The feeds are reduced to the best quote per company, month and combination of matching rule sets. The result is
    partitioned by company, so each rule set selects its quotes and computes its returns without another shuffle.
    """
    rules = list(dict.fromkeys(map(_quote_rules, configs)))
    # The mask has one y/n flag per rule set.
    rule_mask = F.concat(
        *(F.when(cleaning.is_usable(config), "y").otherwise("n") for config in rules)
    )
    quotes = (
        cleaning.union_feeds(staged)
        .withColumn("accepted", rule_mask)
        .filter(F.col("accepted").contains("y"))
    )
    candidates = value_candidates(quotes, staged[schemas.FX_DATASET])
    deduped = selection.one_quote_per_month(
        candidates, ("gvkey", "accepted"), gather_by=selection.COMPANY
    )

    def is_accepted(index: Column) -> Column:
        return F.substring("accepted", index + 1, 1) == "y"

    exploded = deduped.withColumn(
        "rules", F.explode(F.lit([*range(len(rules))]))
    ).filter(is_accepted(F.col("rules")))
    keys = ("gvkey", "rules")
    min_size_floor = min(config.size_floor for config in configs)
    linked = returns.add_monthly_returns(
        selection.one_quote_per_month(exploded, keys), keys
    )
    shared_returns = materialize_repartitioned(
        selection.size_screen(linked, min_size_floor, keys).select(
            "rules", *returns.LINKED_COLUMNS
        )
    )

    def create_build(config: BuildConfig) -> Build:
        index = F.lit(rules.index(_quote_rules(config)))
        return _RescreenedBuild(
            candidates.filter(is_accepted(index)),
            shared_returns.filter(F.col("rules") == index),
            config,
        )

    return {config: create_build(config) for config in configs}


def parameter_sweep(
    staged: Staged, scenarios: Mapping[str, BuildConfig] = STANDARD_SCENARIOS
) -> DataFrame:
    """Compute total ``xval``, ``ler`` and ``nmo`` per scenario and company.

    Each scenario is a full, validated build with its own companies, calendar and market. Any failure fails the sweep.
    """
    if not scenarios:
        raise ValueError("name at least one scenario")
    builds = _create_shared_builds(staged, set(scenarios.values()))

    def compute_totals(name: str) -> DataFrame:
        try:
            company_years = builds[scenarios[name]].company_years
        except DataError as error:
            raise type(error)(f"scenario {name!r}: {error}") from error
        sums = [F.sum(measure).alias(measure) for measure in ("xval", "ler", "nmo")]
        return company_years.groupBy(F.lit(name).alias("scenario"), "gvkey").agg(*sums)

    return union_all(
        run_concurrently(
            staged[schemas.FX_DATASET].sparkSession, compute_totals, scenarios
        )
    )


class AllIssuesBuild(Build):
    """A build that computes returns and market weights separately for each share issue."""

    @cached_property
    def chosen_quotes(self) -> DataFrame:
        """One quote per issue and month, deduplicated across both feeds."""
        return selection.one_quote_per_month(
            self.candidates, selection.ISSUE, self.carried, gather_by=selection.ISSUE
        )

    @cached_property
    def linked_months(self) -> DataFrame:
        """Monthly returns per issue for companies that pass the size screen.

        A company can have any number of issues, so the screen uses a join instead of a window. Anti-joining on the
        excluded companies avoids reshuffling the remaining companies' rows.
        """
        linked = returns.add_monthly_returns(self.chosen_quotes, selection.ISSUE)
        materialized = materialize_repartitioned(
            linked.selectExpr(*returns.LINKED_COLUMNS, *self.carried, "has_gap")
        )
        meets_size_floor = F.coalesce(
            F.col("peak") >= self.config.size_floor, F.lit(False)
        )
        excluded_companies = (
            selection.peak_market_cap(materialized)
            .filter(~meets_size_floor)
            .select("gvkey")
        )
        return anti_join(materialized.drop("peak", "has_gap"), excluded_companies)

    @cached_property
    def _labelled_months(self) -> DataFrame:
        """:attr:`linked_months` with labels. Rows are partitioned by issue, so an earlier join would not help."""
        return self._labelled(self.linked_months)

    def _yearly_totals(self) -> DataFrame:
        """Aggregate total ``xval``, issue count and return count per company and year."""
        panel = market.add_value_measures(
            market.attach_market(self.linked_months, self.market)
        )
        issue_years = panel.groupBy("gvkey", "iid", year_of().alias("year")).agg(
            F.expr("sum(xval) AS xval"), F.expr("count(*) AS n_returns")
        )
        return issue_years.groupBy("gvkey", "year").agg(
            F.expr("sum(xval) AS xval"),
            F.expr("count(*) AS n_issues"),
            F.expr("sum(n_returns) AS n_returns"),
        )
