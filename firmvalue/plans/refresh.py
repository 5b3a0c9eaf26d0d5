"""Apply vendor revisions to the stored feed and the published table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.config import ABSOLUTE_TOLERANCE, BuildConfig
from firmvalue.operators.checks import check_zero_sum
from firmvalue.operators.revisions import apply_revisions, get_latest_revisions
from firmvalue.parallel import run_concurrently
from firmvalue.plans import publishing
from firmvalue.plans.build import Build
from firmvalue.sources import files
from firmvalue.sources.catalog import Source
from firmvalue.sources.stored import OverwriteTable, YearlyTable

_REVISED_TABLE = schemas.NORTH_AMERICA.quote_table


@dataclass(frozen=True)
class RevisedSource(Source):
    """A view of a source with vendor revisions applied to the monthly feed.

    If ``until`` is set, only revisions made at or before that time are applied, giving a point-in-time view.
    """

    original: Source
    until: datetime | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the underlying source."""
        return self.original.spark

    def table(self, name: str) -> DataFrame:
        """Return the named table, applying revisions only if it is the monthly feed."""
        df = self.original.table(name)
        if name != _REVISED_TABLE:
            return df
        revisions = self.original.table("quote_revisions")
        if self.until:
            revisions = revisions.filter(
                F.col("revised_at")
                <= F.lit(self.until.isoformat()).cast("timestamp_ntz")
            )
        return apply_revisions(df, revisions)


def merge_revisions(quotes: DataFrame, revisions: DataFrame, output: str) -> DataFrame:
    """Merge vendor revisions into the feed at ``<output>/revised_quotes`` and return the updated table.

    The first run initializes the table from ``quotes``. Only affected year partitions are rewritten. Each quote's
    latest revision is kept in a state table, so the merge is idempotent and handles out-of-order revisions across runs.
    """
    spark = quotes.sparkSession
    year = F.year("datadate")
    feed = YearlyTable(spark, f"{output}/revised_quotes", schemas.MONTHLY_QUOTES)
    feed.create_from(quotes.withColumn("year", year))
    if affected_years := [
        row.year for row in revisions.select(year.alias("year")).distinct().collect()
    ]:
        state = OverwriteTable(
            spark, f"{output}/latest_changes", schemas.QUOTE_REVISIONS
        )
        state.replace(
            get_latest_revisions(
                revisions.unionByName(state.read()) if state.exists() else revisions
            )
        )
        merged = apply_revisions(
            feed.read(years=affected_years),
            state.read().filter(year.isin(affected_years)),
        )
        feed.replace_years(merged.withColumn("year", year), emptied=affected_years)
    return feed.read()


def rebuild_after_revisions(
    source: Source,
    output: str,
    config: BuildConfig = BuildConfig(),
    fmt: str = files.CSV,
) -> DataFrame:
    """Publish a validated rebuild from the revised feed and return each company-year's ``xval`` before and after.

    A full rebuild is required because revised returns change the market index, which affects every company's result.
    """
    builds = [
        Build.from_source(source, config, labels=()),
        Build.from_source(RevisedSource(source), config),
    ]
    before, after = run_concurrently(
        source.spark, lambda build: build.company_years, builds
    )
    publishing.publish(after, output, fmt)
    revised_companies = (
        source.table("quote_revisions")
        .selectExpr("gvkey", "true AS revised")
        .distinct()
    )
    return (
        before.selectExpr("gvkey", "year", "xval AS xval_before")
        .join(
            after.selectExpr("gvkey", "year", "xval AS xval_after"),
            ["gvkey", "year"],
            "full",
        )
        .join(revised_companies, "gvkey", "left")
        .fillna({"revised": False})
    )


def merge_release(
    published: DataFrame,
    rebuilt: DataFrame,
    output: str,
    from_year: int,
    tolerance: float = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """Merge rebuilt years from ``from_year`` onward into ``<output>/release`` and return the updated table.

    The first run initializes the table from ``published``. The zero-sum invariant only holds for complete years, so
    each incoming year is validated and overwrites its whole partition. The ``origin`` column marks each row as
    'published' or 'rebuilt'.
    """
    incoming = rebuilt.filter(F.col("year") >= from_year)
    check_zero_sum(incoming, tolerance)
    initial = published.select(
        *schemas.COMPANY_YEARS, F.lit("published").alias("origin")
    )
    table = YearlyTable(
        published.sparkSession, f"{output}/release", dict(initial.dtypes)
    )
    table.create_from(initial)
    table.replace_years(incoming.withColumn("origin", F.lit("rebuilt")))
    return table.read()
