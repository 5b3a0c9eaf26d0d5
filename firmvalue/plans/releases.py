"""Self-contained CSV releases with company-years, sector and country lookups, and a data dictionary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.config import BuildConfig
from firmvalue.functions.aggregates import precise_sum
from firmvalue.operators.labels import NOT_RECORDED
from firmvalue.operators.returns import add_lag_columns
from firmvalue.parallel import run_concurrently
from firmvalue.plans import publishing
from firmvalue.plans.build import build_from_staged_files
from firmvalue.sources import files
from firmvalue.sources.catalog import Folder, read_location
from firmvalue.sources.stored import overwrite_table
from firmvalue.sources.workspace import checkpoint

COLUMN_DESCRIPTIONS = {
    "gvkey": "The vendor's id of the company; text with leading zeros",
    "year": "The calendar year",
    "conm": "The company's name",
    "loc": "The code of the country where it has its headquarters",
    "gsubind": "Its eight-digit industry code, of which the first four digits are the industry group",
    "xval": "What shareholders gained over holding the market, in billions of dollars of the base month",
    "ler": "The log of the company's total return less the log of the market's",
    "mcbeg": "The market cap before the year's first return, in billions of dollars",
    "mcend": "The market cap after the year's last return, in billions of dollars",
    "nmo": "The number of monthly returns behind the row",
}


def _column_descriptions(spark: SparkSession) -> DataFrame:
    entries = (
        (name, dtype, COLUMN_DESCRIPTIONS[name])
        for name, dtype in schemas.COMPANY_YEARS.items()
    )
    exploded = F.inline(F.array(*(F.struct(*map(F.lit, entry)) for entry in entries)))
    return (
        spark.range(1, numPartitions=1).select(exploded).toDF("name", "type", "meaning")
    )


def open_release(spark: SparkSession, folder: str) -> Folder:
    """Open a release as a data source for any report."""
    lookup_paths = {name: f"{folder}/{name}" for name in ("sectors", "countries")}
    company_years_path = publishing.published_table(spark, folder).path
    return Folder(
        spark, folder, locations={"published_years": company_years_path, **lookup_paths}
    )


def publish_release(
    spark: SparkSession,
    staged: str | Mapping[str, str],
    sectors_path: str,
    countries_path: str,
    output: str,
    config: BuildConfig = BuildConfig(),
) -> Folder:
    """Build from ``staged`` files and overwrite the release in ``output``. Nothing is written if validation fails.

    The lookups are read from ``sectors_path`` and ``countries_path``. The release contains the tables
    ``company_years``, ``sectors``, ``countries`` and ``columns``, each in ``<output>/<table>/current``.
    """
    lookups = {"sectors": sectors_path, "countries": countries_path}
    ref_tables = {
        name: checkpoint(read_location(spark, path, schemas.TABLES[name]))
        for name, path in lookups.items()
    }
    ref_tables["columns"] = _column_descriptions(spark)
    build_from_staged_files(spark, staged, output, config)
    run_concurrently(
        spark,
        lambda name: overwrite_table(ref_tables[name], f"{output}/{name}", files.CSV),
        ref_tables,
    )
    return open_release(spark, output)


def summarise_release(labelled: DataFrame) -> DataFrame:
    """Return each year's company count, entries, exits, value created, closing market cap and unlabelled row count."""
    is_unlabelled = " OR ".join(
        f"{column} IS NULL OR {column} = '{NOT_RECORDED}'"
        for column in ("sector", "country")
    )
    totals = (
        add_lag_columns(labelled, ["gvkey"], "year", ["year"])
        .groupBy("year")
        .agg(
            F.expr("count(*) AS nco"),
            F.expr("count_if(prev_year = year - 1) AS n_stayed"),
            precise_sum("greatest(xval, 0)").alias("created"),
            precise_sum("mcend").alias("mcend"),
            F.expr(f"count_if({is_unlabelled}) AS n_unlabelled"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    n_left = "coalesce(max(nco) OVER (ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) - n_stayed AS n_left"
    return totals.selectExpr(
        "year",
        "nco",
        "nco - n_stayed AS n_entered",
        n_left,
        "created",
        "mcend",
        "n_unlabelled",
    )
