"""Extract five vendor tables into three staged datasets: two quote feeds and the FX rates."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.config import DateRange
from firmvalue.operators import extract
from firmvalue.operators.checks import check_unique_key
from firmvalue.operators.tables import union_all
from firmvalue.parallel import balanced_scans, run_concurrently
from firmvalue.sources import files, filesystem
from firmvalue.sources.catalog import Source, read_location
from firmvalue.sources.stored import OverwriteTable

Staged = dict[str, DataFrame]
DATASETS = tuple(schemas.STAGED)
SOURCE_TABLES = (
    "daily_quotes",
    "monthly_quotes",
    "global_companies",
    "na_companies",
    "fx_rates",
)
_FEEDS = {feed.name: feed for feed in schemas.FEEDS}


def extract_feed(source: Source, feed: schemas.Feed, dates: DateRange) -> DataFrame:
    """Extract and normalise a feed's quotes without joining the company master."""
    return extract.normalise_values(
        extract.extract_quotes(source.table(feed.quote_table), feed, dates)
    )


def _build_staged_feed(
    source: Source, feed: schemas.Feed, master: DataFrame, dates: DateRange
) -> DataFrame:
    return extract.attach_company(extract_feed(source, feed, dates), master)


def load_company_masters(
    source: Source, datasets: Iterable[str] = DATASETS
) -> dict[str, DataFrame]:
    """Load the normalised company master for each feed in ``datasets``, querying a database only once per master."""
    feeds = (_FEEDS[dataset] for dataset in datasets if dataset in _FEEDS)
    return {
        feed.name: extract.extract_companies(source.reusable(feed.master_table))
        for feed in feeds
    }


def build_staged_datasets(
    source: Source,
    dates: DateRange = DateRange(),
    datasets: Collection[str] = DATASETS,
    masters: Mapping[str, DataFrame] | None = None,
) -> Staged:
    """Build the requested datasets ('na', 'global' or 'fx'), keyed by name, without validating or writing them."""
    masters = masters or load_company_masters(source, datasets)
    return {
        dataset: (
            _build_staged_feed(source, _FEEDS[dataset], masters[dataset], dates)
            if dataset != schemas.FX_DATASET
            else extract.extract_fx(source.table("fx_rates"))
        )
        for dataset in datasets
    }


def build_staged_dataset(
    source: Source, dataset: str, dates: DateRange = DateRange()
) -> DataFrame:
    """Build a single dataset with :func:`build_staged_datasets`."""
    return build_staged_datasets(source, dates, [dataset])[dataset]


def check_masters(
    source: Source, datasets: Iterable[str] = DATASETS
) -> dict[str, DataFrame]:
    """Load and return the company masters, raising on a duplicate ``gvkey`` as it would fan out the quote join."""
    masters = load_company_masters(source, datasets)

    def check_master(feed: str) -> None:
        check_unique_key(masters[feed], ["gvkey"], _FEEDS[feed].master_table)

    run_concurrently(source.spark, check_master, masters)
    return masters


def _staged_table(spark: SparkSession, folder: str, dataset: str) -> OverwriteTable:
    return OverwriteTable(spark, f"{folder}/{dataset}", schemas.STAGED[dataset])


def stage_sources(
    source: Source,
    output: str,
    dates: DateRange = DateRange(),
    datasets: Collection[str] = DATASETS,
    fmt: str = files.CSV,
    write: bool = True,
    origin: str | None = None,
    csv_codec: str | None = None,
) -> Staged:
    """Validate the company masters, write each dataset to ``<output>/<dataset>`` and read the tables back.

    A rerun overwrites existing data. With ``write=False``, the same rows are returned without being written.
    ``origin`` is the source fingerprint used by :func:`find_stale_datasets`. ``csv_codec`` sets the compression for
    CSV files, which repeat the company attributes on every row.
    """
    staged = build_staged_datasets(
        source, dates, datasets, check_masters(source, datasets)
    )

    def write_dataset(dataset: str) -> tuple[str, DataFrame]:
        table = _staged_table(source.spark, output, dataset)
        table.replace(staged[dataset], fmt, origin=origin, csv_codec=csv_codec)
        return dataset, table.read()

    with balanced_scans(source.spark):
        return (
            dict(run_concurrently(source.spark, write_dataset, staged))
            if write
            else staged
        )


def find_stale_datasets(
    spark: SparkSession, folder: str, origin: str | None
) -> list[str]:
    """List the datasets in ``folder`` not fully staged from ``origin``, or all datasets if ``origin`` is unknown."""
    return [
        dataset
        for dataset in DATASETS
        if not _staged_table(spark, folder, dataset).is_from(origin)
    ]


def read_staged(spark: SparkSession, location: str | Mapping[str, str]) -> Staged:
    """Read the staged datasets with their declared schemas from a folder or a mapping of dataset names to paths.

    For a folder, read each table written by :func:`stage_sources`, falling back to ``<dataset>.csv`` if it is missing.
    """

    def read_dataset(dataset: str) -> DataFrame:
        if not isinstance(location, str):
            return read_location(spark, location[dataset], schemas.STAGED[dataset])
        table = _staged_table(spark, location, dataset)
        if not table.exists() and filesystem.exists(spark, f"{table.path}.csv"):
            return files.read_table(spark, f"{table.path}.csv", table.schema, files.CSV)
        return table.read()

    if not isinstance(location, str) and location.keys() != set(DATASETS):
        raise ValueError(f"give a path for each of {', '.join(DATASETS)}")
    return dict(zip(DATASETS, run_concurrently(spark, read_dataset, DATASETS)))


def count_staged(staged: Staged) -> DataFrame:
    """Return the row count, distinct company or currency count (``n_keys``) and date range per dataset and year."""
    combined = union_all(
        df.selectExpr(
            f"'{dataset}' AS dataset",
            "datadate",
            f"{'gvkey' if dataset in _FEEDS else 'tocurd'} AS key",
        )
        for dataset, df in staged.items()
    )
    return combined.groupBy("dataset", F.year("datadate").alias("year")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT key) AS n_keys"),
        F.expr("min(datadate) AS first_date"),
        F.expr("max(datadate) AS last_date"),
    )
