"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from firmvalue import queries, schemas
from firmvalue.analytics.sampling import stratified_company_sample
from firmvalue.config import VIEWS, BoardQuery, BuildConfig, DateRange
from firmvalue.errors import DataError
from firmvalue.operators import boards
from firmvalue.operators.checks import check_zero_sum
from firmvalue.operators.extract import subset_company_years
from firmvalue.operators.labels import RETIRED_GROUPS
from firmvalue.plans import publishing, refresh, releases, reports, staging, variants
from firmvalue.plans.build import Build, build_from_downloads, build_from_staged_files
from firmvalue.session import create_session
from firmvalue.sources import files
from firmvalue.sources.catalog import Folder, Source
from firmvalue.sources.database import Database
from firmvalue.sources.downloads import read_download_folder
from firmvalue.sources.stored import overwrite_table
from firmvalue.sources.workspace import checkpoint
from firmvalue.streaming.arrivals import read_file_stream
from firmvalue.streaming.jobs import STREAM_JOBS

Settings = TypeVar("Settings")


def _pair(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, json.JSONDecodeError) as error:
        raise ArgumentTypeError(f"cannot read {path}: {error}") from error


def _source_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("input tables").add_argument
    repeatable = {"type": _pair, "action": "append", "default": []}
    add("--source", required=True, help="a folder of tables, or a JDBC URL")
    add(
        "--source-format",
        choices=files.FORMATS,
        default=files.PARQUET,
        help="of the tables in a folder",
    )
    add(
        "--login",
        type=_json_file,
        default={},
        help="JSON file of connection properties, such as user and password",
    )
    add(
        "--table",
        **repeatable,
        metavar="NAME=WHERE",
        help="another path, job output or database name for a table",
    )
    add(
        "--column",
        **repeatable,
        metavar="NAME=STORED",
        help="a column that is stored under another name",
    )


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the folder in which the job keeps its tables"
    )


def _staged_options(parser: ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add(
        "--staged",
        help="the output of 'stage', or a folder with na.csv, global.csv and fx.csv",
    )
    add(
        "--files",
        nargs=3,
        metavar=("NA", "GLOBAL", "FX"),
        help="the paths of the two staged feeds and of the rates",
    )


def _format_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--format",
        choices=files.FORMATS,
        default=files.CSV,
        help="of the tables that are written",
    )


def _date_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("extract").add_argument
    add(
        "--start",
        type=date.fromisoformat,
        help=f"first quote date (default {DateRange.start})",
    )
    add(
        "--end",
        type=date.fromisoformat,
        help=f"last quote date (default {DateRange.end})",
    )


def _build_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("build").add_argument
    add(
        "--years",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help=f"default {BuildConfig.years}",
    )
    add(
        "--base-year",
        type=int,
        help=f"money is carried to its December (default {BuildConfig.base_year})",
    )
    add(
        "--size-floor",
        type=float,
        help=f"least peak cap, in billions of dollars (default {BuildConfig.size_floor})",
    )
    add(
        "--excluded-companies",
        nargs="*",
        metavar="GVKEY",
        help="replaces the built-in list",
    )
    add(
        "--excluded-countries",
        nargs="*",
        metavar="LOC",
        help="replaces the built-in list",
    )


def _board_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("leaderboard").add_argument
    add(
        "--period",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="default: the latest twenty years",
    )
    add("--country", help="a country's label")
    add("--sector", help="a sector's label")
    add(
        "--max-rows",
        type=int,
        help=f"half from the top and half from the bottom (default {BoardQuery.max_rows})",
    )
    add(
        "--search", help="a POSIX regular expression that names must match, in any case"
    )
    add(
        "--active-in-first-year",
        action="store_true",
        help="only companies present in the period's first year",
    )
    add(
        "--active-in-last-year",
        action="store_true",
        help="only companies present in its last year",
    )
    add(
        "--relabel",
        type=_pair,
        nargs="*",
        metavar="GROUP=SECTOR",
        help="replaces the built-in retired groups",
    )


def _create_settings(settings_cls: type[Settings], options: dict) -> Settings:
    """Create a settings dataclass from the options matching its fields, using defaults for missing or None values."""
    values = {
        field.name: options[field.name]
        for field in fields(settings_cls)
        if options.get(field.name) is not None
    }
    return settings_cls(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
    )


def _get_date_range(args: Namespace) -> DateRange:
    return _create_settings(DateRange, vars(args))


def _get_build_config(args: Namespace) -> BuildConfig:
    return _create_settings(BuildConfig, vars(args))


def _get_leaderboard_query(args: Namespace) -> BoardQuery:
    return _create_settings(BoardQuery, vars(args) | {"years": args.period})


def _get_retired_groups(args: Namespace) -> dict[int, str]:
    return (
        RETIRED_GROUPS
        if args.relabel is None
        else {int(group): sector for group, sector in args.relabel}
    )


def _get_staged_paths(args: Namespace) -> str | dict[str, str]:
    return args.staged or dict(zip(staging.DATASETS, args.files))


def _scenarios(path: str) -> dict[str, BuildConfig]:
    scenarios = _json_file(path)
    valid_keys = {field.name for field in fields(BuildConfig)}
    if (
        unknown_keys := {name for settings in scenarios.values() for name in settings}
        - valid_keys
    ):
        raise ArgumentTypeError(
            f"unknown settings {sorted(unknown_keys)}; choose from {sorted(valid_keys)}"
        )
    return {
        name: _create_settings(BuildConfig, settings)
        for name, settings in scenarios.items()
    }


def _create_source(spark: SparkSession, args: Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        return Database(
            spark,
            args.source,
            args.login,
            dict(args.table),
            dict(args.column),
            _get_date_range(args),
        )
    return Folder(
        spark, args.source, args.source_format, dict(args.table), dict(args.column)
    )


def _print_rows(df: DataFrame) -> None:
    """Print every row."""
    df = checkpoint(df)
    df.withColumnsRenamed(boards.HEADINGS).show(df.count(), truncate=False)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Extract both feeds and the rates, and stage them as files."""
    staged = staging.stage_sources(
        _create_source(spark, args),
        args.output,
        _get_date_range(args),
        args.datasets,
        args.format,
        write=not args.no_write,
    )
    if args.no_write:
        _print_rows(staging.count_staged(staged).orderBy("dataset", "year"))


def build(spark: SparkSession, args: Namespace) -> None:
    """Build, check and publish the company-year table from staged files."""
    build_from_staged_files(
        spark,
        _get_staged_paths(args),
        args.output,
        _get_build_config(args),
        args.format,
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Build from staged files, write a complete release with lookups and column descriptions, and summarise it."""
    published = releases.publish_release(
        spark,
        _get_staged_paths(args),
        args.sectors,
        args.countries,
        args.output,
        _get_build_config(args),
    )
    _print_rows(
        releases.summarise_release(reports.labelled_years(published)).orderBy("year")
    )


def build_downloads(spark: SparkSession, args: Namespace) -> None:
    """Build, check and publish the company-year table from CSV files fetched by hand."""
    rates = files.read_table(spark, args.rates, schemas.FX_RATES, files.CSV)
    build_from_downloads(
        read_download_folder(spark, args.downloads),
        rates,
        args.output,
        _get_build_config(args),
        args.format,
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy the published company-years, or a slice of them, to files."""
    published = _create_source(spark, args).table("published_years")
    publishing.publish(
        subset_company_years(published, args.years, args.loc, args.industries),
        args.output,
        args.format,
    )


def board(spark: SparkSession, args: Namespace) -> None:
    """Print or store a leaderboard."""
    board_query = _get_leaderboard_query(args)
    labelled = reports.labelled_years(
        _create_source(spark, args), retired=_get_retired_groups(args)
    )
    table = boards.format_report_table(
        boards.leaderboard(labelled, board_query), board_query.view
    )
    if args.output:
        overwrite_table(table, f"{args.output}/board", args.format)
    else:
        _print_rows(table)


def run(spark: SparkSession, args: Namespace) -> None:
    """Stage, build, publish, and store and print all three leaderboards; after a stop, run it again to continue."""
    settings = (
        _get_build_config(args),
        _get_leaderboard_query(args),
        args.format,
        _get_retired_groups(args),
    )
    leaderboards = reports.run_from_feeds(
        _create_source(spark, args), args.output, *settings
    )
    stored = overwrite_table(leaderboards, f"{args.output}/boards", args.format)
    if not args.no_print:
        _print_rows(stored.orderBy(["board", "xval"], ascending=[True, False]))


def sweep(spark: SparkSession, args: Namespace) -> None:
    """Build under several named settings and store each company's totals."""
    years = [year for config in args.scenarios.values() for year in config.years]
    staged = staging.build_staged_datasets(
        _create_source(spark, args), BuildConfig(years=(min(years), max(years))).dates
    )
    overwrite_table(
        variants.parameter_sweep(staged, args.scenarios), f"{args.output}/sweep"
    )


def check(spark: SparkSession, args: Namespace) -> None:
    """Fail if a company master repeats an id or a published year does not balance."""
    source = _create_source(spark, args)
    staging.check_masters(source)
    check_zero_sum(source.table("published_years"))


def revise(spark: SparkSession, args: Namespace) -> None:
    """Merge the vendor's revisions into a stored copy of the monthly feed."""
    source = _create_source(spark, args)
    quotes = source.table("monthly_quotes")
    revisions = source.table("quote_revisions")
    refresh.merge_revisions(quotes, revisions, args.output)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Publish a rebuild from the revised feed, and store how each company-year moved."""
    changes = refresh.rebuild_after_revisions(
        _create_source(spark, args), args.output, _get_build_config(args), args.format
    )
    overwrite_table(changes, f"{args.output}/movements")


def release(spark: SparkSession, args: Namespace) -> None:
    """Replace the recent years of a stored copy of the published table with newly built ones."""
    source = _create_source(spark, args)
    rebuilt = Build.from_source(source, _get_build_config(args)).company_years
    refresh.merge_release(
        source.table("published_years"), rebuilt, args.output, args.from_year
    )


def sample(spark: SparkSession, args: Namespace) -> None:
    """Store a repeatable sample of each country's companies."""
    published = _create_source(spark, args).table("published_years")
    overwrite_table(
        stratified_company_sample(published, args.fraction, args.seed),
        f"{args.output}/sample",
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Bring a streamed table up to date with the files that have arrived since its last run."""
    job = STREAM_JOBS[args.job]
    job.run(
        read_file_stream(spark, args.inbox, job.arriving),
        _create_source(spark, args),
        f"{args.output}/{args.job}",
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run any job, audit, study or model with its default settings on a folder of Parquet tables."""
    result = queries.catalogue()[args.name](spark, args.source)
    if args.output:
        overwrite_table(result, f"{args.output}/{args.name}")
    else:
        result.show()


def create_parser() -> ArgumentParser:
    """Create the parser for all subcommands. Parsing sets ``command`` to the selected subcommand's handler."""
    parser = ArgumentParser(
        "firmvalue",
        description="Measure the value that companies create against the market.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for add_group in option_groups:
            add_group(subparser)
        return subparser.add_argument

    add = add_command(
        stage, _source_options, _output_option, _format_option, _date_options
    )
    add("--datasets", nargs="+", choices=staging.DATASETS, default=staging.DATASETS)
    add("--no-write", action="store_true", help="only print what would be staged")

    add_command(build, _staged_options, _output_option, _format_option, _build_options)

    add = add_command(publish, _staged_options, _output_option, _build_options)
    add("--sectors", required=True, help="the path of the sector lookup")
    add("--countries", required=True, help="the path of the country lookup")

    add = add_command(build_downloads, _output_option, _format_option, _build_options)
    add(
        "--downloads",
        required=True,
        help="a folder of quote files in either feed's layout",
    )
    add("--rates", required=True, help="a CSV file of exchange rates")

    add = add_command(export, _source_options, _output_option, _format_option)
    add("--years", type=int, nargs=2, metavar=("FIRST", "LAST"))
    add("--loc", help="a country code")
    add(
        "--industries",
        type=int,
        nargs=2,
        metavar=("FROM", "BELOW"),
        help="a range of eight-digit industry codes",
    )

    add = add_command(board, _source_options, _format_option, _board_options)
    add("--view", choices=VIEWS)
    add("--output", help="store the board in this folder instead of printing it")

    add = add_command(
        run,
        _source_options,
        _output_option,
        _format_option,
        _build_options,
        _board_options,
    )
    add("--no-print", action="store_true", help="only store the boards")

    add = add_command(sweep, _source_options, _output_option)
    add(
        "--scenarios",
        type=_scenarios,
        default=variants.STANDARD_SCENARIOS,
        help="JSON file: name -> build settings",
    )

    add_command(check, _source_options)
    add_command(revise, _source_options, _output_option)
    add_command(
        rebuild, _source_options, _output_option, _format_option, _build_options
    )

    add = add_command(release, _source_options, _output_option, _build_options)
    add("--from-year", type=int, required=True, help="the first year to replace")

    add = add_command(sample, _source_options, _output_option)
    add("--fraction", type=float, default=0.1)
    add("--seed", type=int, default=0)

    add = add_command(stream, _source_options, _output_option)
    add("job", choices=STREAM_JOBS)
    add("--inbox", required=True, help="the folder in which Parquet files arrive")

    add = add_command(query)
    add("name", choices=queries.catalogue(), metavar="NAME", help="one of: %(choices)s")
    add("--source", required=True, help="a folder of Parquet tables")
    add(
        "--output",
        help="store the result in this folder instead of printing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 on a data or configuration error."""
    args = create_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("firmvalue").setLevel(logging.INFO)
    try:
        args.command(spark or create_session(), args)
    except (DataError, ValueError, AnalysisException) as error:
        print(f"firmvalue: {error}", file=sys.stderr)
        return 1
    return 0
