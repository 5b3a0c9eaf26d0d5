"""Job output tables with atomic commits, implemented without a table format.

Each write goes to a new directory and is committed by a marker file, so readers never see a partial write and a failed
job leaves the table unchanged. Superseded data is never overwritten or deleted; it is archived in ``_superseded``,
which readers ignore. A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from firmvalue import schemas
from firmvalue.errors import IncompleteOutputError
from firmvalue.functions.aggregates import latest_values
from firmvalue.schemas import Schema
from firmvalue.sources import files, filesystem

_log = logging.getLogger(__name__)

_COMMITTED = "_COMMITTED"
_SNAPSHOT = "_SNAPSHOT"
_FORMAT = "_FORMAT_"
_ORIGIN = "_ORIGIN_"
_SUPERSEDED = "_superseded"
_VERSION, _COMMIT = "version-", "commit="


def _parse_path_number(path: str, prefix: str) -> int:
    return int(re.findall(rf"/{prefix}(-?\d+)", path)[-1])


def _incomplete_output_error(path: str) -> IncompleteOutputError:
    return IncompleteOutputError(
        f"{path} is absent or half-written; run the job that writes it again"
    )


def _commit(spark: SparkSession, directory: str, *markers: str) -> None:
    for marker in (*markers, _COMMITTED):
        filesystem.touch(spark, f"{directory}/{marker}")
    _log.info("wrote %s", directory)


class OverwriteTable:
    """A CSV or Parquet table that is fully replaced on each write. External tools can read ``<path>/current``."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.current = f"{self.path}/current"

    def was_begun(self) -> bool:
        """Return whether any write has started, committed or not."""
        return bool(
            filesystem.glob(
                self.spark,
                f"{self.path}/{{current,_draft-*,{_SUPERSEDED}/{_VERSION}*}}",
            )
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._finished() is not None

    def is_from(self, origin: str | None) -> bool:
        """Return whether the current version was committed with this ``origin``. Always false for ``None``."""
        markers = (_COMMITTED, f"{_ORIGIN}{origin}")
        return origin is not None and all(
            filesystem.exists(self.spark, f"{self.current}/{name}") for name in markers
        )

    def replace(
        self,
        df: DataFrame,
        fmt: str = files.PARQUET,
        partition_by: tuple[str, ...] = (),
        origin: str | None = None,
        csv_codec: str | None = None,
    ) -> None:
        """Overwrite the table with ``df``. Only Parquet is partitioned. ``origin`` identifies the input version."""
        with filesystem.draft_folder(self.spark, self.path) as staging_dir:
            files.write_table(
                df.selectExpr(*self.schema), staging_dir, fmt, partition_by, csv_codec
            )
            if filesystem.exists(self.spark, self.current):
                filesystem.move(
                    self.spark,
                    self.current,
                    self._version(max(self._versions(), default=0) + 1),
                )
            filesystem.move(self.spark, staging_dir, self.current)
        _commit(
            self.spark,
            self.current,
            f"{_FORMAT}{fmt}",
            *([f"{_ORIGIN}{origin}"] if origin else []),
        )

    def read(self) -> DataFrame:
        """Read the latest committed version in the format it was written in."""
        if not (directory := self._finished()):
            raise _incomplete_output_error(self.path)
        (marker,) = filesystem.glob(self.spark, f"{directory}/{_FORMAT}*")
        return files.read_internal_table(
            self.spark, directory, self.schema, fmt=marker.rpartition(_FORMAT)[2]
        )

    def _version(self, version: int | str) -> str:
        return f"{self.path}/{_SUPERSEDED}/{_VERSION}{version}"

    def _versions(self, suffix: str = "") -> list[int]:
        return [
            _parse_path_number(path, _VERSION)
            for path in filesystem.glob(self.spark, self._version("[0-9]*") + suffix)
        ]

    def _finished(self) -> str | None:
        """Return the latest committed directory, falling back to the archive if a job failed mid-swap."""
        if filesystem.exists(self.spark, f"{self.current}/{_COMMITTED}"):
            return self.current
        archived_versions = self._versions(f"/{_COMMITTED}")
        return self._version(max(archived_versions)) if archived_versions else None


class _IncrementalTable:
    """Base class for tables stored as a sequence of numbered commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def was_begun(self) -> bool:
        """Return whether any write has started, committed or not."""
        return bool(self._find())

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._marked(_COMMITTED))

    def commits(self) -> list[int]:
        """Return the completed commit numbers, oldest first. Raise if there are none."""
        if not (completed := self._marked(_COMMITTED)):
            raise _incomplete_output_error(self.path)
        return completed

    def _find(self, suffix: str = "") -> list[str]:
        return filesystem.glob(self.spark, f"{self.path}/{_COMMIT}[0-9]*{suffix}")

    def _marked(self, marker: str) -> list[int]:
        return sorted(
            _parse_path_number(path, _COMMIT) for path in self._find(f"/{marker}")
        )

    def _folder(self, commit: int) -> str:
        return f"{self.path}/{_COMMIT}{commit}"

    def _new_folder(self) -> str:
        return self._folder(
            max((_parse_path_number(path, _COMMIT) for path in self._find()), default=0)
            + 1
        )


def overwrite_table(df: DataFrame, path: str, fmt: str = files.PARQUET) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = OverwriteTable(df.sparkSession, path, dict(df.dtypes))
    table.replace(df, fmt)
    return table.read()


class YearlyTable(_IncrementalTable):
    """A Parquet table partitioned by year, where each write overwrites only the affected partitions.

    Input rows must have a ``year`` column, which need not be part of the read ``schema``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        super().__init__(spark, path)
        self.schema = schema

    def replace_years(self, df: DataFrame, emptied: Iterable[int] = ()) -> None:
        """Atomically overwrite the years in ``df``. Years in ``emptied`` are overwritten even without new rows."""
        commit_dir = self._new_folder()
        columns = {**self.schema, "year": "int"}
        files.write_table(
            df.selectExpr(*columns), commit_dir, files.PARQUET, partition_by=("year",)
        )
        for year in emptied:
            filesystem.make_folder(self.spark, f"{commit_dir}/year={year}")
        _commit(self.spark, commit_dir)

    def create_from(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self.exists():
            self.replace_years(df)

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``years``."""
        committed = set(self.commits())
        partitions = sorted(
            (_parse_path_number(path, _COMMIT), path) for path in self._find("/year=*")
        )
        latest_by_year = {
            _parse_path_number(path, "year="): path
            for commit, path in partitions
            if commit in committed
        }
        reader = self.spark.read.schema(schemas.to_ddl(self.schema)).option(
            "basePath", self.path
        )
        selected_paths = [
            path
            for year, path in latest_by_year.items()
            if years is None or year in years
        ]
        return reader.parquet(*selected_paths).selectExpr(*self.schema)


class UpsertTable(_IncrementalTable):
    """A merge-on-read Parquet table. Upserts write only changed rows, and reads return the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 50,
    ):
        super().__init__(spark, path)
        self.key = tuple(key)
        self.compact_after = compact_after

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. Idempotent, so a batch can be replayed."""
        self._write(df)
        if len(live_commits := self._live_commits()) > self.compact_after:
            self._write(self.read(), _SNAPSHOT)
            self._set_aside(before=live_commits[0])

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        live_commits = self._live_commits()
        df = self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, live_commits)
        )
        columns = df.drop("commit").columns
        if len(live_commits) > 1:
            df = df.groupBy(*self.key).agg(
                *latest_values(
                    "commit", *(name for name in columns if name not in self.key)
                )
            )
        return df.selectExpr(*columns)

    def _write(self, df: DataFrame, *markers: str) -> None:
        commit_dir = self._new_folder()
        files.write_table(df, commit_dir, files.PARQUET)
        _commit(self.spark, commit_dir, *markers)

    def _set_aside(self, before: int) -> None:
        """Archive old commits to keep directory listings small.

        Newly compacted commits stay until the next compaction because a reader may still be using them.
        """
        for commit_dir in self._find():
            if (commit := _parse_path_number(commit_dir, _COMMIT)) < before:
                filesystem.move(
                    self.spark,
                    commit_dir,
                    f"{self.path}/{_SUPERSEDED}/{_COMMIT}{commit}",
                )

    def _live_commits(self) -> list[int]:
        """Return the commits a reader must merge: the latest full snapshot and all later upserts."""
        commits = self.commits()
        latest_snapshot = max(
            set(commits).intersection(self._marked(_SNAPSHOT)), default=0
        )
        return [commit for commit in commits if commit >= latest_snapshot]
