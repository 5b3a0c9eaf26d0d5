"""Input table sources. Jobs look up tables by name, independently of the underlying storage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from firmvalue import schemas
from firmvalue.sources import files, filesystem
from firmvalue.sources.stored import OverwriteTable, YearlyTable


class Source(Protocol):
    """Interface for loading the tables in :data:`firmvalue.schemas.TABLES` with their declared schemas."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        """Return the full table lazily, allowing predicate pushdown and column pruning."""

    def reusable(self, name: str) -> DataFrame:
        """Return the table in a form that is cheap to read repeatedly."""
        return self.table(name)

    def fingerprint(self, names: Iterable[str]) -> str | None:
        """Return a fingerprint that changes whenever any of the tables changes, or None if unsupported."""
        return None


def stored_schema(table: str, column_mapping: Mapping[str, str]) -> dict[str, str]:
    """Return a table's declared schema with the physical column names from ``column_mapping``."""
    return {
        column_mapping.get(name, name): dtype
        for name, dtype in schemas.TABLES[table].items()
    }


def read_location(
    spark: SparkSession, location: str, schema: schemas.Schema, fmt: str = files.CSV
) -> DataFrame:
    """Read a job output table or plain files, taking the file format from the extension and falling back to ``fmt``."""
    for table_cls in (OverwriteTable, YearlyTable):
        if (table := table_cls(spark, location, schema)).was_begun():
            return table.read()
    suffix = location.rpartition(".")[2]
    return files.read_table(
        spark, location, schema, suffix if suffix in files.FORMATS else fmt
    )


@dataclass(frozen=True)
class Folder(Source):
    """File-based source for tables stored as ``<path>/<name>.parquet`` or ``<path>/<name>.csv``.

    ``locations`` overrides the paths of individual tables, pointing to plain files or job output tables.
    ``columns`` maps declared column names to physical names where they differ.
    """

    spark: SparkSession = field(repr=False)
    path: str
    fmt: str = files.PARQUET
    locations: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        schema = stored_schema(name, self.columns)
        if name in self.locations:
            df = read_location(self.spark, self.locations[name], schema, self.fmt)
        else:
            df = files.read_table(self.spark, self._usual_path(name), schema, self.fmt)
        return df.toDF(*schemas.TABLES[name]) if self.columns else df

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a hash of the paths, sizes and modification times of the tables' files."""
        return filesystem.fingerprint(
            self.spark,
            [self.locations.get(name, self._usual_path(name)) for name in names],
        )

    def _usual_path(self, name: str) -> str:
        return f"{self.path}/{name}.{self.fmt}"
