"""Helpers for building inline test tables and DuckDB views of the sample data. All companies are fictional."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firmvalue import Folder, schemas
from firmvalue.queries import sql
from firmvalue.sources.catalog import Source

Prices = Mapping[tuple[str, str], list[float | None]]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {
    "string": str,
    "double": float,
    "int": int,
    "bigint": int,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def make_arrow_table(
    schema: schemas.Schema, rows: Iterable[Mapping | tuple] | str
) -> pa.Table:
    """Build an Arrow table from tuples, dicts or CSV text (with a header and NA for null). Missing columns are null."""
    if isinstance(rows, str):
        reader = csv.DictReader(line.strip() for line in rows.strip().splitlines())
        rows = [
            {
                name: _PARSERS[schema[name]](text)
                for name, text in row.items()
                if text != "NA"
            }
            for row in reader
        ]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_dataframe(
    spark: SparkSession,
    schema: schemas.Schema | str,
    rows: Iterable[Mapping | tuple] | str,
) -> DataFrame:
    """Build a DataFrame using :func:`make_arrow_table`. The schema may also be a DDL string."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


@dataclass(frozen=True)
class InMemorySource(Source):
    """A source backed by in-memory tables. Tables that are not provided are empty."""

    spark: SparkSession = field(repr=False)
    given: Mapping[str, object] = field(repr=False)

    def table(self, name: str) -> DataFrame:
        data = self.given.get(name, [])
        return (
            data
            if isinstance(data, DataFrame)
            else make_dataframe(self.spark, schemas.TABLES[name], data)
        )


def make_usd_market(
    spark: SparkSession, na_prices: Prices, global_prices: Prices | None = None
) -> InMemorySource:
    """Build market feeds with one billion shares per issue and monthly USD prices starting in November 2018.

    A price of None means there is no quote for that month.
    """
    dates = [date(2018 + month // 12, month % 12 + 1, 28) for month in range(10, 20)]
    tables = {"fx_rates": [(day, "USD", 1.0, None) for day in dates]}
    for feed, issues in zip(schemas.FEEDS, (na_prices, global_prices or {})):
        columns = feed.column_for
        constant_fields = {
            columns["ajex"]: 1,
            columns["trf"]: 1,
            columns["curcd"]: "USD",
            columns["csho"]: 1e9,
            **feed.required_flags,
        }
        tables[feed.master_table] = [
            {"gvkey": gvkey} for gvkey in {gvkey for gvkey, _ in issues}
        ]
        tables[feed.quote_table] = [
            {
                "gvkey": gvkey,
                "iid": iid,
                "datadate": day,
                columns["prcc"]: price,
                **constant_fields,
            }
            for (gvkey, iid), prices in issues.items()
            for day, price in zip(dates, prices)
            if price is not None
        ]
    return InMemorySource(spark, tables)


def create_duckdb_views(
    folder: Folder, **overrides: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the folder, using ``overrides`` where provided."""
    connection = duckdb.connect(config={"threads": 1})
    for name in schemas.TABLES:
        if name in overrides:
            connection.register(name, overrides[name])
        else:
            connection.read_parquet(f"{folder.path}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(name: str, folder: Folder, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL statement in DuckDB and return the result as an Arrow table."""
    return (
        create_duckdb_views(folder, **overrides)
        .sql(sql.build_statement(name))
        .to_arrow_table()
    )
