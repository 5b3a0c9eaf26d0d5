"""Read and write CSV and Parquet files with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.errors import MissingColumnError
from firmvalue.functions.numbers import nan_to_null, whole_number
from firmvalue.functions.text import NULL_TEXT, parse_date, tidy_text
from firmvalue.schemas import Schema

CSV, PARQUET = FORMATS = ("csv", "parquet")

# Embedded quotation marks are escaped by doubling, so backslashes are treated literally.
_CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": NULL_TEXT}
_TRIM_OPTIONS = ("ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace")
# External files may need trimming and may be huge. Splitting them across tasks requires one record per line.
_EXTERNAL_CSV_OPTIONS = _CSV_OPTIONS | dict.fromkeys(_TRIM_OPTIONS, True)
# Internal files preserve all text, including line breaks. Multiline CSV is not splittable, so file size is capped.
_INTERNAL_CSV_OPTIONS = (
    _CSV_OPTIONS
    | dict.fromkeys(_TRIM_OPTIONS, False)
    | {"lineSep": "\n", "multiLine": True, "maxRecordsPerFile": 200_000}
)
# Dates come in two formats, and spreadsheets write integers in scientific notation such as 4.5e7.
_CSV_READ_TYPES = {"date": "string", "int": "double"}


def _convert_column(name: str, dtype: str) -> Column:
    if dtype == "string":
        return tidy_text(name)
    convert = {"date": parse_date, "int": whole_number, "double": nan_to_null}.get(
        dtype
    )
    return convert(F.col(name)) if convert else F.col(name)


def _read_csv(
    spark: SparkSession, path: str, schema: Schema, options: Mapping[str, object]
) -> DataFrame:
    header = [name.strip() for name in spark.read.options(**options).csv(path).columns]
    if missing := [name for name in schema if name not in header]:
        raise MissingColumnError(f"{path} lacks the columns {', '.join(missing)}")
    # Spark applies a CSV schema by position, so the read schema must follow the header's column order.
    read_types = {
        name: _CSV_READ_TYPES.get(dtype, dtype) for name, dtype in schema.items()
    }
    read_schema = {f"`{name}`": read_types.get(name, "string") for name in header}
    raw_df = (
        spark.read.options(**options, enforceSchema=False, mode="FAILFAST")
        .schema(schemas.to_ddl(read_schema))
        .csv(path)
    )
    return raw_df.select(
        *(_convert_column(name, dtype).alias(name) for name, dtype in schema.items())
    )


def _is_csv(fmt: str) -> bool:
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
    return fmt == CSV


def read_table(spark: SparkSession, path: str, schema: Schema, fmt: str) -> DataFrame:
    """Read the declared columns of a file or folder by name, ignoring any others.

    For CSV, surrounding whitespace and any byte-order mark are stripped; empty fields, ``NA`` and NaN become null; and
    dates are parsed as yyyy-mm-dd or yyyymmdd. An unparseable number fails the job.
    """
    if _is_csv(fmt):
        return _read_csv(spark, path, schema, _EXTERNAL_CSV_OPTIONS)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str,
    partition_by: tuple[str, ...] = (),
    csv_codec: str | None = None,
) -> None:
    """Write a DataFrame to a new folder. CSV has a header and uses ``NA`` for nulls; Parquet may be partitioned.

    ``csv_codec`` sets the CSV compression codec, such as 'gzip' or 'lz4'. Readers detect it automatically.
    """
    if _is_csv(fmt):
        df.write.options(**_INTERNAL_CSV_OPTIONS).csv(path, compression=csv_codec)
    elif partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(
            path
        )
    else:
        df.write.parquet(path)


def read_internal_table(
    spark: SparkSession, path: str, schema: Schema, fmt: str
) -> DataFrame:
    """Read a table written by :func:`write_table`, with the same column handling as :func:`read_table`."""
    if _is_csv(fmt):
        return _read_csv(spark, path, schema, _INTERNAL_CSV_OPTIONS)
    return read_table(spark, path, schema, fmt).selectExpr(*schema)
