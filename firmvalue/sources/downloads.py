"""Read and parse manually downloaded quote files.

Columns and their order vary by file, and some lines are malformed. Spark's CSV reader assumes one schema for all files
and cannot report which line failed, so the files are read as text and each line is joined to its file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.functions.numbers import whole_number
from firmvalue.functions.text import (
    PADDING_CHARS,
    parse_date,
    parse_finite_number,
    clean_text_array,
    unpad,
)
from firmvalue.operators.ranking import number_rows
from firmvalue.parallel import spread
from firmvalue.sources.workspace import broadcast_if_small, materialize

QUOTE_COLUMNS = {
    "gvkey": "string",
    "iid": "string",
    "datadate": "date",
    "ajex": "double",
    "curcd": "string",
    "prcc": "double",
    "trf": "double",
    "csho": "double",
    "conm": "string",
    "gsubind": "int",
    "loc": "string",
}

_OK = "ok"
_PARSERS = {
    "string": lambda text: text,
    "date": parse_date,
    "double": parse_finite_number,
    "int": lambda text: whole_number(parse_finite_number(text)),
}
_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_PATTERN = r'[ \t]*+"((?:[^"]++|"")*+)"'
# Matches each field and its trailing comma. Matching stops early at an unclosed quotation mark.
_FIELD_PATTERN = rf'\G((?:{_QUOTED_PATTERN}|(?![ \t]*+"))[^,]*+),'


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if a quotation mark is unclosed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(unpad(field).startswith('"'), unescaped).otherwise(field)

    all_quotes_closed = F.array_join(raw_fields, ",") == line
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        all_quotes_closed, F.transform(raw_fields, unquote)
    )


def _parse_header(header: Column) -> Column:
    return F.transform(
        _split_fields(F.regexp_replace(header, rf"\A{_BYTE_ORDER_MARK}", "")), unpad
    )


def _detect_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's column count (``width``) and its quote column positions under each feed's column names."""

    def build_positions_expr(feed: schemas.Feed) -> str:
        name_literals = ", ".join(
            f"'{feed.column_for.get(name, name)}'" for name in QUOTE_COLUMNS
        )
        position_expr = "CAST(nullif(array_position(names, name), 0) AS INT)"
        return f"transform(array({name_literals}), name -> {position_expr}) AS at_{feed.name}"

    headers = lines.filter("line_no = 1").select(
        "file_id", _parse_header(F.col("line")).alias("names")
    )
    layouts = headers.selectExpr(
        "file_id",
        "array_size(names) AS width",
        *map(build_positions_expr, schemas.FEEDS),
    )
    return broadcast_if_small(layouts)


def parse_download_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank data line into a typed quote with a validation ``status``.

    The status is 'bad_fields' if the line does not match its header, 'bad_key' if either ID is missing, 'bad_date' if
    the date is missing or invalid, and 'ok' otherwise. Invalid lines keep only their file ID, line number, feed and
    status. Unparseable numbers and missing columns are null.
    """
    metadata_cols = ["file_id", "line_no", "feed"]
    monthly_feed = schemas.NORTH_AMERICA.name
    daily_feed = schemas.GLOBAL.name
    data_lines = lines.filter(
        (F.col("line_no") > 1) & (F.ltrim("line", F.lit(PADDING_CHARS)) != "")
    )
    positions_expr = (
        f"IF(feed = '{monthly_feed}', at_{monthly_feed}, at_{daily_feed}) AS positions"
    )
    with_layout = data_lines.join(_detect_layouts(lines), "file_id", "left").selectExpr(
        *metadata_cols, "line", "width", positions_expr
    )
    selected_fields = F.expr("transform(positions, at -> try_element_at(fields, at))")
    tokenized = (
        spread(with_layout, "file_id", "line_no")
        .withColumn("fields", _split_fields(F.col("line")))
        .withColumn(
            "texts", F.when(F.expr("array_size(fields) = width"), selected_fields)
        )
        .withColumn("texts", clean_text_array("texts"))
    )
    parsed_cols = {
        name: _PARSERS[dtype](F.col("texts")[i])
        for i, (name, dtype) in enumerate(QUOTE_COLUMNS.items())
    }
    status = F.expr(
        "CASE WHEN texts IS NULL THEN 'bad_fields' WHEN gvkey IS NULL OR iid IS NULL THEN 'bad_key'"
        f" WHEN datadate IS NULL THEN 'bad_date' ELSE '{_OK}' END"
    )
    masked_cols = (
        f"IF(status = '{_OK}', {name}, NULL) AS {name}" for name in QUOTE_COLUMNS
    )
    return (
        tokenized.withColumns(parsed_cols)
        .withColumn("status", status)
        .selectExpr(*metadata_cols, "status", *masked_cols)
    )


def parse_valid_quotes(lines: DataFrame) -> DataFrame:
    """Return conformed quotes for the lines with status 'ok'.

    The parsed lines are materialized first; otherwise the optimizer would inline the whole parsing expression into
    this filter and every downstream filter.
    """
    return (
        materialize(parse_download_lines(lines))
        .filter(F.col("status") == _OK)
        .select("feed", *QUOTE_COLUMNS)
    )


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder into ``file_id, line_no, feed, line`` rows, with each file's ``path``.

    File IDs are assigned in path order, and each file's feed is detected from its header. Large files are still read
    in parallel: lines are numbered by block offset and position within the block.
    """
    raw_lines = spark.read.text(folder).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS read_order",
        "value AS line",
    )
    lines = number_rows(
        raw_lines, by=["path"], order=["block", "read_order"]
    ).selectExpr("path", "place AS line_no", "line")
    is_monthly = F.arrays_overlap(
        _parse_header(F.col("line")),
        F.lit(list(schemas.NORTH_AMERICA.column_for.values())),
    )
    file_feeds = lines.filter("line_no = 1").select(
        "path",
        F.when(is_monthly, schemas.NORTH_AMERICA.name)
        .otherwise(schemas.GLOBAL.name)
        .alias("feed"),
    )
    numbered_files = number_rows(file_feeds, by=(), order=["path"]).selectExpr(
        "path", "place AS file_id", "feed"
    )
    return lines.join(broadcast_if_small(numbered_files), "path").select(
        *schemas.DOWNLOAD_LINES, "path"
    )
