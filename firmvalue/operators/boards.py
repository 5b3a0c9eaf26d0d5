"""Leaderboards of the companies, countries and sectors that created or destroyed the most value.

A leaderboard only filters and aggregates precomputed values. It never changes the market benchmark behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.config import ALL, COMPANIES, COUNTRIES, SECTORS, VIEWS, BoardQuery
from firmvalue.functions.aggregates import earliest_values, latest_values, precise_sum
from firmvalue.functions.patterns import java_pattern, to_java_pattern
from firmvalue.functions.text import display_name
from firmvalue.operators.labels import report_period
from firmvalue.operators.ranking import number_rows, add_rank_range, add_cutoffs
from firmvalue.parallel import spread
from firmvalue.sources.workspace import broadcast_if_small, checkpoint

_COMPANY_DETAILS = ("conm", "first_year", "last_year", "country", "sector")
_SELECTION_COLUMNS = ["country_choice", "sector_choice", "year_from", "year_to"]
_SEARCH_PREDICATE = "search_text = '' OR name RLIKE pattern"
_NAME_COLUMN = {COMPANIES: "company_name", COUNTRIES: "country", SECTORS: "sector"}
HEADINGS = {
    "position": "#",
    "company_name": "Company name",
    "value_billions": "Excess value ($B)",
    "country": "Country",
    "sector": "Sector",
    "from_year": "From",
    "to_year": "To",
    "n_companies": "Number of companies",
}


def period_totals(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each company's total ``xval``, first and last year, and latest name, country and sector."""
    return labelled.groupBy("gvkey", *by).agg(
        precise_sum("xval").alias("xval"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
        *latest_values("year", "conm", "country", "sector"),
    )


def compute_query_totals(labelled: DataFrame, query: BoardQuery) -> DataFrame:
    """Compute :func:`period_totals` for the rows matching a query. Filters apply to each year's own labels."""
    start_year, end_year = report_period(labelled, query.years)
    filtered = labelled.filter(F.col("year").between(start_year, end_year))
    for dimension, value in (("country", query.country), ("sector", query.sector)):
        if value != ALL:
            filtered = filtered.filter(F.col(dimension) == value)
    totals = period_totals(filtered)
    if query.active_in_first_year:
        totals = totals.filter(F.col("first_year") == start_year)
    if query.active_in_last_year:
        totals = totals.filter(F.col("last_year") == end_year)
    return totals


def aggregate_by_name(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate company totals by the display ``name`` for their ``board``; ``nco`` counts the ids per name.

    This merges a company that was relisted under a new id. The first year comes from its lowest id and the other
    details from its highest, so ``first_year`` can be later than ``last_year``.
    """
    name = (
        F.when(F.col("board") == COMPANIES, display_name("conm"))
        .when(F.col("board") == COUNTRIES, F.col("country"))
        .otherwise(F.col("sector"))
    )
    return totals.groupBy(*by, name.alias("name")).agg(
        precise_sum("xval").alias("xval"),
        F.expr("count(*) AS nco"),
        *earliest_values("gvkey", "first_year"),
        *latest_values("gvkey", "conm", "last_year", "country", "sector"),
    )


def search_names(entries: DataFrame, search_text: str) -> DataFrame:
    """Filter names by an unanchored, case-insensitive POSIX regex. An empty search keeps all rows."""
    return (
        entries.filter(F.col("name").rlike(to_java_pattern(search_text)))
        if search_text
        else entries
    )


def keep_top_and_bottom(
    entries: DataFrame, board_key: str, largest_max_rows: int
) -> DataFrame:
    """Truncate each board larger than ``max_rows`` to its top and bottom ``max_rows // 2`` rows, labelled in ``tb``.

    Ties at the cutoff are kept, and a row in both halves is 'Top'. Boards within the limit get a null ``tb``.
    """
    with_cutoffs = add_cutoffs(
        entries.withColumn("depth", F.expr("max_rows DIV 2")),
        [board_key],
        largest_max_rows // 2,
    )
    label = F.expr(
        "CASE WHEN xval >= top_cut THEN 'Top' WHEN xval <= bottom_cut THEN 'Bottom' END"
    )
    exceeds_limit = F.expr("group_size > max_rows")
    truncated = with_cutoffs.filter(~exceeds_limit | label.isNotNull())
    return truncated.select(
        *entries.columns, F.when(exceeds_limit, label).alias("tb")
    ).drop("max_rows")


def _build_boards(
    labelled: DataFrame, query: BoardQuery, views: Sequence[str], details: Sequence[str]
) -> DataFrame:
    totals = compute_query_totals(labelled, query).withColumn(
        "board", F.explode(F.lit(list(views)))
    )
    entries = search_names(aggregate_by_name(totals, ["board"]), query.search).select(
        "board", "name", "xval", *details
    )
    return keep_top_and_bottom(
        entries.withColumn("max_rows", F.lit(query.max_rows)), "board", query.max_rows
    )


def leaderboard(labelled: DataFrame, query: BoardQuery) -> DataFrame:
    """Build the leaderboard for one query: ``name, xval``, then company details or a group's ``nco``, and ``tb``."""
    details = _COMPANY_DETAILS if query.view == COMPANIES else ("nco",)
    return _build_boards(labelled, query, [query.view], details).drop("board")


def build_all_leaderboards(labelled: DataFrame, query: BoardQuery) -> DataFrame:
    """Build all three views for a query in one pass over the data: ``board, name, xval, nco, tb``."""
    return _build_boards(labelled, query, VIEWS, ["nco"])


def _aggregate_by_selection(labelled: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute :func:`period_totals` for each ``selection`` of period, country and sector.

    Each company-year is exploded to its own labels plus 'All', which turns the optional filters into an equi-join.
    Repartitioning by company first avoids a second shuffle after the join fans out the rows.
    """
    df = spread(labelled, "gvkey")
    for dimension in ("country", "sector"):
        df = df.withColumn(
            f"{dimension}_choice",
            F.explode(F.array_distinct(F.array(dimension, F.lit(ALL)))),
        )
    selected = df.join(selections, ["country_choice", "sector_choice"]).filter(
        "year BETWEEN year_from AND year_to"
    )
    return period_totals(selected, ["selection", "views"])


def build_requested_leaderboards(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """Build leaderboards for a table of saved queries in one pass: ``request_id, name, xval, nco, tb``.

    Requests that differ only in their board, search or size share their totals. A request with an invalid search text
    or an unknown board returns no rows and does not affect other requests.
    """
    valid = checkpoint(
        requests.filter(F.col("board").isin(*VIEWS))
        .withColumn("pattern", java_pattern("search_text"))
        .withColumnsRenamed({"country": "country_choice", "sector": "sector_choice"})
    ).filter("pattern IS NOT NULL")
    (largest_max_rows,) = valid.selectExpr("greatest(max(max_rows), 0)").first()
    # Each selection is keyed by its lowest request id and carries a bitmask of the requested boards.
    view_bit = F.coalesce(
        *(F.when(F.col("board") == view, 2**bit) for bit, view in enumerate(VIEWS))
    )
    selections = broadcast_if_small(
        valid.groupBy(_SELECTION_COLUMNS).agg(
            F.min("request_id").alias("selection"), F.bit_or(view_bit).alias("views")
        )
    )
    totals = _aggregate_by_selection(labelled, selections).withColumn(
        "board", F.explode(F.lit(list(VIEWS)))
    )
    entries = aggregate_by_name(
        totals.filter(view_bit.bitwiseAND(F.col("views")) > 0), ["selection", "board"]
    )
    keyed_requests = broadcast_if_small(
        valid.join(selections, _SELECTION_COLUMNS).drop(*_SELECTION_COLUMNS)
    )
    matches = entries.join(keyed_requests, ["selection", "board"]).filter(
        _SEARCH_PREDICATE
    )
    results = matches.select("request_id", "max_rows", "name", "xval", "nco")
    return keep_top_and_bottom(results, "request_id", largest_max_rows)


def compute_standings(
    labelled: DataFrame, years: tuple[int, int] | None = None
) -> DataFrame:
    """Rank every name on the company leaderboard overall, by country and by sector. Ties share a rank."""
    totals = compute_query_totals(labelled, BoardQuery(years=years)).withColumn(
        "board", F.lit(COMPANIES)
    )
    entries = aggregate_by_name(totals, []).select("name", "xval", "country", "sector")
    scopes_sql = "stack(3, 'overall', NULL, 'country', country, 'sector', sector) AS (scope, field)"
    ranked = add_rank_range(
        entries.selectExpr("*", scopes_sql),
        by=["scope", "field"],
        value="xval",
        name="name",
    )
    ranks = (
        f"max(IF(scope = '{name}', first_place, 0)) AS {name}_rank"
        for name in ("overall", "country", "sector")
    )
    return ranked.groupBy(entries.columns).agg(*map(F.expr, ranks))


def match_searches(entries: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each distinct, valid ``search_text`` to the rows whose name it matches. An empty search matches all rows.

    Names are hashed into buckets and the searches are replicated to every bucket, so neither table has to be small.
    """
    n_buckets = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patterns = (
        searches.select("search_text")
        .distinct()
        .withColumn("pattern", java_pattern("search_text"))
        .dropna()
    )
    replicated = broadcast_if_small(
        patterns.withColumn("block", F.expr(f"explode(sequence(0, {n_buckets - 1}))"))
    )
    matches = (
        entries.withColumn("block", F.pmod(F.hash("name"), n_buckets))
        .join(replicated, "block")
        .filter(_SEARCH_PREDICATE)
    )
    return matches.select("search_text", *entries.columns)


def format_report_table(board: DataFrame, view: str) -> DataFrame:
    """Format a leaderboard for display, highest value first. Values are rounded only after ranking."""
    details = ["country", "sector", "first_year AS from_year", "last_year AS to_year"]
    numbered = number_rows(
        board, by=[], order=[F.desc_nulls_last("xval"), F.asc_nulls_last("name")]
    )
    return numbered.selectExpr(
        "int(place) AS position",
        f"name AS {_NAME_COLUMN[view]}",
        "bround(xval, 1) AS value_billions",
        *(details if view == COMPANIES else ["nco AS n_companies"]),
    ).orderBy("position")


def build_chart_series(board: DataFrame) -> DataFrame:
    """Convert a leaderboard to bar chart data: 'Top' panel before 'Bottom', with ``bar`` 1 the lowest value in each."""
    numbered = number_rows(
        board, by=["tb"], order=[F.asc_nulls_last("xval"), F.asc_nulls_last("name")]
    )
    return numbered.selectExpr(
        "tb AS panel", "int(place) AS bar", "name", "xval"
    ).orderBy(F.desc("panel"), "bar")
