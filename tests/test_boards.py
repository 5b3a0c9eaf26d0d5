"""Test labels, filter choices and leaderboards on a small table with hand-computed expected results."""

from __future__ import annotations

import pytest

from firmvalue import BoardQuery, labelled_years, leaderboard, schemas
from firmvalue.operators import boards, labels
from tests.plans import physical_plan, recorded_plans
from tests.tables import InMemorySource, make_dataframe, collect_sorted_tuples

TABLES = {
    "published_years": """
        gvkey,year,conm,loc,gsubind,xval,mcend
        000010,2019,TWIN HOLDINGS,KOR,20105010,4,14
        000011,2017,TWIN Holdings,KOR,20105010,1,6
        000012,2018,OLD MEDIA,USA,25401020,2,22
        000012,2019,NEW MEDIA,USA,50201020,3,25
        000013,2019,LAND CO,DEU,40401010,-2,7
        000014,2019,NOCODE CO,QQQ,NA,0,1
        000015,2019,NEWCODE CO,USA,60201010,-6,9
        000016,2019,RIVER CO,DUP,10101010,1,3
    """,
    "sectors": [
        (1010, "Energy"),
        (2010, "Industry"),
        (2540, "Old media"),
        (5020, "Media & Entertainment"),
    ],
    "countries": [
        ("KOR", "Korea"),
        ("USA", "United States"),
        ("DEU", "Germany"),
        ("DUP", "Dup A"),
        ("DUP", "Dup B"),
    ],
}


@pytest.fixture(scope="module")
def labelled(spark):
    return labelled_years(InMemorySource(spark, TABLES))


def make_labelled_years(spark, values):
    rows = [
        {"gvkey": f"{n:06}", "year": 2019, "conm": name, "xval": xval}
        for n, (name, xval) in enumerate(values)
    ]
    return labelled_years(InMemorySource(spark, {"published_years": rows}))


def test_merges_ids_with_same_name_and_uses_latest_company_name(labelled):
    board = leaderboard(labelled, BoardQuery(max_rows=6))
    assert collect_sorted_tuples(
        board, "name", "xval", "first_year", "last_year", "tb"
    ) == [
        ("Land co", -2, 2019, 2019, None),
        ("New media", 5, 2018, 2019, None),
        ("Newcode co", -6, 2019, 2019, None),
        ("Nocode co", 0, 2019, 2019, None),
        ("River co", 1, 2019, 2019, None),
        ("Twin holdings", 5, 2019, 2017, None),
    ]


def test_includes_all_ties_at_cutoff(labelled):
    board = leaderboard(labelled, BoardQuery(max_rows=3))
    assert collect_sorted_tuples(board, "name", "tb") == [
        ("New media", "Top"),
        ("Newcode co", "Bottom"),
        ("Twin holdings", "Top"),
    ]


def test_top_takes_precedence_over_bottom_and_null_totals_are_unranked(spark):
    company_years = make_labelled_years(
        spark, [("A", 1.0), ("B", 1.0), ("C", 1.0), ("D", None)]
    )
    assert collect_sorted_tuples(
        leaderboard(company_years, BoardQuery(max_rows=2)), "name", "tb"
    ) == [(name, "Top") for name in "ABC"]


def test_duplicate_country_code_is_not_double_counted(labelled):
    assert collect_sorted_tuples(
        leaderboard(labelled, BoardQuery("Countries")), "name", "xval", "nco"
    ) == [
        ("Dup B", 1, 1),
        ("Germany", -2, 1),
        ("Korea", 5, 2),
        ("Not recorded", 0, 1),
        ("United States", -1, 2),
    ]


def test_unmatched_sector_code_is_distinct_from_null_code(labelled):
    assert collect_sorted_tuples(
        leaderboard(labelled, BoardQuery("Sectors")), "name", "xval", "nco"
    ) == [
        (None, -6, 1),
        ("Energy", 1, 1),
        ("Industry", 5, 2),
        ("Media & Entertainment", 5, 1),
        ("Not recorded", 0, 1),
        ("Real Estate", -2, 1),
    ]


@pytest.mark.parametrize(
    ("query", "wanted"),
    [
        (BoardQuery(search="^NEW"), [("New media", 5), ("Newcode co", -6)]),
        (BoardQuery(search="co$", max_rows=2), [("Newcode co", -6), ("River co", 1)]),
        (BoardQuery(years=(2018, 2018)), [("Old media", 2)]),
        (
            BoardQuery(country="United States", sector="Media & Entertainment"),
            [("New media", 5)],
        ),
        (BoardQuery(active_in_first_year=True), [("Twin holdings", 1)]),
        (BoardQuery(years=(2017, 2018), active_in_last_year=True), [("Old media", 2)]),
        (BoardQuery(active_in_first_year=True, active_in_last_year=True), []),
        (BoardQuery(country="Atlantis"), []),
    ],
)
def test_filters(labelled, query, wanted):
    assert collect_sorted_tuples(leaderboard(labelled, query), "name", "xval") == wanted


def test_names_are_truncated_before_grouping_and_null_names_form_one_group(spark):
    values = [
        ("eBAY INC", 1.0),
        (None, 2.0),
        (None, 3.0),
        ("É" * 30 + "ONE", 4.0),
        ("É" * 30 + "TWO", 5.0),
    ]
    board = leaderboard(make_labelled_years(spark, values), BoardQuery())
    assert collect_sorted_tuples(board, "name", "xval") == [
        (None, 5),
        ("ebay inc", 1),
        ("É" + "é" * 29, 9),
    ]


def test_all_views_have_the_same_total(labelled):
    totals = (
        boards.build_all_leaderboards(labelled, BoardQuery())
        .groupBy("board")
        .sum("xval", "nco")
    )
    assert collect_sorted_tuples(totals) == [
        ("Companies", 3, 7),
        ("Countries", 3, 7),
        ("Sectors", 3, 7),
    ]


def test_board_choices_are_ordered_within_each_facet(labelled):
    choices_by_facet = {}
    for facet, _, choice in collect_sorted_tuples(labels.board_choices(labelled)):
        choices_by_facet.setdefault(facet, []).append(choice)
    assert choices_by_facet == {
        "country": [
            "All",
            "United States",
            "Korea",
            "Germany",
            "Dup B",
            "Not recorded",
        ],
        "sector": [
            "All",
            "Energy",
            "Industry",
            "Real Estate",
            "Media & Entertainment",
            None,
            "Not recorded",
        ],
        "year_range": ["2017", "2019"],
        "default_period": ["2017", "2019"],
    }


def test_invalid_requests_return_no_rows_without_affecting_valid_requests(
    spark, labelled
):
    requests = [
        (1, 0, 9999, "All", "All", "Companies", 2, "co$"),
        (2, 2017, 2019, "All", "All", "Companies", 20, "(unclosed"),
        (3, 2017, 2019, "All", "All", "Planets", 20, ""),
        (4, 2019, 2017, "All", "All", "Companies", 20, ""),
        (5, 2017, 2019, "United States", "All", "Sectors", 2**31 - 1, ""),
        (6, 2017, 2019, "United States", "All", "Sectors", 20, "."),
        (7, 2017, 2019, "All", "All", "Countries", -4, ""),
    ]
    result = boards.build_requested_leaderboards(
        labelled, make_dataframe(spark, schemas.BOARD_REQUESTS, requests)
    )
    assert collect_sorted_tuples(result, "request_id", "name", "tb") == [
        (1, "Newcode co", "Bottom"),
        (1, "River co", "Top"),
        (5, None, None),
        (5, "Media & Entertainment", None),
        (6, "Media & Entertainment", None),
    ]


def test_identical_filters_are_aggregated_once_without_collect_list(
    spark, labelled, monkeypatch
):
    requests = [
        (n, 2017, 2019, "All", "All", "Companies", size, "")
        for n, size in enumerate([2, 4, 2**31 - 1])
    ]
    captured_totals = []
    original_period_totals = boards.period_totals
    monkeypatch.setattr(
        boards,
        "period_totals",
        lambda *args: captured_totals.append(original_period_totals(*args))
        or captured_totals[-1],
    )
    with recorded_plans() as plans:
        result = boards.build_requested_leaderboards(
            labelled, make_dataframe(spark, schemas.BOARD_REQUESTS, requests)
        )
    assert collect_sorted_tuples(result.groupBy("request_id").count()) == [
        (0, 3),
        (1, 4),
        (2, 6),
    ]
    assert [totals.count() for totals in captured_totals] == [7] and not any(
        "collect_" in plan for plan in plans
    )


def test_large_tie_uses_distributed_row_numbering(spark, at_scale):
    board = leaderboard(
        make_labelled_years(spark, [(f"{n:04}", 1.0) for n in range(600)]), BoardQuery()
    )
    for output_df in (
        boards.format_report_table(board, "Companies"),
        boards.build_chart_series(board).drop("panel"),
    ):
        assert [row[:2] for row in output_df.collect()] == [
            (n + 1, f"{n:04}") for n in range(600)
        ]
        assert "Window" not in physical_plan(output_df)


def test_report_sorts_before_rounding(spark):
    board = leaderboard(
        make_labelled_years(spark, [("A", 1.01), ("B", 1.04)]), BoardQuery()
    )
    report = boards.format_report_table(board, "Companies")
    assert [row[:3] for row in report.collect()] == [(1, "B", 1.0), (2, "A", 1.0)]


@pytest.mark.parametrize(
    ("view", "wanted"),
    [
        ("Countries", [(1, "Korea", 5, 2), (2, "Germany", -2, 1)]),
        (
            "Sectors",
            [
                (1, "Industry", 5, 2),
                (2, "Media & Entertainment", 5, 1),
                (3, None, -6, 1),
            ],
        ),
    ],
)
def test_grouped_reports_count_companies_and_break_ties_by_name(labelled, view, wanted):
    assert (
        boards.format_report_table(
            leaderboard(labelled, BoardQuery(view, max_rows=2)), view
        ).collect()
        == wanted
    )


def test_companies_are_ranked_before_search_filter(spark, labelled):
    searches = make_dataframe(
        spark, "search_text string", [("^[nt]",), ("^[nt]",), ("(",), (r"^(.).*\1 ",)]
    )
    matches = boards.match_searches(boards.compute_standings(labelled), searches)
    assert collect_sorted_tuples(
        matches, "name", "overall_rank", "country_rank", "sector_rank"
    ) == [
        ("New media", 1, 1, 1),
        ("Newcode co", 6, 2, 1),
        ("Nocode co", 4, 1, 1),
        ("River co", 3, 1, 1),
        ("Twin holdings", 1, 1, 1),
    ]


def test_chart_series_lists_top_panel_first(labelled):
    series = boards.build_chart_series(leaderboard(labelled, BoardQuery(max_rows=4)))
    assert [row[:3] for row in series.collect()] == [
        ("Top", 1, "New media"),
        ("Top", 2, "Twin holdings"),
        ("Bottom", 1, "Newcode co"),
        ("Bottom", 2, "Land co"),
    ]


def test_unknown_view_raises_value_error():
    with pytest.raises(ValueError, match="Planets"):
        BoardQuery("Planets")
