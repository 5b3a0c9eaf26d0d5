"""Tests comparing line deduplication with a brute-force, all-pairs reference implementation."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmvalue.llm import queries
from firmvalue.llm.edit_distance import EditDistanceMatcher
from firmvalue.llm.line_dedup import LineMatching, remove_duplicate_lines
from tests.llm.corpus import (
    components,
    make_documents,
    clashing_columns_preserved,
    add_typos,
    random_sentence,
    with_clashing_columns,
)

BOILERPLATE_LINE = "Subscribe to our letter for more stories like this"


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        if min(row) > max_edits:
            return False
    return row[-1] <= max_edits


def brute_force_deduplicate(texts: list[str], matching: LineMatching) -> list[str]:
    lines = {line.strip(" \t\r") for text in texts for line in text.split("\n")}
    pairs = combinations(
        (line for line in lines if len(line) >= matching.min_length), 2
    )
    component_by_line = components(
        lines,
        (pair for pair in pairs if within_edit_distance(*pair, matching.max_edits)),
    )
    seen = set()

    def should_keep(line: str) -> bool:
        is_new = line not in seen
        seen.update(component_by_line[line])
        return is_new or not line

    return [
        "\n".join(line for line in text.split("\n") if should_keep(line.strip(" \t\r")))
        for text in texts
    ]


def collect_deduplicated_texts(docs, matching=LineMatching()):
    return [
        row.text
        for row in remove_duplicate_lines(docs, matching).orderBy("doc_id").collect()
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.text("ab水", max_size=200),
    st.integers(),
    st.sampled_from([0, 1, 2, 3, 4, 7, 8, 31]),
)
def test_banded_edit_distance_matches_full_matrix(text, seed, max_edits):
    rng = random.Random(seed)
    strings = sorted(
        (add_typos(rng, text, rng.randint(0, max_edits + 1)) for _ in range(4)), key=len
    )
    shorter, longer = np.array(list(combinations(range(4), 2))).T
    actual = EditDistanceMatcher(strings, max_edits).within_limit(longer, shorter)
    assert actual.tolist() == [
        within_edit_distance(strings[i], strings[j], max_edits)
        for i, j in zip(longer, shorter)
    ]


@pytest.mark.parametrize(
    "matching", [LineMatching(), LineMatching(2, 12, tile_rows=4), LineMatching(4, 20)]
)
def test_finds_all_near_duplicates_across_line_lengths(spark, matching):
    rng = random.Random(2)
    originals = [random_sentence(rng, 40)[:length] for length in range(8, 140)]
    lines = originals + [
        add_typos(rng, line, num_edits)
        for line in originals
        for num_edits in (0, 2, 3, 4, 5)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    assert collect_deduplicated_texts(
        make_documents(spark, enumerate(texts)), matching
    ) == brute_force_deduplicate(texts, matching)


def test_handles_skew_from_exact_duplicates_templates_and_near_duplicates(
    spark, at_scale
):
    rng = random.Random(3)
    matching = LineMatching(tile_rows=16)
    texts = [
        f"{BOILERPLATE_LINE}\nPosted by the editors in {random_sentence(rng, 3)}\n{add_typos(rng, BOILERPLATE_LINE[::-1], rng.randint(1, 5))}"
        for _ in range(120)
    ]
    assert collect_deduplicated_texts(
        make_documents(spark, enumerate(texts)), matching
    ) == brute_force_deduplicate(texts, matching)


def test_removed_lines_reference_retained_line(spark):
    rows = [
        (2, f"one\n{BOILERPLATE_LINE}!\n\n one\r\n\ntwo"),
        (1, f"two!\n{BOILERPLATE_LINE}"),
    ]
    result = (
        remove_duplicate_lines(make_documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [rows[1][1], "one\n\n\ntwo"]
    assert [row.removed_lines for row in result] == [
        [],
        [(1, False, 1, 1), (3, True, 2, 0)],
    ]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    long_line = random_sentence(random.Random(4), 40_000)
    many_lines = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\na"),
        (3, "a\na"),
        (None, "a\nb"),
        (4, long_line),
        (5, f"x{long_line[:-1]}"),
    ]
    rows += [(6, f"{many_lines}\n{many_lines}")]
    result = remove_duplicate_lines(with_clashing_columns(make_documents(spark, rows)))
    expected = [
        (None, "b"),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, long_line),
        (5, ""),
        (6, many_lines),
    ]
    assert result.select("doc_id", "text").orderBy("doc_id").collect() == expected
    assert clashing_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert collect_deduplicated_texts(make_documents(spark, [])) == []


def test_min_length_must_exceed_max_edits():
    with pytest.raises(ValueError, match="min_length"):
        LineMatching(max_edits=3, min_length=3)


def test_sample_retains_all_documents_without_duplicate_lines(spark, tiny):
    result = queries.deduplicated_lines(spark, tiny.path).collect()
    lines = [
        line.strip() for row in result for line in row.text.split("\n") if line.strip()
    ]
    assert len(result) == queries.read_table(spark, tiny.path, "documents").count()
    assert (
        len(lines) == len(set(lines)) and sum(row.n_exact_removed for row in result) > 0
    )
