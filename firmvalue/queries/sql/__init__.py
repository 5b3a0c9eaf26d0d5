"""What each query must return, stated in plain DuckDB SQL that pays no heed to scale. The tests compare the two.

A statement reads the input tables by name, and may read another statement by its file's name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    found = (file for file in files(__name__).iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in found
    }


def _resolve_dependencies(name: str, available: set[str]) -> dict[str, list[str]]:
    """Which of the available statements ``name``, and everything behind it, reads."""
    direct = sorted(
        available.intersection(
            re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
        )
    )
    return {name: direct} | {
        other: needs
        for needed in direct
        for other, needs in _resolve_dependencies(needed, available).items()
    }


def names() -> list[str]:
    """The names of all statements."""
    return sorted(_load_sql_files())


def build_statement(name: str, given: Iterable[str] = ()) -> str:
    """One statement, complete with those that it reads, except any that the caller has ``given`` as tables."""
    order = TopologicalSorter(
        _resolve_dependencies(name, set(names()).difference(given))
    ).static_order()
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_load_sql_files()[step]})" for step in order
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
