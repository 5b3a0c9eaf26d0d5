"""Looking at query plans."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def physical_plan(rows: DataFrame) -> str:
    """The text that ``explain("formatted")`` prints."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """The plans of everything that is written or checkpointed inside the block."""
    plans = []

    def recording(method):
        def recorded(rows):
            plans.append(physical_plan(rows))
            return method(rows)

        return recorded

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame, "checkpoint", recording(ClassicDataFrame.checkpoint)
        )
        patch.setattr(
            ClassicDataFrame, "write", property(recording(ClassicDataFrame.write.fget))
        )
        yield plans


def find_shuffles_with_columns(plans: Iterable[str], *columns: str) -> list[str]:
    """The shuffles in plans that have not run yet whose rows hold all the named columns."""
    steps = (step.strip() for plan in plans for step in plan.split("\n\n"))
    shuffles = (step for step in steps if re.match(r"\(\d+\) Exchange", step))
    return [
        step
        for step in shuffles
        if all(re.search(rf"\b{name}#", step) for name in columns)
    ]
