"""Table equality assertions that ignore row order and tolerate floating-point error."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same column names, types and rows. Null and NaN are treated as distinct."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        mismatches = np.flatnonzero(~matches)[:2]
        assert (
            matches.all()
        ), f"{field.name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"
