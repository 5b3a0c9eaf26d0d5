"""Tests for writing and reading large CSV extracts, using synthetic quotes."""

from __future__ import annotations

from firmvalue.plans import staging
from tests.compare import assert_same_rows
from tests.tables import make_usd_market


def test_compressed_csv_round_trip_preserves_rows(spark, tmp_path):
    source = make_usd_market(spark, {("A", "01"): [1, 2, 3]}, {("B", "01W"): [3, 2, 1]})
    staging.stage_sources(source, str(tmp_path), csv_codec="lz4")
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".lz4"}
    for dataset, df in staging.read_staged(spark, str(tmp_path)).items():
        assert_same_rows(df, staging.build_staged_dataset(source, dataset))
