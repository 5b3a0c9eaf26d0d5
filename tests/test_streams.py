"""Tests that streaming results match batch results regardless of arrival order, redeliveries and restarts."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.sources.stored import UpsertTable
from firmvalue.streaming import jobs, views
from firmvalue.streaming.arrivals import read_file_stream, replay
from tests.compare import assert_same_rows
from tests.tables import (
    InMemorySource,
    run_reference_sql,
    make_dataframe,
    collect_sorted_tuples,
)

STATEMENTS = {
    "month_ends": "stream_stage_month_ends",
    "revisions": "stream_quote_revisions",
    "monthly_bars": "stream_monthly_bars",
    "issue_returns": "stream_issue_returns",
    "size_floor_entries": "stream_size_floor_entries",
}


@pytest.fixture
def deliver_and_run(spark, tmp_path):
    """Append rows to the input directory, run a streaming job once and return its output table."""

    def run(job_name, source, df):
        job = jobs.STREAM_JOBS[job_name]
        input_dir = str(tmp_path / "inbox")
        df.coalesce(1).write.parquet(input_dir, mode="append")
        job.run(read_file_stream(spark, input_dir, job.arriving), source, str(tmp_path))
        return job.read(spark, str(tmp_path))

    return run


@pytest.mark.parametrize("name", STATEMENTS)
def test_jobs_are_idempotent_across_restarts_replays_and_redeliveries(
    tiny, tmp_path, deliver_and_run, name
):
    input_df = tiny.table(jobs.STREAM_JOBS[name].arriving)
    bucket = F.pmod(F.xxhash64(*input_df.columns), F.lit(3))
    deliver_and_run(name, tiny, input_df.filter(bucket != 0))
    # Simulate a crash: without its commit log entry, the micro-batch is treated as incomplete and reprocessed.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert_same_rows(
        deliver_and_run(name, tiny, input_df.filter(bucket != 1)),
        run_reference_sql(STATEMENTS[name], tiny),
    )


def test_batch_is_reprocessed_after_failed_upsert(tiny, deliver_and_run, monkeypatch):
    revisions = tiny.table("quote_revisions")

    def failing_upsert(_, df):
        df.count()
        raise ConnectionError("the storage went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        deliver_and_run("revisions", tiny, revisions)
    assert_same_rows(
        deliver_and_run("revisions", tiny, revisions.limit(0)),
        run_reference_sql("stream_quote_revisions", tiny),
    )


def test_late_quote_updates_its_own_month_and_the_next(spark, deliver_and_run):
    days = [date(2018, 11, 30), date(2018, 12, 31), date(2019, 1, 31)]
    source = InMemorySource(
        spark, {"fx_rates": [(day, "USD", 1.0, None) for day in days]}
    )

    def ingest_and_collect_returns(prices):
        common_fields = {
            "gvkey": "000001",
            "iid": "01",
            "ajexm": 1.0,
            "trfm": 1.0,
            "curcdm": "USD",
            "cshom": 1e9,
        }
        rows = [
            {"datadate": days[day_index], "prccm": price, **common_fields}
            for day_index, price in prices.items()
        ]
        returns_df = deliver_and_run(
            "issue_returns", source, make_dataframe(spark, schemas.MONTHLY_QUOTES, rows)
        )
        return collect_sorted_tuples(returns_df, "month", "mcbeg", "tsr")

    assert ingest_and_collect_returns({0: 4.0, 2: 16.0}) == []
    assert ingest_and_collect_returns({1: 8.0}) == [(201812, 4, 1), (201901, 8, 1)]
    assert ingest_and_collect_returns({1: 2.0}) == [(201812, 4, -0.5), (201901, 2, 7)]


def test_month_end_deduplication_treats_nan_and_null_prices_as_equal(
    spark, deliver_and_run
):
    source = InMemorySource(spark, {"global_companies": [{"gvkey": "A"}]})
    header = "gvkey,iid,datadate,prccd,monthend,tpci,qunit\n"
    first_batch = "A,01,2025-01-01,nan,1,0,1\nA,01,2025-01-02,1,1,0,1\nB,01,2025-01-01,1,1,0,1\nA,02,2025-01-01,1,NA,0,1"
    for batch in (
        first_batch,
        "A,01,2025-01-01,NA,1,0,1\nA,01,2025-01-01,2,1,0,1\nA,01,2025-01-01,2,1,0,1",
    ):
        staged = deliver_and_run(
            "month_ends",
            source,
            make_dataframe(spark, schemas.DAILY_QUOTES, header + batch),
        )
    assert collect_sorted_tuples(staged, "gvkey", "iid", "prccd") == [
        ("A", "01", None),
        ("A", "01", 2),
    ]


def test_latest_revision_is_selected_by_timestamp_then_id(spark):
    revisions = """
        rev_id,revised_at,op,gvkey,prccm
        9,2025-04-01 10:00:00,U,A,20
        2,2025-04-02 10:00:00,D,A,NA
        2,2025-04-02 10:00:00,D,A,NA
        1,2025-04-02 10:00:00,U,A,21
    """
    current = views.current_revisions(
        make_dataframe(spark, schemas.QUOTE_REVISIONS, revisions)
    )
    assert collect_sorted_tuples(current, "rev_id", "op", "prccm", "n_changes") == [
        (2, "D", None, 3)
    ]


def test_monthly_bar_is_split_adjusted_and_uses_daily_min_for_open_and_close(spark):
    quotes = """
        datadate,curcdd,prccd,ajexdi
        2019-01-01,EUR,0.009,1
        2019-01-02,EUR,8,2
        2019-01-02,EUR,18,2
        2019-01-15,EUR,3,1
        2019-01-31,EUR,6,1
        2019-01-31,EUR,5,1
        2019-02-01,NA,5,1
    """
    bars = views.monthly_bars(make_dataframe(spark, schemas.DAILY_QUOTES, quotes))
    assert collect_sorted_tuples(bars.drop("gvkey", "iid")) == [
        ("EUR", 201901, date(2019, 1, 31), 4, 9, 3, 5, 3)
    ]


def test_size_floor_applies_per_issue(spark):
    quotes = """
        gvkey,iid,datadate,curcdd,prccd,cshoc,tpci,qunit
        A,01,2019-01-01,EUR,2,6e7,0,1
        A,02,2019-01-01,EUR,2,6e7,0,1
        A,10W,2019-01-02,EUR,2,5e8,0,1
        A,100W,2019-01-02,EUR,2,1e8,0,1
        A,01,2019-01-03,EUR,2,9e9,0,1
        B,01,2019-01-02,EUR,2,9e9,0,100
    """
    rates = [
        (date(2019, 1, day), *rate, None)
        for day in (1, 2)
        for rate in [("USD", 1.0), ("EUR", 2.0)]
    ]
    entries = views.size_floor_entries(
        make_dataframe(spark, schemas.DAILY_QUOTES, quotes),
        make_dataframe(spark, schemas.FX_RATES, rates),
    )
    assert collect_sorted_tuples(entries) == [("A", date(2019, 1, 2), "100W", 0.5)]


def test_file_with_old_modification_time_is_processed(tiny, tmp_path, deliver_and_run):
    revisions = tiny.table("quote_revisions")
    deliver_and_run("revisions", tiny, revisions.filter("rev_id % 2 = 0"))
    processed_files = set((tmp_path / "inbox").iterdir())
    revisions.filter("rev_id % 2 = 1").write.parquet(
        str(tmp_path / "inbox"), mode="append"
    )
    for late_file in set((tmp_path / "inbox").iterdir()) - processed_files:
        os.utime(late_file, (1e9, 1e9))
    assert_same_rows(
        deliver_and_run("revisions", tiny, revisions.limit(0)),
        run_reference_sql("stream_quote_revisions", tiny),
    )


def test_backfill_runs_in_multiple_batches_and_preserves_session_config(
    spark, tiny, tmp_path
):
    original_conf = spark.conf.getAll
    stream_df = replay(tiny, "quote_revisions", str(tmp_path / "inbox"), batches=4)
    query = jobs.STREAM_JOBS["revisions"].start(stream_df, tiny, str(tmp_path))
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        len(batch_sizes) == 4
        and sum(batch_sizes) == tiny.table("quote_revisions").count()
    )
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf
