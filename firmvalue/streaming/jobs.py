"""Streaming jobs. Each writes its table to ``<output>/table`` and its checkpoint to ``<output>/checkpoint``.

A run processes all available files and then stops. When restarted with the same ``output``, on a schedule or after a
crash, it resumes from the checkpoint with exactly-once semantics. Unlike a long-running stream, each run reloads the
FX rates and the company master; these must be delivered before the quotes that depend on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmvalue.operators.selection import COMPANY, ISSUE
from firmvalue.schemas import QUOTE_KEY
from firmvalue.sources.catalog import Source
from firmvalue.sources.stored import UpsertTable
from firmvalue.sources.workspace import is_local
from firmvalue.streaming import views

# Without watermarks, state grows with the table, so keep it on disk and checkpoint only each batch's changes.
_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each partition has its own state store, and Spark's default of 200 would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A job that materializes a ``view`` of the streaming ``arriving`` table and the static ``lookups``.

    With a ``key``, each micro-batch upserts its changed rows; without one, it appends its rows.
    """

    view: Callable[..., DataFrame]
    arriving: str
    lookups: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    def start(
        self, stream_df: DataFrame, source: Source, output: str, **settings
    ) -> StreamingQuery:
        """Start a query that processes all available input. ``settings`` are passed to the view."""
        spark, path = source.spark, f"{output}/table"
        writer = self.view(
            stream_df, *map(source.table, self.lookups), **settings
        ).writeStream
        if self.key:
            table = UpsertTable(spark, path, self.key)
            writer = writer.outputMode("update").foreachBatch(
                lambda batch_df, _: table.upsert(batch_df)
            )
        else:
            writer = writer.format("parquet").option("path", path)
        with _state_defaults(spark):
            return (
                writer.option("checkpointLocation", f"{output}/checkpoint")
                .trigger(availableNow=True)
                .start()
            )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""
        path = f"{output}/table"
        return (
            UpsertTable(spark, path, self.key).read()
            if self.key
            else spark.read.parquet(path)
        )

    def run(
        self, stream_df: DataFrame, source: Source, output: str, **settings
    ) -> None:
        """Process all available input and block until the query terminates."""
        self.start(stream_df, source, output, **settings).awaitTermination()


STREAM_JOBS = {
    "month_ends": StreamJob(
        views.distinct_month_ends, "daily_quotes", lookups=("global_companies",)
    ),
    "revisions": StreamJob(views.current_revisions, "quote_revisions", key=QUOTE_KEY),
    "monthly_bars": StreamJob(
        views.monthly_bars, "daily_quotes", key=(*ISSUE, "curcdd", "month")
    ),
    "issue_returns": StreamJob(
        views.issue_returns,
        "monthly_quotes",
        lookups=("fx_rates",),
        key=(*ISSUE, "month"),
    ),
    "size_floor_entries": StreamJob(
        views.size_floor_entries, "daily_quotes", lookups=("fx_rates",), key=COMPANY
    ),
}
