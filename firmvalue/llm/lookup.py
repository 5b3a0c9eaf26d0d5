"""Join per-key results back to rows that may be skewed towards one line, fingerprint, bucket, page or source.

Adaptive query execution (AQE) detects skew by compressed size, so it misses duplicate rows, which compress to almost
nothing. The operators already count their keys, so they can salt hot keys by row count regardless of session settings.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from firmvalue.llm.frames import store

# Slices with fewer rows than this are not worth a separate task.
MIN_SLICE_ROWS = 4096


class SkewAwareLookup:
    """A materialized lookup ``table`` with one row per ``key`` and a ``uses`` column counting the rows that join to it.

    A key with more uses than one task's share is salted: its rows are spread over one slice per share, and its lookup
    row is replicated for each slice. There are always fewer hot keys than shuffle partitions, which bounds both the
    broadcast list of hot keys and the number of replicated rows.
    """

    def __init__(self, table: DataFrame, key: str):
        observation = Observation()
        metrics = F.zeroifnull(F.sum("uses")).alias("all"), F.zeroifnull(
            F.max("uses")
        ).alias("most")
        self.key = key
        self.table = store(table.observe(observation, *metrics))
        self.most_uses = observation.get["most"]
        num_partitions = int(
            table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._slice_rows = max(
            ceil(observation.get["all"] / num_partitions), MIN_SLICE_ROWS
        )

    @property
    def is_empty(self) -> bool:
        """Whether the lookup will match no rows."""
        return self.most_uses == 0

    def attach(
        self, df: DataFrame, how: str = "inner", hashed: bool = False
    ) -> DataFrame:
        """Join the lookup columns, except ``uses``, to ``df``. ``hashed`` hints a hash join to avoid sorting wide rows."""
        lookup_df, join_keys = self.table, [self.key]
        if self.most_uses > self._slice_rows:
            num_slices = F.ceil(F.col("uses") / self._slice_rows)
            hot_keys = F.broadcast(
                lookup_df.select(self.key, num_slices.alias("slices")).filter(
                    "slices > 1"
                )
            )
            # Salt by input partition id so that even identical rows are spread across slices.
            salt = F.zeroifnull(F.spark_partition_id() % F.col("slices"))
            df = (
                df.join(hot_keys, self.key, "left")
                .withColumn("salt", salt)
                .drop("slices")
            )
            lookup_df = lookup_df.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), num_slices - 1))
            )
            join_keys = [self.key, "salt"]
        lookup_df = lookup_df.drop("uses")
        return df.join(
            lookup_df.hint("shuffle_hash") if hashed else lookup_df, join_keys, how
        ).drop("salt")
