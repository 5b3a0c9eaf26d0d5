"""Spark session setup tuned for these jobs. The library produces the same results in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoints that no DataFrame references, so they do not accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single build generates more classes than the default codegen cache holds, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Defaults that apply only if not already set, e.g. by the cluster or spark-submit.
_FALLBACK_SETTINGS = {
    # Quotes compress to a few bytes per row, so even a small file benefits from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Duplicate rows compress even better, so a partition can be heavily skewed while still small in bytes.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("firmvalue").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _FALLBACK_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
