"""Entry points that take ``(spark, data_dir)`` and run each job with its default settings.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs write to a scratch folder that exists for the life
of the application. To keep the output or change a setting, call the underlying function directly.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmvalue.queries import (
    analytics,
    audits,
    build,
    models,
    refresh,
    reports,
    streams,
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in this package's modules, keyed by name."""
    return {
        name: function
        for module in (build, reports, audits, refresh, analytics, models, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
