"""Measure the long-term shareholder value that listed companies create or destroy, using Spark."""

from firmvalue.config import BoardQuery, BuildConfig, DateRange
from firmvalue.operators.boards import leaderboard
from firmvalue.plans.build import Build
from firmvalue.plans.reports import labelled_years
from firmvalue.session import create_session
from firmvalue.sources.catalog import Folder

__all__ = [
    "BoardQuery",
    "Build",
    "BuildConfig",
    "DateRange",
    "Folder",
    "create_session",
    "labelled_years",
    "leaderboard",
]
