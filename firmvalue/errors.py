"""Exceptions raised when a job encounters invalid or incomplete data."""


class DataError(Exception):
    """Base class for data problems that prevent a reliable result."""


class DuplicateKeyError(DataError):
    """A table that requires unique keys contains a duplicate."""


class MarketIndexError(DataError):
    """The market index used as the benchmark cannot be computed."""


class ZeroSumError(DataError):
    """Excess value does not sum to zero within a year."""


class IncompleteOutputError(DataError):
    """A job's output is missing or was only partially written."""


class MissingColumnError(DataError):
    """An input is missing a required column."""
