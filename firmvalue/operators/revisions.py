"""Change data capture for vendor quotes. Revisions may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.functions.aggregates import min_row
from firmvalue.functions.numbers import nan_to_null
from firmvalue.operators.ranking import number_rows
from firmvalue.operators.tables import semi_join, anti_join

WITHDRAWAL = "D"
_KEY = list(schemas.QUOTE_KEY)
_TRACKED_COLUMNS = ("prccm", "cshom")


def latest_revision_struct(*columns: str) -> Column:
    """Aggregate a quote's latest revision into a struct of ``revised_at``, ``rev_id`` and ``columns``."""
    return F.max_by(
        F.struct("revised_at", "rev_id", *columns), F.struct("revised_at", "rev_id")
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each quote key."""
    value_cols = [name for name in schemas.MONTHLY_QUOTES if name not in _KEY]
    return (
        revisions.groupBy(_KEY)
        .agg(latest_revision_struct("op", *value_cols).alias("change"))
        .select(*_KEY, "change.*")
    )


def apply_revisions(quotes: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert or delete monthly quotes using their latest revision. Unrevised quotes are kept, including duplicates."""
    unchanged = anti_join(
        quotes.select(*schemas.MONTHLY_QUOTES), revisions.select(_KEY)
    )
    upserts = get_latest_revisions(revisions).filter(F.col("op") != WITHDRAWAL)
    return unchanged.unionByName(upserts.select(*schemas.MONTHLY_QUOTES))


def build_version_history(quotes: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each revised quote, with ``valid_from`` and ``valid_to`` for every version.

    Version 0 is the original quote, if there is one, and later versions are its distinct revisions. Revisions per quote
    are unbounded, so they are numbered without a per-quote window and ``valid_to`` comes from a self-join on version.
    """
    is_withdrawn = F.col("op") == WITHDRAWAL
    changes = revisions.select(
        *_KEY,
        "rev_id",
        F.col("revised_at").alias("valid_from"),
        is_withdrawn.alias("withdrawn"),
        *(
            F.when(~is_withdrawn, nan_to_null(name)).alias(name)
            for name in _TRACKED_COLUMNS
        ),
    ).distinct()
    numbered = number_rows(changes, by=_KEY, order=["valid_from", "rev_id"])
    numbered = numbered.withColumn("version", F.col("place").cast("int"))
    end_times = numbered.selectExpr(
        *_KEY, "version - 1 AS version", "valid_from AS valid_to"
    )
    originals = (
        semi_join(quotes, revisions.select(_KEY))
        .withColumns({name: nan_to_null(name) for name in _TRACKED_COLUMNS})
        .groupBy(_KEY)
        .agg(min_row(nullable=_TRACKED_COLUMNS).alias("quote"))
        .selectExpr(
            *_KEY,
            "0 AS version",
            "false AS withdrawn",
            *(f"quote.{name}" for name in _TRACKED_COLUMNS),
        )
    )
    versions = numbered.unionByName(originals, allowMissingColumns=True).join(
        end_times, [*_KEY, "version"], "left"
    )
    return versions.select(
        *_KEY,
        "version",
        "rev_id",
        "valid_from",
        "valid_to",
        "withdrawn",
        *_TRACKED_COLUMNS,
    )
