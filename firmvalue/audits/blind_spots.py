"""Audits of the information lost when the build selects one quote per company and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.functions.periods import month_after
from firmvalue.operators.returns import keep_consecutive, add_monthly_returns
from firmvalue.operators.selection import ISSUE, one_quote_per_month
from firmvalue.operators.tables import sift
from firmvalue.plans.build import Build
from firmvalue.sources.workspace import checkpoint, store_join_side

_GAP_KEY = ["gvkey", "to_month"]


def reconcile_feeds(candidates: DataFrame) -> DataFrame:
    """Compare the issue, USD market cap and return for each company-month in both feeds, before the size screen.

    A return requires the same issue in the previous calendar month. ``preferred_feed`` is the feed the build selects.
    """
    quotes_with_cap = candidates.filter("mcend IS NOT NULL").withColumn(
        "quoted_in", F.col("feed")
    )
    group_key = ("gvkey", "quoted_in")
    months = add_monthly_returns(
        one_quote_per_month(quotes_with_cap, group_key).repartition("gvkey"), group_key
    )
    monthly_return = F.when(month_after("since") == F.col("month"), F.col("tsr"))
    metrics = F.struct("iid", F.col("mcend").alias("cap"), monthly_return.alias("tsr"))
    feeds = [feed.name for feed in schemas.FEEDS]
    feed_aggs = (
        F.max(F.when(F.col("feed") == feed, metrics)).alias(feed) for feed in feeds
    )
    matched = months.groupBy("gvkey", "month").agg(*feed_aggs).dropna()
    return matched.selectExpr(
        "gvkey",
        "month",
        *(
            f"{feed}.{field} AS {field}_{feed}"
            for field in ("iid", "cap", "tsr")
            for feed in feeds
        ),
        "global.tsr - na.tsr AS return_gap",
        "IF(global.iid < na.iid, 'global', 'na') AS preferred_feed",
    )


def _compute_gap_returns(gaps: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute ``tsr`` across each gap, using the company's lowest ``iid`` that is quoted at both endpoints."""
    months = gaps.withColumn("month", F.explode(F.array("from_month", "to_month")))
    endpoints, is_small = store_join_side(
        months.select("to_month", F.struct("gvkey", "month").alias("end"))
    )
    if not is_small:
        candidates, _ = sift(candidates, endpoints.select("end.*"))
    # A company has at most one gap per month but unbounded quotes. A struct join key lets Spark split skewed keys.
    quotes = candidates.join(endpoints, F.struct("gvkey", "month") == F.col("end"))
    issue_returns = (
        one_quote_per_month(quotes, (*ISSUE, "to_month"))
        .groupBy(*_GAP_KEY, "iid")
        .agg(
            F.expr(
                "max(IF(month = to_month, adj, NULL)) / max(IF(month < to_month, adj, NULL)) - 1 AS tsr"
            )
        )
    )
    return (
        issue_returns.filter("tsr IS NOT NULL")
        .groupBy(_GAP_KEY)
        .agg(F.expr("min_by(tsr, iid) AS tsr"))
    )


def unmeasured_value(build: Build) -> DataFrame:
    """Find each gap in a company's return series, with its ``cause`` and the excess value left unmeasured.

    ``xval_missed`` is null if no issue is quoted at both endpoints, or if the market has no return in ``to_month``.
    """
    transitions = keep_consecutive(build.linked_months, build.market, how="left")
    gaps = checkpoint(
        transitions.filter("prev_month IS NOT NULL AND monthno IS NULL").selectExpr(
            "gvkey",
            "prev_month AS from_month",
            "month AS to_month",
            "IF(iid = prev_iid, 'gap', 'issue_change') AS cause",
            "mcbeg",
        )
    )
    # One row per month, so an unpartitioned window and a broadcast are both safe.
    months = (
        build.linked_months.select("month")
        .distinct()
        .join(build.market, "month", "left")
    )
    levels = checkpoint(
        months.selectExpr(
            "month", "sum(coalesce(lmkttsr, 0)) OVER (ORDER BY month) AS level", "delta"
        )
    )
    return (
        gaps.join(_compute_gap_returns(gaps, build.candidates), _GAP_KEY, "left")
        .join(
            F.broadcast(levels.selectExpr("month AS from_month", "level AS opening")),
            "from_month",
        )
        .join(
            F.broadcast(levels.selectExpr("month AS to_month", "level", "delta")),
            "to_month",
        )
        .withColumn("market_return", F.expr("expm1(level - opening)"))
        .withColumn("xval_missed", F.expr("(tsr - market_return) * mcbeg * delta"))
        .select(
            "gvkey",
            "from_month",
            "to_month",
            "cause",
            "tsr",
            "market_return",
            "xval_missed",
        )
    )
