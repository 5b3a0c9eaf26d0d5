"""Anomaly scoring for quotes, as an alternative to manually maintained exclusion lists.

Two signals of an issue should move smoothly: its price adjusted for splits and dividends, and its share count adjusted
for splits. The model estimates each signal's expected step (absolute log change) between two quotes,

    log(step) = feed intercept + feed slope * log(days between the quotes) + issue volatility effect,

and measures a quote's distance from its neighbours in expected steps. Fitting on a log scale limits the influence of
outliers, and the estimate for an issue with a short history is shrunk towards that of its feed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmvalue import schemas
from firmvalue.functions.numbers import nan_to_null
from firmvalue.operators.cleaning import conform_feed
from firmvalue.operators.tables import repeat_rows, union_all
from firmvalue.sources.workspace import checkpoint, materialize

_NUMERIC_COLUMNS = ("prcc", "ajex", "trf", "csho")
_SIGNALS = {"price": "ln(prcc) + ln(trf) - ln(ajex)", "shares": "ln(csho) + ln(ajex)"}
# A change of currency starts a new series.
_SERIES_KEY = ("gvkey", "iid", "feed", "curcd")
_SERIES_DATE_KEY = [*_SERIES_KEY, "datadate"]
_NEIGHBOUR_BY_ANOMALY_TYPE = {"spike": "next", "jump": "earlier"}
# Smaller log steps are rounding noise or unchanged values, and say nothing about the size of real moves.
_MIN_STEP = 1e-4
# Fallback step for a feed whose values never change.
_DEFAULT_STEP = 0.05
# Number of observed steps at which an issue's own estimate has the same weight as the feed-level prior.
_PRIOR_STEPS = 10
# Skew threshold, reachable only through duplicate dates. Larger series are aggregated by date before windowing.
_CROWDED_ROWS = 100_000
# Approximate number of quotes that one task can sort in memory.
_ROWS_PER_TASK = 1_000_000

_STEP_STATS_COLUMNS = [
    f"{name}_{part}"
    for name in _SIGNALS
    for part in ("steps", "sum_log_step", "sum_log_days")
]
_STEP_COLUMNS = ["log_days", *(f"{name}_log_step" for name in _SIGNALS)]
_REPORT_COLUMNS = ["feed", *schemas.QUOTE_KEY, "prcc", "csho"]
_HAS_SIGNAL = f"curcd IS NOT NULL AND coalesce({', '.join(_SIGNALS)}) IS NOT NULL"


def _with_signals(quotes: DataFrame) -> DataFrame:
    """Add the two signal columns, replacing non-finite values with null."""
    finite_sql = "IF(abs({0}) < double('inf'), {0}, NULL) AS {1}"
    return quotes.selectExpr(
        "*", *(finite_sql.format(formula, name) for name, formula in _SIGNALS.items())
    )


def _with_window_features(df: DataFrame) -> DataFrame:
    """Add the signal values of neighbouring dates and per-series step statistics.

    A date may have several rows. The first holds the date's mean values in the ``opening`` struct, and the last in
    ``closing``. The first date of a series has no predecessor, so it is compared with up to two following dates.
    """
    series_window = Window.partitionBy(*_SERIES_KEY)
    offsets = {
        "back1": "lag(closing)",
        "back2": "lag(closing, 2)",
        "on1": "lead(opening)",
        "on2": "lead(opening, 2)",
    }
    window_sql = (
        f"IGNORE NULLS OVER (PARTITION BY {', '.join(_SERIES_KEY)} ORDER BY datadate)"
    )
    df = df.selectExpr(
        "*", *(f"{offset} {window_sql} AS {name}" for name, offset in offsets.items())
    )
    neighbour_date = F.coalesce("back1.datadate", "on1.datadate")
    features = {
        "log_days": F.zeroifnull(F.log(F.abs(F.datediff("datadate", neighbour_date))))
    }
    step_stats = {}
    for name in _SIGNALS:
        step = F.expr(f"abs(opening.{name} - back1.{name})")
        features |= {
            f"{name}_earlier": F.col(f"back2.{name}"),
            f"{name}_previous": F.coalesce(
                *(f"{day}.{name}" for day in ("back1", "on2", "on1"))
            ),
            f"{name}_next": F.col(f"on1.{name}"),
            f"{name}_log_step": F.when(step > _MIN_STEP, F.log(step)),
        }
        has_step = F.col(f"{name}_log_step").isNotNull()
        step_stats |= {
            f"{name}_steps": F.count_if(has_step).over(series_window),
            f"{name}_sum_log_step": F.sum(F.zeroifnull(f"{name}_log_step")).over(
                series_window
            ),
            f"{name}_sum_log_days": F.sum(
                F.when(has_step, F.col("log_days")).otherwise(0.0)
            ).over(series_window),
        }
    return (
        df.withColumns(features)
        .withColumns(step_stats)
        .drop("opening", "closing", *offsets)
    )


def _distance_outside_range_sql(name: str, other: str) -> str:
    """Build SQL for a value's distance outside the range of two neighbours. One bad neighbour cannot inflate it."""
    prev = f"{name}_previous"
    other = f"{name}_{other}"
    return (
        f"greatest(abs({name} - ({prev} + {other}) / 2) - abs({prev} - {other}) / 2, 0)"
    )


def _select_scoring_features(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project quotes with window features to the columns needed for scoring once the step model is fitted."""
    missing_sql = " OR ".join(
        f"{name} IS NULL" for name in ("curcd", *_NUMERIC_COLUMNS)
    )
    impossible_sql = " OR ".join(f"{name} IS NULL" for name in _SIGNALS)
    return df.selectExpr(
        *_REPORT_COLUMNS,
        f"CASE WHEN {missing_sql} THEN 'missing_value' WHEN {impossible_sql} THEN 'impossible_value' END AS defect",
        *(
            f"{_distance_outside_range_sql(name, other)} AS {name}_{kind}"
            for kind, other in _NEIGHBOUR_BY_ANOMALY_TYPE.items()
            for name in _SIGNALS
        ),
        *_STEP_STATS_COLUMNS,
        *extra_columns,
    )


def _compute_features_unskewed(quotes: DataFrame, n_rows: int) -> DataFrame:
    """Compute and materialize scoring features with one shuffle and one sort. Steps are set on one row per date."""
    n_partitions = max(
        int(quotes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_rows // _ROWS_PER_TASK,
    )
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy(
        "datadate", *_NUMERIC_COLUMNS
    )

    def differs_from_lag(name: str, offset: int = 1) -> Column:
        return ~F.lag(name, offset).over(series_window).eqNullSafe(F.col(name))

    flagged = quotes.repartition(n_partitions, *_SERIES_KEY).withColumns(
        {
            "opens": differs_from_lag("datadate") | differs_from_lag("feed"),
            "closes": differs_from_lag("datadate", -1) | differs_from_lag("feed", -1),
            "is_new": F.greatest(
                *map(differs_from_lag, ("datadate", *_NUMERIC_COLUMNS))
            ),
        }
    )
    date_window = Window.partitionBy(_SERIES_DATE_KEY)
    means = {
        f"mean_{name}": F.avg(F.when(F.col("is_new"), F.col(name))).over(date_window)
        for name in _SIGNALS
    }
    values = F.struct(
        "datadate", *(F.col(f"mean_{name}").alias(name) for name in _SIGNALS)
    )
    valid = F.isnotnull("curcd") & F.isnotnull(F.coalesce(*means))
    boundaries = {
        "opening": F.when(valid & F.col("opens"), values),
        "closing": F.when(valid & F.col("closes"), values),
    }
    return materialize(
        _select_scoring_features(
            _with_window_features(
                _with_signals(flagged).withColumns(means).withColumns(boundaries)
            ),
            *_STEP_COLUMNS,
        )
    )


def _compute_features_skewed(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return scoring features for the deduplicated quotes, with a ``copies`` count, and the per-date steps.

    Dates may be arbitrarily skewed: the windows process one row per date, and Spark can split the skewed join.
    """
    signals = _with_signals(
        materialize(quotes.groupBy(quotes.columns).agg(F.expr("count(*) AS copies")))
    )
    means = F.struct("datadate", *(F.avg(name).alias(name) for name in _SIGNALS))
    daily = (
        signals.filter(_HAS_SIGNAL)
        .groupBy(_SERIES_DATE_KEY)
        .agg(means.alias("opening"), means.alias("closing"))
    )
    daily = materialize(_with_window_features(daily))
    return (
        _select_scoring_features(
            signals.join(daily, _SERIES_DATE_KEY, "left"), "log_days", "copies"
        ),
        daily,
    )


def _fit_step_model(steps: DataFrame) -> DataFrame:
    """Fit the log-step ``level`` and ``slope`` per feed and signal, capping the slope at 0.5 (a random walk)."""
    agg_exprs = []
    for name in _SIGNALS:
        slope = f"least(greatest(coalesce(regr_slope({name}_log_step, log_days), 0), 0), 0.5)"
        level = f"regr_avgy({name}_log_step, log_days) - {slope} * regr_avgx({name}_log_step, log_days)"
        agg_exprs += [
            f"{slope} AS {name}_slope",
            f"coalesce({level}, ln({_DEFAULT_STEP})) AS {name}_level",
        ]
    return steps.groupBy("feed").agg(*map(F.expr, agg_exprs))


def _expected_step(name: str) -> Column:
    residuals = f"{name}_sum_log_step - {name}_steps * {name}_level - {name}_slope * {name}_sum_log_days"
    return F.expr(
        f"exp({name}_level + {name}_slope * log_days + ({residuals}) / ({name}_steps + {_PRIOR_STEPS}))"
    )


def _scored(
    features: DataFrame, coefficients: DataFrame, max_steps: float, *extra_columns: str
) -> DataFrame:
    # Safe to broadcast: one row of coefficients per feed.
    df = features.join(F.broadcast(coefficients), "feed", "left")
    df = df.withColumns({f"{name}_step": _expected_step(name) for name in _SIGNALS})
    # A quote with a null key column has no known position in any series.
    null_key_sql = " OR ".join(f"{name} IS NULL" for name in schemas.QUOTE_KEY)
    deviations = {
        f"{name}_{kind}": F.expr(
            f"IF({null_key_sql}, 0, coalesce({name}_{kind} / {name}_step, 0))"
        )
        for kind in _NEIGHBOUR_BY_ANOMALY_TYPE
        for name in _SIGNALS
    }
    max_deviation = F.greatest(*deviations)
    has_defect = F.isnotnull("defect")
    fault = F.when(has_defect, F.col("defect"))
    for name in deviations:
        fault = fault.when(F.col(name) > max_steps, name)
    score = F.when(has_defect, 1.0).otherwise(
        max_deviation / (max_deviation + max_steps)
    )
    return df.withColumns(deviations).select(
        *_REPORT_COLUMNS, score.alias("score"), fault.alias("fault"), *extra_columns
    )


def score_quotes(feeds: Mapping[str, DataFrame], max_steps: float = 15.0) -> DataFrame:
    """Return every raw quote with an anomaly ``score`` from 0 to 1 and, above 0.5, the suspected ``fault``.

    A '_spike' is more than ``max_steps`` expected steps from the quotes on both sides, and a '_jump' is that far from
    the two preceding quotes. A 'missing_value' or an 'impossible_value', such as a zero price, scores 1.
    """
    columns = [
        *_SERIES_DATE_KEY,
        *(nan_to_null(name).alias(name) for name in _NUMERIC_COLUMNS),
    ]
    quotes = union_all(
        conform_feed(feeds[feed.name], feed).select(columns) for feed in schemas.FEEDS
    )
    # The skewed and unskewed paths give the same result, so hash collisions are harmless.
    series_hash = F.xxhash64(*_SERIES_KEY)
    series_sizes = materialize(quotes.groupBy(series_hash.alias("history")).count())
    n_rows, max_series_size = series_sizes.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    if max_series_size <= _CROWDED_ROWS:
        unskewed = _compute_features_unskewed(quotes, n_rows)
        return _scored(unskewed, _fit_step_model(unskewed), max_steps)

    # Safe to broadcast: each skewed key represents more than 100,000 quotes.
    skew_join_args = F.broadcast(
        series_sizes.filter(F.col("count") > _CROWDED_ROWS)
    ), series_hash == F.col("history")
    unskewed = _compute_features_unskewed(
        quotes.join(*skew_join_args, "left_anti"), n_rows
    )
    skewed, daily = _compute_features_skewed(quotes.join(*skew_join_args, "left_semi"))
    model = checkpoint(
        _fit_step_model(
            union_all(df.select("feed", *_STEP_COLUMNS) for df in (unskewed, daily))
        )
    )
    return _scored(unskewed, model, max_steps).union(
        repeat_rows(_scored(skewed, model, max_steps, "copies"), "copies")
    )
