"""Predict a company's industry group from the words in its name using naive Bayes.

The model is a table of counts per word and group, so the vocabulary may be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmvalue.functions.numbers import industry_group
from firmvalue.sources.workspace import broadcast_if_small, checkpoint

# Weight of a word's in-group frequency relative to its overall frequency when the two are interpolated.
_SMOOTHING_STRENGTH = 20.0
# Log weights are summed as fixed-point integers, which is exact in any order, so tie-breaking is deterministic.
_SCALE = 1_000_000


def _tokenise_names(companies: DataFrame) -> DataFrame:
    """Explode each name into one row per distinct ``word``. Unlike lowercasing, uppercasing maps the sharp s to SS."""
    words = F.regexp_extract_all(F.upper("conm"), F.lit(r"\p{L}+"), 0)
    return companies.withColumn("word", F.explode(F.array_distinct(words)))


def fit_word_weights(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the log ``weight`` of each ``word`` for every ``candidate`` group in which it occurs."""
    counts = (
        _tokenise_names(training)
        .groupBy("word", F.col("actual").alias("candidate"))
        .count()
        .join(priors, "candidate")
    )
    # Each window partition has at most one row per industry group.
    lift = F.expr("count / sum(count) OVER (PARTITION BY word) / prior")
    weight = F.floor(F.log1p(_SMOOTHING_STRENGTH * lift) * _SCALE)
    return counts.select("word", "candidate", "prior", weight.alias("weight"))


def predict_groups(training: DataFrame, companies: DataFrame) -> DataFrame:
    """Add a ``predicted`` group to ``companies``, trained on the ``conm`` and ``actual`` columns of ``training``.

    Candidates are the groups that co-occur with a word of the name. If there are none, use the most frequent group.
    """
    group_counts = training.groupBy(F.col("actual").alias("candidate")).count()
    priors = broadcast_if_small(
        group_counts.selectExpr("candidate", "count / sum(count) OVER () AS prior")
    )
    scores = (
        _tokenise_names(companies)
        .join(broadcast_if_small(fit_word_weights(training, priors)), "word")
        .groupBy("gvkey", "candidate")
        .agg((F.log(F.max("prior")) + F.sum("weight") / _SCALE).alias("score"))
    )
    best = scores.groupBy("gvkey").agg(
        F.expr("max_by(candidate, struct(score, candidate)) AS best")
    )
    fallback = group_counts.selectExpr(
        "max_by(candidate, struct(count, candidate))"
    ).scalar()
    return (
        companies.join(best, "gvkey", "left")
        .withColumn("predicted", F.coalesce("best", fallback))
        .drop("best")
    )


def impute_industry_group(master: DataFrame, holdout_digits: str = "05") -> DataFrame:
    """Return the ``predicted`` group for companies that have no ``actual`` group or are held out for evaluation.

    Companies whose id ends in one of ``holdout_digits`` are excluded from training.
    """
    companies = checkpoint(
        master.select("gvkey", "conm", industry_group().alias("actual"))
    )
    to_predict = F.isnull("actual") | F.substring("gvkey", -1, 1).isin(
        list(holdout_digits)
    )
    return predict_groups(
        companies.filter(~to_predict), companies.filter(to_predict)
    ).drop("conm")
