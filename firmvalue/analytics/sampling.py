"""Company sampling. Randomness comes from seeded hashes of the id, so reruns and task retries are deterministic."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmvalue.functions.aggregates import latest_values, precise_sum
from firmvalue.operators.ranking import number_rows
from firmvalue.operators.tables import semi_join
from firmvalue.parallel import spread
from firmvalue.sources.workspace import checkpoint

# P(X <= k) for X ~ Poisson(1); the truncated tail has probability below 1e-10.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))


def stratified_company_sample(
    company_years: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of ``fraction`` of each country's companies (at least one), with their totals.

    A company's country is taken from its latest year. ``weight`` scales the sample up to the full population.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    companies = company_years.groupBy("gvkey").agg(
        *latest_values("year", "loc"),
        precise_sum("xval").alias("xval"),
        F.expr("count(*) AS n_years"),
    )
    hashed = companies.withColumn("draw", F.xxhash64(F.lit(seed), "gvkey"))
    sample_size = F.greatest(F.rint(F.col("group_size") * fraction), F.lit(1.0))
    sampled = number_rows(hashed, by=["loc"], order=["draw", "gvkey"]).filter(
        F.col("place") <= sample_size
    )
    return sampled.select(
        *companies.columns, (F.col("group_size") / sample_size).alias("weight")
    )


def _resampled_means(companies: DataFrame, resample_ids: range, seed: int) -> DataFrame:
    """Compute the ``mean`` per sector and non-empty ``resample``. Resample 0 is the original sample."""
    uniform = F.shiftrightunsigned(F.xxhash64("draw", "resample"), 11) / 2.0**53
    poisson_weight = sum(
        (F.col("uniform") >= threshold).cast("int") for threshold in _POISSON_CDF
    )
    totals = (
        spread(companies.withColumn("draw", F.xxhash64(F.lit(seed), "gvkey")), "draw")
        .withColumn(
            "resample",
            F.explode(F.sequence(F.lit(resample_ids[0]), F.lit(resample_ids[-1]))),
        )
        .withColumn("uniform", uniform)
        .withColumn(
            "times", F.when(F.col("resample") == 0, 1).otherwise(poisson_weight)
        )
        .groupBy("sector", "resample")
        .agg(
            precise_sum("times * xval").alias("total"),
            F.expr("sum(times) AS nco"),
            F.expr("min(xval) AS lowest"),
            F.expr("max(xval) AS highest"),
        )
    )
    # Clamp to [min, max]: floating-point error can push the mean of identical values just outside that range.
    return totals.filter("nco > 0").withColumn(
        "mean", F.expr("greatest(lowest, least(highest, total / nco))")
    )


def bootstrap_means(companies: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return each sector's observed mean as ``resample`` 0, plus exactly ``resamples`` bootstrap means.

    Resamples of a small sector can be empty, so such sectors are resampled until enough are non-empty.
    """
    resample_ids = range(resamples + 1)
    means = checkpoint(_resampled_means(companies, resample_ids, seed))
    while not (
        incomplete_sectors := means.groupBy("sector")
        .count()
        .filter(F.col("count") <= resamples)
        .drop("count")
    ).isEmpty():
        resample_ids = range(resample_ids.stop, resample_ids.stop + resamples)
        means = checkpoint(
            means.union(
                _resampled_means(
                    semi_join(companies, incomplete_sectors), resample_ids, seed
                )
            )
        )
    resample_index = F.expr(
        "row_number() OVER (PARTITION BY sector ORDER BY resample) - 1"
    )
    return means.withColumn("resample", resample_index).filter(
        F.col("resample") <= resamples
    )


def bootstrap_sector_errors(
    labelled: DataFrame, resamples: int = 500, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute each sector's mean lifetime company ``xval``, with a bootstrap standard error and confidence interval.

    Uses the Poisson bootstrap: each company's weight in each resample is drawn independently, so resamples are
    aggregated map-side and only the totals per sector and resample are shuffled.
    """
    companies = labelled.groupBy("gvkey").agg(
        *latest_values("year", "sector"), precise_sum("xval").alias("xval")
    )
    by_sector = bootstrap_means(companies, resamples, seed).groupBy("sector")
    sector_stats = by_sector.agg(
        F.expr("max(nco) FILTER (WHERE resample = 0) AS nco"),
        F.expr("max(mean) FILTER (WHERE resample = 0) AS mean_xval"),
        F.expr("sort_array(collect_list(mean) FILTER (WHERE resample > 0)) AS means"),
    )

    def get_quantile(probability: float) -> Column:
        return F.get("means", F.rint(probability * (F.size("means") - 1)).cast("int"))

    # Sum the means in sorted order so that the floating-point result does not depend on row order.
    bootstrap_mean = F.expr(
        "try_divide(aggregate(means, 0D, (sum, mean) -> sum + mean), size(means))"
    )
    variance = F.expr(
        "try_divide(aggregate(means, 0D, (sum, mean) -> sum + pow(mean - centre, 2)), size(means) - 1)"
    )
    return sector_stats.withColumn("centre", bootstrap_mean).select(
        "sector",
        "nco",
        "mean_xval",
        F.sqrt(variance).alias("std_error"),
        get_quantile((1 - confidence) / 2).alias("low"),
        get_quantile((1 + confidence) / 2).alias("high"),
    )
