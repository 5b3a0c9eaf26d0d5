"""Test analytics that cannot be expressed in SQL against naive reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmvalue import labelled_years, schemas
from firmvalue.analytics import benchmarks, identity, peers, sampling, spells, summaries
from firmvalue.queries import audits
from tests.compare import assert_same_rows
from tests.tables import (
    create_duckdb_views,
    run_reference_sql,
    make_dataframe,
    collect_sorted_tuples,
)

RETURNS_SCHEMA = "gvkey string, month int, tsr double, mcbeg double"


@pytest.fixture(scope="module")
def returns(spark, sample_build):
    """Sample returns plus edge-case months: one company, equal returns, zero market cap, and multi-scale outliers."""
    edge_case_months = {
        190001: [(0.1, 5.0)],
        190002: [(0.1, 2.0)] * 31,
        190003: [(0.1, 0.0), (0.2, 0.0)],
        190004: [(0.01 * (n % 3), 1.0) for n in range(200)]
        + [(10.0**n, 10.0**n) for n in range(9)],
    }
    rows = [
        (f"{n:06}", month, *row)
        for month, rows in edge_case_months.items()
        for n, row in enumerate(rows)
    ]
    edge_cases_df = make_dataframe(spark, RETURNS_SCHEMA, rows)
    return sample_build.returns.select(edge_cases_df.columns).union(edge_cases_df)


def test_capped_weights_match_iterative_redistribution(returns, at_scale):
    holdings = returns.where("mcbeg > 0").toPandas()
    result = (
        benchmarks.capped_market_weights(returns)
        .toPandas()
        .merge(holdings, on=["gvkey", "month"], validate="1:1")
    )
    assert len(result) == len(holdings)
    for _, group in result.groupby("month"):
        weights = group.mcbeg.to_numpy() / group.mcbeg.sum()
        cap = 10 / len(group)
        while (weights > cap).any():
            uncapped = weights < cap
            weights = np.where(
                uncapped,
                weights * (1 - cap * (~uncapped).sum()) / weights[uncapped].sum(),
                cap,
            )
        np.testing.assert_allclose(group.weight, weights, rtol=0, atol=1e-13)
        np.testing.assert_allclose(
            group.capped_return, weights @ group.tsr, rtol=1e-12, atol=1e-13
        )


def test_sigma_clipping_matches_iterative_outlier_removal(spark, returns):
    expected = []
    for month, rows in returns.toPandas().groupby("month"):
        inliers, n_rounds = rows, 0
        while (
            inliers.tsr.nunique() > 1
            and (
                is_outlier := (inliers.tsr - inliers.tsr.mean()).abs()
                > 4 * inliers.tsr.std(ddof=0)
            ).any()
        ):
            inliers = inliers[~is_outlier]
            n_rounds = n_rounds + 1
        mean = (
            np.average(inliers.tsr, weights=inliers.mcbeg)
            if inliers.mcbeg.sum()
            else None
        )
        expected.append((month, n_rounds, len(inliers), len(rows) - len(inliers), mean))
    assert max(row[1] for row in expected) >= 9
    schema = "month int, n_rounds int, n_kept bigint, n_removed bigint, clipped_return double"
    assert_same_rows(
        benchmarks.clipped_market_returns(returns),
        make_dataframe(spark, schema, expected),
    )


def test_npv_changes_sign_at_each_irr(sample_build):
    panel = sample_build.panel.toPandas().sort_values(["gvkey", "month"])
    results_by_spell = {
        (row.gvkey, row.first_month): row
        for row in spells.money_weighted_returns(sample_build.panel).collect()
    }
    for _, spell in panel.groupby(
        [panel.gvkey, panel.monthno - panel.groupby("gvkey").cumcount()]
    ):
        row = results_by_spell.pop((spell.gvkey.iloc[0], spell.month.iloc[0]))
        cash_flows = np.array([-spell.mcbeg.iloc[0], *spell.cf])
        cash_flows[-1] += spell.mcend.iloc[-1]
        rates = np.array(
            spells.RATE_BOUNDS if row.irr is None else (row.irr - 1e-8, row.irr + 1e-8)
        )
        changes_sign = (
            np.sign(
                np.polynomial.polynomial.polyval(1 / (1 + rates), cash_flows)
            ).prod()
            < 0
        )
        assert changes_sign == (row.irr is not None) and row.n_months == len(spell)
    assert not results_by_spell


def test_irr_edge_cases(spark):
    rows = [
        ("gain", 1, 10, 0, 12.5),
        ("ruin", 1, 10, 0, 1),
        ("void", 1, 0, 0, 0),
        ("gain", 3, 10, 1, 10),
    ]
    panel = make_dataframe(
        spark, "gvkey string, monthno int, mcbeg double, cf double, mcend double", rows
    )
    rates = spells.money_weighted_returns(panel.withColumn("month", F.col("monthno")))
    assert collect_sorted_tuples(rates, "gvkey", "first_month", "irr") == [
        ("gain", 1, 0.25),
        ("gain", 3, pytest.approx(0.1, abs=1e-9)),
        ("ruin", 1, None),
        ("void", 1, None),
    ]


def test_peers_are_independent_of_block_size(sample, sample_build, at_scale):
    assert_same_rows(
        peers.return_peers(sample_build.panel, block_size=2),
        run_reference_sql("return_peers", sample),
    )


@pytest.mark.parametrize("block_size", [1, 7, 2000])
def test_peers_handle_identical_and_partly_constant_series(
    spark, block_size, monkeypatch
):
    monkeypatch.setattr(peers, "_ROWS_AT_ONCE", 3)
    rng = random.Random(3)
    series = {
        f"{n:06}": {m: rng.gauss(0, 1) for m in rng.sample(range(60), 25 + n)}
        for n in range(25)
    }
    series |= {f"10000{n}": series["000024"] for n in range(5)}
    series["200000"] = {
        month: 0.1 if month < 40 else rng.gauss(0, 1) for month in range(60)
    }
    series["200001"] = {month: rng.gauss(0, 1) for month in range(40)}
    series["200002"] = {month: rng.gauss(0, 1) for month in range(100, 130)}

    candidates_by_gvkey = {gvkey: [] for gvkey in series}
    for left, right in combinations(series, 2):
        common_months = sorted(series[left].keys() & series[right].keys())
        x, y = (
            [series[gvkey][month] for month in common_months] for gvkey in (left, right)
        )
        if len(common_months) >= 24 and len(set(x)) > 1 and len(set(y)) > 1:
            candidates_by_gvkey[left].append(
                (right, len(common_months), np.corrcoef(x, y)[0, 1])
            )
            candidates_by_gvkey[right].append(
                (left, len(common_months), np.corrcoef(x, y)[0, 1])
            )
    expected = [
        (gvkey, rank, *peer)
        for gvkey, candidates in candidates_by_gvkey.items()
        for rank, peer in enumerate(
            sorted(candidates, key=lambda peer: (-round(peer[2], 12), peer[0]))[:3], 1
        )
    ]

    rows = [
        (gvkey, month, ler, "USA", 10101010)
        for gvkey, months in series.items()
        for month, ler in months.items()
    ]
    panel = make_dataframe(
        spark, "gvkey string, month int, ler double, loc string, gsubind int", rows
    )
    schema = "gvkey string, place int, peer_gvkey string, n_months bigint, correlation double"
    assert_same_rows(
        peers.return_peers(panel, block_size=block_size),
        make_dataframe(spark, schema, expected),
    )


def test_identity_groups_handle_long_rename_chains_and_common_names(spark):
    chain_gvkeys = [f"{n:06}" for n in range(150)]
    random.Random(4).shuffle(chain_gvkeys)
    common_name_gvkeys = [f"{n:06}" for n in range(1000, 1300)]
    rows = [
        (gvkey, f"NAME {index + offset}", 1.0)
        for index, gvkey in enumerate(chain_gvkeys)
        for offset in (0, 1)
    ]
    rows += [
        (gvkey, "COMMON" if gvkey < "001100" else "Common", 0.5)
        for gvkey in common_name_gvkeys
    ]
    company_years = make_dataframe(
        spark, "gvkey string, conm string, xval double", rows
    )
    missing_name_rows = [
        ("002000", None),
        ("002001", None),
        ("002002", ""),
        ("002003", ""),
    ]
    groups = identity.company_identity_groups(
        company_years,
        [make_dataframe(spark, "gvkey string, conm string", missing_name_rows)],
    )
    assert collect_sorted_tuples(groups) == [
        *((gvkey, "000000", 150, 300) for gvkey in sorted(chain_gvkeys)),
        *((gvkey, "001000", 300, 150) for gvkey in common_name_gvkeys),
        *((gvkey, gvkey, 1, 0) for gvkey, _ in missing_name_rows),
    ]


def test_approximate_quantiles_are_within_rank_error_bound(large):
    labelled = labelled_years(large).repartition(16)
    values_by_group = {}
    for year, sector, xval in collect_sorted_tuples(labelled, "year", "sector", "xval"):
        for group in ((year, False, sector), (year, True, None)):
            values_by_group.setdefault(group, []).append(xval)
    estimates = summaries.estimate_value_quantiles(labelled).collect()
    assert len(estimates) == 7 * len(values_by_group)
    for row in estimates:
        sorted_values = np.sort(values_by_group[row.year, row.all_sectors, row.sector])
        ranks = np.flatnonzero(sorted_values == row.xval_at) + 1
        assert row.n_rows == len(sorted_values)
        assert (
            np.abs(ranks - row.n_rows * row.pct / 100).min() <= 0.005 * row.n_rows + 1
        )


def test_approximate_coverage_is_within_five_percent(spark, large):
    exact = create_duckdb_views(large).sql(
        """SELECT coalesce(feed, 'all'), year, count(*), count(DISTINCT gvkey), count(DISTINCT (gvkey, iid))
           FROM (SELECT 'na' AS feed, year(datadate) AS year, gvkey, iid FROM monthly_quotes
                 UNION ALL SELECT 'global', year(datadate), gvkey, iid FROM daily_quotes)
           GROUP BY CUBE (feed, year)"""
    )
    expected = {
        row[:2]: (row[2], pytest.approx(row[3:], rel=0.05)) for row in exact.fetchall()
    }
    assert {
        row[:2]: (row[2], row[3:])
        for row in collect_sorted_tuples(audits.approx_feed_coverage(spark, large.path))
    } == expected


def test_bootstrap_errors_match_theory_and_are_deterministic(large):
    labelled = labelled_years(large)
    totals = labelled.groupBy("gvkey").agg(
        F.expr("max_by(sector, year) AS sector"), F.expr("sum(xval) AS xval")
    )
    totals_by_sector = dict(
        totals.groupBy("sector").agg(F.collect_list("xval")).collect()
    )
    result = collect_sorted_tuples(sampling.bootstrap_sector_errors(labelled))
    assert result == collect_sorted_tuples(
        sampling.bootstrap_sector_errors(labelled.repartition(5))
    )
    assert {row[0] for row in result} == set(totals_by_sector)
    for sector, nco, mean, std_error, low, high in result:
        assert (nco, mean) == (
            len(totals_by_sector[sector]),
            pytest.approx(np.mean(totals_by_sector[sector])),
        )
        assert (
            min(totals_by_sector[sector])
            <= low
            <= mean
            <= high
            <= max(totals_by_sector[sector])
        )
        assert nco < 30 or std_error == pytest.approx(
            np.std(totals_by_sector[sector]) / nco**0.5, rel=0.15
        )


def test_bootstrap_handles_zero_variance_sectors(spark):
    rows = [
        ("000001", 2019, None, 0.1),
        *((f"00001{n}", 2019, "Same", 0.1) for n in range(3)),
    ]
    result = sampling.bootstrap_sector_errors(
        make_dataframe(
            spark, "gvkey string, year int, sector string, xval double", rows
        )
    )
    zero_error = pytest.approx(0, abs=1e-12)
    assert collect_sorted_tuples(result) == [
        (None, 1, 0.1, zero_error, 0.1, 0.1),
        ("Same", 3, 0.1, zero_error, 0.1, 0.1),
    ]


def test_bootstrap_produces_all_resamples_for_single_company_sector(spark):
    rows = [("000001", None, 1.0), ("000002", "Pair", 1.0), ("000003", "Pair", 2.0)]
    means = sampling.bootstrap_means(
        make_dataframe(spark, "gvkey string, sector string, xval double", rows),
        500,
        seed=0,
    )
    assert collect_sorted_tuples(means.where("nco > 0"), "sector", "resample") == [
        (s, n) for s in (None, "Pair") for n in range(501)
    ]


def test_stratified_sample_is_proportional_and_deterministic(sample, at_scale):
    company_years = sample.table("published_years")
    stratum_sizes = dict(
        company_years.groupBy("gvkey")
        .agg(F.expr("max_by(loc, year) AS loc"))
        .groupBy("loc")
        .count()
        .collect()
    )
    sampled_df = sampling.stratified_company_sample(company_years)
    per_stratum = sampled_df.groupBy("loc").agg(F.count("*"), F.sum("weight")).collect()
    assert len(per_stratum) == len(stratum_sizes) and None in stratum_sizes
    for loc, sample_size, weight in per_stratum:
        assert abs(
            sample_size - max(stratum_sizes[loc] / 10, 1)
        ) < 1 and weight == pytest.approx(stratum_sizes[loc])
    assert collect_sorted_tuples(sampled_df) == collect_sorted_tuples(
        sampling.stratified_company_sample(company_years.orderBy(F.rand(1)))
    )
    assert collect_sorted_tuples(sampled_df) != collect_sorted_tuples(
        sampling.stratified_company_sample(company_years, seed=1)
    )


def test_sample_fraction_of_one_includes_all_companies(spark):
    company_years = make_dataframe(
        spark,
        schemas.COMPANY_YEARS,
        "gvkey,year,loc,xval\n000001,2018,DEU,1\n000001,2019,NA,2",
    )
    assert collect_sorted_tuples(
        sampling.stratified_company_sample(company_years, fraction=1)
    ) == [("000001", None, 3, 2, 1)]
