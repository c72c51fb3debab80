"""Tests for market return and GDP growth statistics."""

import math
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from statistics import NormalDist, fmean, pstdev

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
    run_sql,
    write_tables,
)
from varietal.operators.normality import ks_normality
from varietal.operators.student_t import fit_student_t
from varietal.plans.economies import queries as economies
from varietal.plans.economies import sql as economies_sql
from varietal.plans.economies.growth import Years
from varietal.plans.markets import prices
from varietal.plans.markets import queries as markets
from varietal.plans.markets import sql as markets_sql
from varietal.plans.markets.prices import Period, PriceTable
from varietal.sources.tables import SCHEMAS, create_local_table

EARLY = datetime(2024, 1, 1, tzinfo=UTC)
LATE = datetime(2024, 2, 1, tzinfo=UTC)


def day(offset):
    return date(1995, 1, 1) + timedelta(offset)


PRICES = [
    *[
        ("A", day(d), close, EARLY)
        for d, close in [(9, 99.0), (1, 500.0), (0, 100.0), (-1, 7.0)]
    ],
    *[("A", day(1), close, LATE) for close in (105.0, 110.0, 110.0)],
    *[("A", day(9), close, LATE) for close in (None, math.nan, math.inf, 0.0, -1.0)],
    ("A", None, 1.0, LATE),
    ("a", date(2023, 11, 14), 5.0, EARLY),
    ("a", date(2023, 11, 15), 6.0, EARLY),
    *[("flat", day(d), 0.1, EARLY) for d in range(102)],
    *[("wave", day(d), 9 + math.sin(d * d), EARLY) for d in range(401)],
]
ECONOMIC_OUTPUT = [
    *[("growing", year, 1.03**year) for year in range(1958, 2024, 2)] * 2,
    *[("noisy", year, 5.0 + year % 7) for year in range(1990, 2000)],
    *[("flat", year, 0.1) for year in range(1960, 1990)],
    *[
        ("gaps", 2000 + i, gdp)
        for i, gdp in enumerate([None, 0.0, -1.0, math.nan, math.inf, 2.0])
    ],
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("series"),
        index_prices=PRICES,
        annual_gdp=ECONOMIC_OUTPUT,
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


EXPECTED_SQL = {
    markets.daily_returns: markets_sql.DAILY_RETURNS,
    markets.returns_report: markets_sql.RETURNS_SUMMARY,
    markets.mean_convergence: markets_sql.MEAN_CONVERGENCE,
    markets.rolling_means: markets_sql.ROLLING_MEANS,
    markets.histograms: markets_sql.RETURN_HISTOGRAMS,
    markets.t_log_likelihood: markets_sql.STARTING_LIKELIHOOD,
    markets.sample_mean_spread: markets_sql.SAMPLE_MEAN_SPREAD,
    markets.sample_mean_histograms: markets_sql.SAMPLE_MEAN_HISTOGRAMS,
    economies.growth_report: economies_sql.GROWTH_RATES,
    economies.trend_residuals: economies_sql.TREND_RESIDUALS,
    economies.recent_years: economies_sql.RECENT_YEARS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


def test_uses_latest_valid_close_and_respects_date_ranges(spark, odd_dir):
    def get_symbol_a_returns(date_range):
        returns_df = markets.daily_returns(spark, odd_dir, date_range).where(
            "symbol = 'A'"
        )
        return [row.daily_return for row in returns_df.sort("trade_date").collect()]

    assert get_symbol_a_returns(Period()) == pytest.approx([0, 10, -10])
    assert get_symbol_a_returns(Period(day(1), day(9))) == pytest.approx([0, -10])
    report_df = economies.growth_report(spark, odd_dir, Years(1958, 1959)).select(
        "economy", "n"
    )
    assert_same_rows(report_df, [("growing", 1)])


def test_price_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    table = PriceTable(spark, str(tmp_path))
    for batch in (PRICES[5:], PRICES[:5], PRICES[:5]):
        table.merge(create_local_table(spark, batch, SCHEMAS["index_prices"]))
    assert_matches_sql(table.series(), markets_sql.SERIES, odd_dir)


def returns_by_symbol(data_dir):
    query = f"""
        SELECT symbol, list(daily_return ORDER BY trade_date)
        FROM ({markets_sql.DAILY_RETURNS}) GROUP BY symbol"""
    return {
        symbol: np.array(returns)
        for symbol, returns in to_tuples(run_sql(data_dir, query))
    }


def t_log_density(x, dof, location, scale):
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return (
        log_norm
        - math.log(scale)
        - (dof + 1) / 2 * np.log1p(((x - location) / scale) ** 2 / dof)
    )


def grid_search_min_nll(x):
    """Return the minimum negative log-likelihood over a grid of degrees of freedom.

    Location and scale are fitted with standard EM at each grid point.
    """
    dofs = np.geomspace(1, 1000, 120)[:, None]
    location, variance = np.median(x), x.var()
    for _ in range(400):
        weights = (dofs + 1) / (dofs + (x - location) ** 2 / variance)
        location = (weights * x).sum(axis=1, keepdims=True) / weights.sum(
            axis=1, keepdims=True
        )
        variance = (weights * (x - location) ** 2).mean(axis=1, keepdims=True)
    fits = np.hstack([dofs, location, np.sqrt(variance)])
    return min(-t_log_density(x, *fit).sum() for fit in fits)


def assert_is_best_fit(x, fit):
    parameters = fit.t_dof, fit.t_location, fit.t_scale
    assert fit.n == len(x)
    if 2 * np.unique(x, return_counts=True)[1].max() >= len(x):
        assert (*parameters, fit.neg_log_likelihood) == (None,) * 4
        return
    assert 1 <= fit.t_dof <= 1000
    assert fit.neg_log_likelihood == pytest.approx(-t_log_density(x, *parameters).sum())
    assert fit.neg_log_likelihood <= grid_search_min_nll(x) + 1e-6


def test_student_t_fit_is_no_worse_than_grid_search_on_index_returns(spark, data_dir):
    returns = returns_by_symbol(data_dir)
    fits = markets.student_t_fit(spark, data_dir).collect()
    assert {fit.symbol for fit in fits} == set(returns)
    for fit in fits:
        assert_is_best_fit(returns[fit.symbol], fit)


def test_student_t_fit_is_no_worse_than_grid_search_on_edge_cases(spark):
    rng = np.random.default_rng(6)
    samples = [
        rng.standard_t(rng.choice([0.5, 1, 3, 30]), rng.integers(3, 12))
        for _ in range(60)
    ]
    samples += [
        np.r_[np.zeros(49), rng.normal(size=51)],
        np.r_[rng.normal(size=20), rng.normal(50, size=19)],
        np.r_[rng.normal(size=50) * 1e-9, 1e3],
        rng.uniform(size=200),
        np.array([0.0, 0.0, 1.0, 2.0]),
    ]
    rows = [
        (sample_id, value)
        for sample_id, sample in enumerate(samples)
        for value in sample
    ]
    for fit in fit_student_t(
        create_local_table(spark, rows, "g int, x double"), "x", ["g"]
    ).collect():
        assert_is_best_fit(samples[fit.g], fit)


def test_fitted_density_covers_range_of_returns(spark, odd_dir):
    density_pdf = markets.fitted_density(spark, odd_dir).toPandas()
    assert set(density_pdf.symbol) == {"A", "wave"}
    wave_pdf = density_pdf[density_pdf.symbol == "wave"]
    returns = returns_by_symbol(odd_dir)["wave"]
    grid = np.linspace(returns.min(), returns.max(), 1000)
    np.testing.assert_allclose(wave_pdf.x, grid[wave_pdf.point_no])
    (fit,) = set(
        zip(wave_pdf.t_dof, wave_pdf.t_location, wave_pdf.t_scale, strict=True)
    )
    np.testing.assert_allclose(
        wave_pdf.density, np.exp(t_log_density(wave_pdf.x, *fit))
    )


def test_sample_means_are_paired_with_normal_quantiles(spark, data_dir):
    expected = []
    for symbol, returns in returns_by_symbol(data_dir).items():
        for size in (5, 10, 30):
            m = len(returns) // size
            means = returns[: m * size].reshape(m, size).mean(axis=1)
            for rank, mean in enumerate(sorted(means), 1):
                endpoint_probs = {1: 1 - 0.5 ** (1 / m), m: 0.5 ** (1 / m)}
                quantile = NormalDist().inv_cdf(
                    endpoint_probs.get(rank, (rank - 0.3175) / (m + 0.365))
                )
                expected.append((symbol, size, rank, mean, quantile))
    assert_same_rows(markets.sample_mean_quantiles(spark, data_dir), expected)


def exact_ks_p_value(n, ks_statistic):
    """Compute the two-sided Kolmogorov-Smirnov p-value using exact rational arithmetic.

    Steck's determinant gives the probability that uniform order statistics lie within bounds.
    """
    d = Fraction(ks_statistic).limit_denominator(10**7)
    lower = [max(Fraction(i + 1, n) - d, 0) for i in range(n)]
    upper = [min(Fraction(i, n) + d, 1) for i in range(n)]
    probs = [Fraction(1)]
    for k in range(1, n + 1):
        gaps = [max(upper[i] - lower[k - 1], 0) for i in range(k)]
        probs.append(
            -sum(math.comb(k, i) * (-gaps[i]) ** (k - i) * probs[i] for i in range(k))
        )
    return float(1 - probs[n])


def test_residual_normality_matches_exact_ks_test(spark, data_dir):
    residuals = defaultdict(list)
    for row in run_sql(data_dir, economies_sql.TREND_RESIDUALS).to_pylist():
        residuals[row["economy"]].append(row["residual"])
    expected = []
    for economy, values in residuals.items():
        if (n := len(values)) >= 3 and pstdev(values) > 1e-9:
            cdfs = map(NormalDist(fmean(values), pstdev(values)).cdf, sorted(values))
            ks_statistic = max(
                max((i + 1) / n - cdf, cdf - i / n) for i, cdf in enumerate(cdfs)
            )
            p_value = exact_ks_p_value(n, ks_statistic)
            expected.append(
                (
                    economy,
                    n,
                    0.0,
                    pstdev(values),
                    ks_statistic,
                    p_value,
                    p_value < 0.005,
                )
            )
    assert_same_rows(economies.residual_normality(spark, data_dir), expected)


def test_ks_normality_on_known_sample_and_single_outlier(spark):
    rows = [("known", x) for x in (1.0, 2.0, 2.0, 3.0, 10.0)]
    rows += [("outlier", 0.0)] * 61 + [("outlier", 1.0)]
    result_df = ks_normality(
        create_local_table(spark, rows, "g string, x double"), "x", ["g"]
    )
    known, outlier = result_df.sort("g").collect()
    assert (known.ks_statistic, known.p_value) == pytest.approx(
        (0.372970, 0.389236), abs=1e-6
    )
    assert 0 <= outlier.p_value < 1e-12


def test_daily_returns_support_descending_date_order(spark):
    prices_df = spark.range(3).selectExpr(
        "'A' AS symbol",
        "date_from_unix_date(int(id)) AS trade_date",
        "pow(2, id) AS close_price",
    )
    returns_df = prices.daily_returns(prices_df, descending=True).select(
        "close_price", "daily_return"
    )
    assert_same_rows(returns_df, [(4.0, 0.0), (2.0, -50.0), (1.0, -50.0)])
