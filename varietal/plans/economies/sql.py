"""DuckDB SQL equivalents of the GDP queries, run against views named after the input tables."""

_TRENDS_CTE = """
WITH observations AS (
    SELECT DISTINCT * FROM annual_gdp
    WHERE obs_year BETWEEN 1960 AND 2021 AND isfinite(gdp) AND gdp > 0),
trends AS (
    SELECT economy, count(*) AS n, min(obs_year) AS first_year, max(obs_year) AS last_year,
           arg_max(gdp, obs_year) AS last_gdp,
           CASE WHEN n > 1 THEN regr_slope(ln(gdp), obs_year) END AS slope,
           CASE WHEN n > 1 THEN regr_intercept(ln(gdp), obs_year) END AS intercept,
           CASE WHEN min(gdp) < max(gdp) THEN corr(ln(gdp), obs_year) ^ 2 END AS r_squared
    FROM observations GROUP BY economy)
"""

GROWTH_RATES = (
    f"{_TRENDS_CTE} SELECT *, 100 * (exp(slope) - 1) AS growth_pct FROM trends"
)

TREND_RESIDUALS = f"""{_TRENDS_CTE}
SELECT economy, obs_year, gdp, intercept + slope * obs_year AS fitted_log,
       ln(gdp) - fitted_log AS residual, exp(fitted_log) AS trend_gdp
FROM observations JOIN trends USING (economy)
"""

RECENT_YEARS = """
SELECT economy, (row_number() OVER (PARTITION BY economy ORDER BY obs_year DESC))::INT AS place,
       obs_year, gdp
FROM (SELECT DISTINCT * FROM annual_gdp WHERE obs_year BETWEEN 1960 AND 2021) QUALIFY place <= 7
"""
