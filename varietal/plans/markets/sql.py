"""DuckDB SQL equivalents of the market queries, run on views named after the input tables."""

from varietal.operators.histogram_sql import HISTOGRAM

SERIES = """
SELECT symbol, trade_date,
       (row_number() OVER (PARTITION BY symbol ORDER BY trade_date))::INT AS day_no,
       first(close_price ORDER BY fetched_at DESC, close_price DESC) AS close_price
FROM index_prices
WHERE trade_date BETWEEN '1995-01-01' AND '2023-11-14' AND isfinite(close_price) AND close_price > 0
GROUP BY symbol, trade_date
"""

_RETURNS_CTE = f"""
WITH returns AS (
    SELECT *, coalesce(100 * (close_price / lag(close_price) OVER days - 1), 0) AS r
    FROM ({SERIES}) WINDOW days AS (PARTITION BY symbol ORDER BY day_no))
"""

DAILY_RETURNS = f"{_RETURNS_CTE} SELECT symbol, trade_date, close_price, r AS daily_return FROM returns"

RETURNS_SUMMARY = f"""{_RETURNS_CTE}
SELECT symbol, count(*) AS n, min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_max(close_price, trade_date) AS last_close, min(r) AS min_return, max(r) AS max_return,
       avg(r) AS mean_return, var_samp(r) AS variance,
       CASE WHEN min(r) < max(r) THEN skewness(r) END AS skewness,
       CASE WHEN min(r) < max(r) THEN kurtosis(r) END AS kurtosis
FROM returns GROUP BY symbol
"""

MEAN_CONVERGENCE = f"""{_RETURNS_CTE},
means AS (
    SELECT symbol, day_no AS n, avg(r) OVER (PARTITION BY symbol ORDER BY day_no) AS expanding_mean,
           avg(r) OVER (PARTITION BY symbol) AS overall_mean
    FROM returns QUALIFY n >= 100 AND n < count(*) OVER (PARTITION BY symbol))
SELECT symbol, n, expanding_mean,
       quantile_cont(expanding_mean, 0.25) OVER (PARTITION BY symbol) AS band_low,
       quantile_cont(expanding_mean, 0.75) OVER (PARTITION BY symbol) AS band_high, overall_mean
FROM means
"""

ROLLING_MEANS = f"""{_RETURNS_CTE}
SELECT symbol, trade_date,
       CASE WHEN day_no >= 100 THEN avg(r) OVER (days ROWS 99 PRECEDING) END AS mean_100,
       CASE WHEN day_no >= 400 THEN avg(r) OVER (days ROWS 399 PRECEDING) END AS mean_400
FROM returns WINDOW days AS (PARTITION BY symbol ORDER BY day_no)
"""

RETURN_HISTOGRAMS = f"""{_RETURNS_CTE},
vals AS (
    SELECT symbol, 'return' AS measure, r AS x, 50 AS bins FROM returns
    UNION ALL
    SELECT symbol, measure, x, 30
    FROM ({ROLLING_MEANS}) UNPIVOT (x FOR measure IN (mean_100, mean_400))),
{HISTOGRAM.format(by="symbol, measure")}
SELECT * FROM histogram
"""

STARTING_LIKELIHOOD = f"""{_RETURNS_CTE},
guess AS (SELECT symbol, avg(r) AS t_location, stddev_samp(r) AS t_scale FROM returns GROUP BY ALL)
SELECT symbol, count(*) AS n, t_location, t_scale,
       -sum(ln(pow(2 + ((r - t_location) / nullif(t_scale, 0)) ^ 2, -1.5) / t_scale))
           AS neg_log_likelihood
FROM returns JOIN guess USING (symbol) GROUP BY ALL
"""

_SAMPLES_CTE = f"""{_RETURNS_CTE},
whole AS (SELECT symbol, avg(r) AS mean, var_samp(r) AS variance FROM returns GROUP BY ALL),
vals AS (
    SELECT symbol, sample_size, avg(r) AS x, 50 AS bins
    FROM (SELECT *, unnest([5, 10, 30]) AS sample_size FROM returns)
    GROUP BY symbol, sample_size, (day_no - 1) // sample_size HAVING count(*) = sample_size)
"""

SAMPLE_MEAN_SPREAD = f"""{_SAMPLES_CTE}
SELECT symbol, sample_size, count(*) AS sample_count, avg(x) AS mean_of_means,
       stddev_samp(x) AS observed_sd, sqrt(variance / sample_size) AS expected_sd
FROM vals JOIN whole USING (symbol) GROUP BY symbol, sample_size, variance
"""

SAMPLE_MEAN_HISTOGRAMS = f"""{_SAMPLES_CTE},
{HISTOGRAM.format(by="symbol, sample_size")}
SELECT histogram.*,
       exp(-pow((bin_low + bin_high) / 2 - mean, 2) * sample_size / 2 / nullif(variance, 0))
           / sqrt(2 * pi() * variance / sample_size) AS normal_density
FROM histogram JOIN whole USING (symbol)
"""
