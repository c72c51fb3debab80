"""DuckDB SQL equivalents of the route regressions, using views named after the input tables."""

from varietal.operators.histogram_sql import HISTOGRAM
from varietal.plans.trips.sql import ENRICHED_TRIPS

_REGRESSION_CTE = f"""
WITH points AS (
    SELECT pickup_location, dropoff_location, trip_length AS x, rideshare_profit::DOUBLE AS y
    FROM ({ENRICHED_TRIPS}) WHERE trip_length IS NOT NULL AND rideshare_profit IS NOT NULL),
lines AS (
    SELECT pickup_location, dropoff_location, count(*) AS n, sqrt(avg(x * x)) AS rms_x,
           CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared,
           CASE WHEN min(x) < max(x) THEN regr_sxx(y, x) END AS sxx, regr_syy(y, x) AS syy
    FROM points GROUP BY ALL)
"""

PROFIT_REGRESSION = f"""{_REGRESSION_CTE}
SELECT pickup_location, dropoff_location, n, slope, intercept, r_squared,
       sqrt(0.2 / sxx) AS slope_error, sqrt(0.2 / sxx) * rms_x AS intercept_error
FROM lines
"""

T_STATISTICS = f"""{_REGRESSION_CTE},
noise AS (
    SELECT pickup_location, dropoff_location, sum((y - intercept - slope * x) ^ 2) AS sse
    FROM points JOIN lines USING (pickup_location, dropoff_location) GROUP BY ALL)
SELECT pickup_location, dropoff_location, n, slope, intercept,
       (slope - 0.5) / sqrt(sse / (n - 2) / sxx) AS slope_t,
       (intercept - 2) / sqrt(sse / (n - 2) / sxx) / rms_x AS intercept_t
FROM lines JOIN noise USING (pickup_location, dropoff_location)
WHERE n >= 3 AND r_squared IS NOT NULL AND sse > 1e-9 * syy
"""

COEFFICIENT_HISTOGRAMS = f"""
WITH vals AS (
    FROM (SELECT slope, intercept, slope_t, intercept_t, floor(sqrt(count(*) OVER ())) AS bins
          FROM ({T_STATISTICS}))
    UNPIVOT (x FOR measure IN (slope, intercept, slope_t, intercept_t))),
{HISTOGRAM.format(by="measure")}
SELECT * FROM histogram
"""
