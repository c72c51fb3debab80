"""DuckDB SQL versions of the trip queries, run against views named after the input tables."""

_NUMERIC_PATTERN = r"-?[0-9]{1,9}(\.[0-9]+)?"


def _is_numeric(column: str) -> str:
    return f"regexp_full_match(trim({column}, ' '), '{_NUMERIC_PATTERN}')"


def _measure(column: str, data_type: str) -> str:
    return f"CASE WHEN {_is_numeric(column)} THEN trim({column})::{data_type} END AS {column}"


ENRICHED_TRIPS = f"""
SELECT nullif(business, '') AS business, pickup_location, dropoff_location,
       {_measure("trip_length", "DOUBLE")},
       {_measure("request_to_pickup", "DOUBLE")},
       nullif(time_of_day, '') AS time_of_day,
       CASE WHEN regexp_full_match(trip_date, '[0-9]{{1,10}}')
            THEN DATE '1970-01-01' + (trip_date::BIGINT // 86400)::INT END AS trip_date,
       {_measure("driver_total_pay", "DECIMAL(18,2)")},
       {_measure("rideshare_profit", "DECIMAL(18,2)")},
       nullif(a.borough, '') AS pickup_borough, nullif(a.zone_name, '') AS pickup_zone,
       nullif(a.service_zone, '') AS pickup_service_zone,
       nullif(b.borough, '') AS dropoff_borough, nullif(b.zone_name, '') AS dropoff_zone,
       nullif(b.service_zone, '') AS dropoff_service_zone
FROM ride_trips
JOIN taxi_zones a ON pickup_location = nullif(a.location_id, '')
JOIN taxi_zones b ON dropoff_location = nullif(b.location_id, '')
"""

_TRIPS_CTE = f"WITH trips AS ({ENRICHED_TRIPS})"

BUSINESS_MONTH_TOTALS = f"""{_TRIPS_CTE}
SELECT business, month(trip_date)::INT AS month_no,
       business || '-' || month(trip_date) AS business_month, count(*) AS trip_count,
       sum(rideshare_profit)::DECIMAL(28,2) AS platform_profit,
       sum(driver_total_pay)::DECIMAL(28,2) AS driver_earnings
FROM trips GROUP BY ALL
"""

TOP_BOROUGHS_BY_MONTH = f"""{_TRIPS_CTE},
ends AS (
    SELECT 'pickup' AS side, month(trip_date)::INT AS month_no, pickup_borough AS borough FROM trips
    UNION ALL SELECT 'dropoff', month(trip_date)::INT, dropoff_borough FROM trips)
SELECT side, month_no,
       (row_number() OVER (PARTITION BY side, month_no
                           ORDER BY count(*) DESC, borough NULLS LAST))::INT AS place,
       borough, count(*) AS trip_count
FROM ends GROUP BY side, month_no, borough QUALIFY place <= 5
"""

TOP_EARNING_ROUTES = f"""{_TRIPS_CTE}
SELECT (row_number() OVER (ORDER BY total_profit DESC NULLS LAST, route NULLS LAST))::INT AS place,
       route, total_profit
FROM (SELECT pickup_borough || ' to ' || dropoff_borough AS route,
             sum(driver_total_pay)::DECIMAL(28,3) AS total_profit
      FROM trips GROUP BY ALL)
QUALIFY place <= 30
"""

TIME_OF_DAY_EARNINGS = f"""{_TRIPS_CTE}
SELECT time_of_day, avg(driver_total_pay) AS avg_driver_pay, avg(trip_length) AS avg_trip_length,
       CASE WHEN time_of_day IS NOT NULL
            THEN avg(driver_total_pay) / nullif(avg(trip_length), 0) END AS earning_per_mile
FROM trips GROUP BY time_of_day
"""

JANUARY_WAIT = f"""{_TRIPS_CTE}
SELECT day(trip_date)::INT AS day_no, avg(trunc(request_to_pickup)) AS avg_wait
FROM trips WHERE month(trip_date) = 1 GROUP BY ALL
"""

LOW_VOLUME_SLOTS = f"""{_TRIPS_CTE}
SELECT pickup_borough, time_of_day, count(*) AS trip_count
FROM trips GROUP BY ALL HAVING count(*) < 1000
"""

EVENING_BY_BOROUGH = f"""{_TRIPS_CTE}
SELECT pickup_borough, time_of_day, count(*) AS trip_count
FROM trips WHERE time_of_day = 'evening' GROUP BY ALL
"""

CORRIDOR_ZONES = f"""{_TRIPS_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, pickup_zone NULLS LAST))::INT AS place,
       pickup_borough, dropoff_borough, pickup_zone, count(*) AS trip_count,
       (sum(count(*)) OVER ())::BIGINT AS corridor_trips
FROM trips WHERE pickup_borough = 'Brooklyn' AND dropoff_borough = 'Staten Island'
GROUP BY pickup_borough, dropoff_borough, pickup_zone QUALIFY place <= 10
"""

TOP_SHARED_ROUTES = f"""{_TRIPS_CTE}
SELECT (row_number() OVER (ORDER BY uber_count + lyft_count DESC, route))::INT AS place,
       route, uber_count, lyft_count, uber_count + lyft_count AS total_count
FROM (SELECT pickup_zone || ' to ' || dropoff_zone AS route,
             count(*) FILTER (business = 'Uber') AS uber_count,
             count(*) FILTER (business = 'Lyft') AS lyft_count
      FROM trips GROUP BY ALL)
WHERE route IS NOT NULL AND uber_count > 0 AND lyft_count > 0 QUALIFY place <= 10
"""

INPUT_AUDIT = f"""{_TRIPS_CTE},
cells AS (
    SELECT column_name, coalesce(cell, '') AS cell
    FROM (SELECT * EXCLUDE (business, time_of_day) FROM ride_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) FILTER (cell = '') AS missing_count,
       count(*) FILTER (cell <> '' AND NOT CASE
           WHEN column_name LIKE '%location' THEN cell IN (SELECT location_id FROM taxi_zones)
           WHEN column_name = 'trip_date' THEN regexp_full_match(cell, '[0-9]{{1,10}}')
           ELSE {_is_numeric("cell")} END) AS invalid_count,
       count(*) AS input_trips, count(*) - (SELECT count(*) FROM trips) AS dropped_trips
FROM cells GROUP BY column_name
"""
