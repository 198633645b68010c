"""DuckDB SQL equivalents of the queries in :mod:`spokecast.plans.features`."""

from spokecast.plans.demand_sql import VALID_TRIPS, STATION_HOURS, SYSTEM_HOURLY_TOTALS
from spokecast.plans.weather_sql import DEMAND_WITH_WEATHER

# Compute Easter with the epact method to cross-check the library, which uses another algorithm.
HOLIDAY_CALENDAR = f"""
WITH years AS (
    SELECT year, year % 19 + 1 AS golden, year // 100 + 1 AS century,
           (11 * golden + 327 + (8 * century + 5) // 25 - 3 * century // 4) % 30 AS epact,
           44 - epact - (epact = 24 OR epact = 25 AND golden > 11)::INT AS march_day,
           make_date(year, 3, 1) + IF(march_day < 21, march_day + 29, march_day - 1) AS full_moon
    FROM (SELECT DISTINCT year FROM ({VALID_TRIPS}))),
dates AS (
    SELECT full_moon, unnest(generate_series(
               make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS date
    FROM years)
SELECT date, CASE
    WHEN fixed = '01-01' THEN 'New Year''s Day'
    WHEN fixed = '06-19' THEN 'Juneteenth'
    WHEN fixed = '07-04' THEN 'Independence Day'
    WHEN fixed = '11-11' THEN 'Veterans Day'
    WHEN fixed = '12-25' THEN 'Christmas Day'
    WHEN fixed = '01-20' AND year(date) >= 2017 AND year(date) % 4 = 1 THEN 'Inauguration Day'
    WHEN moving = 'Jan Mon' AND day(date) BETWEEN 15 AND 21 THEN 'Martin Luther King Jr. Day'
    WHEN moving = 'Feb Mon' AND day(date) BETWEEN 15 AND 21 THEN 'Washington''s Birthday'
    WHEN moving = 'May Mon' AND day(date) >= 25 THEN 'Memorial Day'
    WHEN moving = 'Sep Mon' AND day(date) <= 7 THEN 'Labor Day'
    WHEN moving = 'Oct Mon' AND day(date) BETWEEN 8 AND 14 THEN 'Columbus Day'
    WHEN moving = 'Nov Thu' AND day(date) BETWEEN 22 AND 28 THEN 'Thanksgiving Day'
    WHEN isodow(date) = 7 AND date - full_moon BETWEEN 1 AND 7 THEN 'Easter'
    WHEN fixed = '10-31' THEN 'Halloween' END AS holiday
FROM (SELECT *, strftime(date, '%m-%d') AS fixed, strftime(date, '%b %a') AS moving FROM dates)
WHERE holiday IS NOT NULL
"""

CALENDAR_FEATURES = f"""
SELECT datetime, hour, (isodow(date) - 1)::INT AS dow, month(date)::INT AS month,
       year(date)::INT AS year,
       date_sub('day', min(datetime) OVER (), datetime)::INT AS day_index,
       (dow >= 5)::INT AS is_weekend, (dow < 5 AND hour IN (7, 8, 9, 16, 17))::INT AS work_rush,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos,
       sin(2 * pi() * (month - 1) / 12) AS month_sin, cos(2 * pi() * (month - 1) / 12) AS month_cos
FROM ({SYSTEM_HOURLY_TOTALS})
"""

HOLIDAY_FEATURES = f"""
WITH calendar AS ({HOLIDAY_CALENDAR}),
hours AS (SELECT * FROM ({SYSTEM_HOURLY_TOTALS}) LEFT JOIN calendar USING (date)),
flags AS (
    SELECT datetime, (holiday IS NOT NULL)::INT AS is_holiday,
           (EXISTS (FROM calendar c WHERE abs(c.date - hours.date) <= 1))::INT AS is_near_holiday,
           IF(holiday IS NULL, -1, dense_rank() OVER (ORDER BY holiday NULLS LAST) - 1)::INT
               AS holiday_code
    FROM hours)
SELECT *, CASE WHEN is_holiday = 1 THEN 'Holiday' WHEN is_near_holiday = 1 THEN 'Near Holiday'
               ELSE 'Non-Holiday' END AS holiday_type
FROM flags
"""

DAILY_VS_TREND = f"""
WITH days AS (
    SELECT date, date_sub('day', min(min(datetime)) OVER (), min(datetime))::INT AS day_index,
           count(*) AS daily_total
    FROM ({VALID_TRIPS}) GROUP BY date),
lines AS (
    SELECT *, IF(max(day_index) OVER () > 0, regr_intercept(ln(daily_total), day_index) OVER (),
                 avg(ln(daily_total)) OVER ()) AS intercept,
           IF(max(day_index) OVER () > 0, regr_slope(ln(daily_total), day_index) OVER (), 0)
               AS slope
    FROM days)
SELECT *, exp(intercept + slope * day_index) AS trend FROM lines
"""

FEATURE_TABLE = f"""
SELECT datetime, hour, hourly_count, dow, month, year, c.day_index, is_weekend, work_rush,
       hour_sin, hour_cos, dow_sin, dow_cos, month_sin, month_cos, date,
       is_holiday, is_near_holiday, holiday_code, temperature_2m, precipitation,
       temperature_2m AS temperature_in_celsius, precipitation AS precipitation_in_mm, trend
FROM ({DEMAND_WITH_WEATHER})
JOIN ({CALENDAR_FEATURES}) c USING (datetime)
JOIN ({HOLIDAY_FEATURES}) USING (datetime)
JOIN ({DAILY_VS_TREND}) ON date = datetime::DATE
"""

STATION_HOUR_FEATURES = f"""
WITH hours AS (
    SELECT *, date_sub('day', min(datetime) OVER (PARTITION BY start_station_id), datetime)::INT
               AS day_index
    FROM ({STATION_HOURS})),
days AS (
    SELECT start_station_id, date, sum(rides)::BIGINT AS daily_total, min(day_index) AS x,
           ln(sum(rides)) AS y
    FROM hours GROUP BY ALL),
lines AS (
    SELECT start_station_id, IF(max(x) > 0, regr_intercept(y, x), avg(y)) AS intercept,
           IF(max(x) > 0, regr_slope(y, x), 0) AS slope
    FROM days GROUP BY ALL)
SELECT start_station_id, datetime, rides AS hourly_count, daily_total, hours.day_index,
       exp(intercept + slope * x) AS trend, work_rush, is_holiday, temperature_2m, precipitation
FROM hours JOIN days USING (start_station_id, date) JOIN lines USING (start_station_id)
JOIN ({FEATURE_TABLE}) USING (datetime)
"""

HOLDOUT_SPLIT = f"""
SELECT datetime, total AS hourly_count,
       md5('42:' || strftime(datetime, '%Y-%m-%d %H:%M:%S')) < '3333' AS is_test
FROM ({SYSTEM_HOURLY_TOTALS})
"""

FEATURE_MATRIX = f"""
WITH filled AS (
    SELECT f.*, is_test,
           coalesce(temperature_2m, avg(temperature_2m) FILTER (NOT is_test) OVER (), 0) AS warmth,
           coalesce(precipitation, avg(precipitation) FILTER (NOT is_test) OVER (), 0) AS rain
    FROM ({FEATURE_TABLE}) f JOIN ({HOLDOUT_SPLIT}) USING (datetime))
SELECT datetime, is_test, hourly_count AS label,
       [hour, dow, month, day_index, is_weekend, work_rush, hour_sin, hour_cos, dow_sin, dow_cos,
        month_sin, month_cos, is_holiday, is_near_holiday, holiday_code, warmth, rain, warmth, rain,
        trend]::DOUBLE[] AS features
FROM filled
"""

EXPANDING_FOLDS = f"""
WITH numbered AS (
    SELECT datetime, row_number() OVER (ORDER BY datetime) - 1 AS place, count(*) OVER () AS n
    FROM ({SYSTEM_HOURLY_TOTALS})),
sides AS (
    SELECT *, place - (n - (5 - fold) * 672) AS step
    FROM (SELECT *, unnest(range(5))::INT AS fold FROM numbered WHERE n > 3360))
SELECT fold, count(*) FILTER (step < 0) AS train_rows, count(*) FILTER (step >= 0) AS test_rows,
       min(datetime) AS train_start, max(datetime) FILTER (step < 0) AS train_end,
       min(datetime) FILTER (step >= 0) AS test_start, max(datetime) AS test_end
FROM sides WHERE step < 672 GROUP BY fold
"""
