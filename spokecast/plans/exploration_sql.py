"""DuckDB SQL equivalents of the queries in :mod:`spokecast.plans.exploration`."""

from spokecast.functions.clock import SHORT_MONTHS, SHORT_WEEKDAYS
from spokecast.plans.demand_sql import VALID_TRIPS
from spokecast.plans.features_sql import (
    FEATURE_TABLE,
    HOLIDAY_CALENDAR,
    HOLIDAY_FEATURES,
)
from spokecast.plans.weather_sql import DEMAND_WITH_WEATHER, NORMALIZED_WEATHER

DEMAND_PROFILES = f"""
WITH hours AS (
    SELECT f.*, hourly_count::DOUBLE AS n, holiday_type
    FROM ({FEATURE_TABLE}) f JOIN ({HOLIDAY_FEATURES}) USING (datetime)),
whole AS (FROM hours WHERE year <> 2025),
figures(profile, label, value) AS (
    SELECT 'weekday', strftime(date, '%a'), sum(n) FROM hours GROUP BY 2 UNION ALL
    SELECT 'weekend', IF(dow < 5, 'Weekday', 'Weekend'), sum(n) FROM hours GROUP BY 2 UNION ALL
    SELECT 'hour', hour::VARCHAR, sum(n) FROM hours GROUP BY 2 UNION ALL
    SELECT 'month', strftime(date, '%b'), sum(n) FROM whole GROUP BY 2 UNION ALL
    SELECT 'year', year::VARCHAR, sum(n) FROM whole GROUP BY 2 UNION ALL
    SELECT 'holiday', holiday_type, avg(n) FROM hours GROUP BY 2 UNION ALL
    SELECT 'rush', IF(work_rush = 1, 'Work Rush', 'Not Work Rush'), avg(n) FROM whole GROUP BY 2),
domains(profile, labels) AS (
    SELECT 'weekday', {list(SHORT_WEEKDAYS)} UNION ALL
    SELECT 'weekend', ['Weekday', 'Weekend'] UNION ALL
    SELECT 'hour', range(24)::VARCHAR[] UNION ALL
    SELECT 'month', {list(SHORT_MONTHS)} UNION ALL
    SELECT 'year', list(DISTINCT year ORDER BY year)::VARCHAR[] FROM whole UNION ALL
    SELECT 'holiday', ['Holiday', 'Near Holiday', 'Non-Holiday'] UNION ALL
    SELECT 'rush', ['Not Work Rush', 'Work Rush'])
SELECT profile, label, position, IF(profile = 'rush', coalesce(value, 0), value) AS value
FROM (SELECT profile, unnest(labels) AS label, generate_subscripts(labels, 1)::INT AS position
      FROM domains)
LEFT JOIN figures USING (profile, label)
"""

_DAY_COUNTS = ", ".join(
    f"nullif(count(*) FILTER (strftime(date, '%a') = '{day}'), 0) AS {day}"
    for day in SHORT_WEEKDAYS
)

DEMAND_HOUR_BY_DAY = f"""
SELECT hour, {_DAY_COUNTS}, nullif(count(*) FILTER (dow < 5), 0) AS Weekday,
       nullif(count(*) FILTER (dow >= 5), 0) AS Weekend
FROM ({VALID_TRIPS}) GROUP BY hour
"""

_HEXBIN_CTES = """
ranges AS (
    SELECT *, min(x) OVER () AS x0, max(x) OVER () - min(x) OVER () AS width,
           min(y) OVER () AS y0, max(y) OVER () - min(y) OVER () AS height
    FROM points WHERE x IS NOT NULL),
candidates AS (
    SELECT *, IF(width = 0, 0, round((x - x0) / width * 40, 9)) AS u,
           IF(height = 0, 0, round((y - y0) / height * 23, 9)) AS v,
           round_even(u, 0) AS u1, round_even(v, 0) AS v1,
           least(floor(u), 39) + 0.5 AS u2, floor(v) + 0.5 AS v2
    FROM ranges),
placed AS (
    SELECT *, (u - u2) ** 2 + 3 * (v - v2) ** 2 - (u - u1) ** 2 - 3 * (v - v1) ** 2 > 1e-6 AS near,
           IF(near, u1, u2) AS cu, IF(near, v1, v2) AS cv
    FROM candidates)
SELECT (2 * cu)::INT AS cell_x, (2 * cv)::INT AS cell_y, min(x0 + cu / 40 * width) AS center_x,
       min(y0 + cv / 23 * height) AS center_y, count(*) AS hours
FROM placed GROUP BY ALL
"""

PRECIPITATION_DENSITY = f"""
WITH points AS (SELECT precipitation AS x, hourly_count AS y FROM ({DEMAND_WITH_WEATHER})),
{_HEXBIN_CTES}
"""

TEMPERATURE_DENSITY = f"""
WITH points AS (SELECT temperature_2m AS x, hourly_count AS y FROM ({DEMAND_WITH_WEATHER})),
{_HEXBIN_CTES}
"""

WEATHER_CORRELATIONS = f"""
WITH pairs AS (
    UNPIVOT ({DEMAND_WITH_WEATHER}) ON temperature_2m, precipitation
    INTO NAME measure VALUE reading),
scopes AS (
    SELECT unnest(['temperature_2m', 'precipitation']) AS measure, hour::INT AS hour
    FROM range(-1, 24) AS t(hour))
SELECT s.measure, s.hour, count(reading) AS hours,
       IF(min(reading) < max(reading) AND min(hourly_count) < max(hourly_count),
          corr(reading, hourly_count), NULL) AS correlation
FROM scopes s LEFT JOIN pairs p ON s.measure = p.measure AND s.hour IN (-1, hour(datetime))
GROUP BY ALL
"""

HOLIDAY_EFFECTS = f"""
WITH days AS (
    SELECT date, holiday, count(*) AS rides
    FROM ({VALID_TRIPS}) LEFT JOIN ({HOLIDAY_CALENDAR}) USING (date) GROUP BY ALL),
occurrences AS (
    SELECT a.holiday, a.date, a.rides, avg(b.rides) AS usual
    FROM days a JOIN days b ON abs(a.date - b.date) = 7
    WHERE a.holiday IS NOT NULL AND b.holiday IS NULL GROUP BY ALL)
SELECT holiday, count(*) AS occurrences, avg(rides) AS mean_rides, avg(usual) AS mean_usual,
       mean_rides / mean_usual AS ratio
FROM occurrences GROUP BY holiday
"""

STATION_WEATHER_SENSITIVITY = f"""
WITH stations AS (
    SELECT start_station_id, count(*) AS rides, count(precipitation) AS known_rides,
           count(*) FILTER (precipitation > 0) AS wet_rides, avg(temperature_2m) AS mean_temperature
    FROM ({VALID_TRIPS}) LEFT JOIN ({NORMALIZED_WEATHER}) USING (datetime) GROUP BY ALL)
SELECT start_station_id, rides, known_rides, wet_rides,
       wet_rides / nullif(known_rides, 0)
           / (nullif(sum(wet_rides) OVER (), 0) / sum(known_rides) OVER ()) AS wet_index,
       mean_temperature
FROM stations
"""
