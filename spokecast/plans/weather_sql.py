"""DuckDB SQL equivalents of the queries in :mod:`spokecast.plans.weather`."""

from spokecast.plans.demand_sql import SYSTEM_HOURLY_TOTALS

_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d"

_RESPONSES = """
SELECT *, coalesce(http_status = 200 AND len(times) > 0
                   AND coalesce(len(temperatures), len(times)) = len(times)
                   AND coalesce(len(rain), len(times)) = len(times)
                   AND coalesce(len(codes), len(times)) = len(times), false) AS is_usable
FROM (SELECT response_id, start_date, fetched_at, http_status,
             json_extract(body, '$.hourly.time')::VARCHAR[] AS times,
             json_extract(body, '$.hourly.temperature_2m')::DOUBLE[] AS temperatures,
             json_extract(body, '$.hourly.precipitation')::DOUBLE[] AS rain,
             json_extract(body, '$.hourly.weathercode')::INT[] AS codes
      FROM (SELECT *, IF(json_valid(body_text), body_text, NULL) AS body FROM weather_responses))
"""

ARCHIVE_READINGS = f"""
SELECT response_id, (generate_subscripts(times, 1) - 1)::INT AS pos, fetched_at,
       unnest(times) AS time, unnest(temperatures) AS temperature_2m,
       unnest(rain) AS precipitation, unnest(codes) AS weathercode
FROM ({_RESPONSES}) WHERE is_usable
"""

ARCHIVE_HOURS = f"""
SELECT time, temperature_2m, precipitation, weathercode FROM ({ARCHIVE_READINGS})
WHERE regexp_full_match(time, '{_TIME_PATTERN}')
  AND try_strptime(time, '%Y-%m-%dT%H:%M')::DATE BETWEEN '2013-06-01' AND '2025-05-31'
QUALIFY row_number() OVER (
    PARTITION BY time ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
"""

WEATHER_MONTH_COVERAGE = f"""
WITH hours AS ({ARCHIVE_HOURS}), asked AS (SELECT start_date, is_usable FROM ({_RESPONSES})),
months AS (
    SELECT month::DATE AS month_start, last_day(month) AS month_end
    FROM generate_series(DATE '2013-06-01', DATE '2025-05-31', INTERVAL 1 MONTH) AS t(month)),
tallies AS (
    SELECT *,
        (SELECT count(*) FROM asked WHERE start_date BETWEEN month_start AND month_end)
            AS responses,
        (SELECT count(*) FROM asked WHERE start_date BETWEEN month_start AND month_end
            AND is_usable) AS usable_responses,
        (24 * day(month_end))::INT AS expected_hours,
        (SELECT count(*) FROM hours WHERE time[:7] = strftime(month_start, '%Y-%m'))
            AS covered_hours
    FROM months)
SELECT *, expected_hours - covered_hours > 1 AS refetch FROM tallies
"""

LATEST_READINGS = f"""
SELECT try_strptime(reading_time, '%Y-%m-%dT%H:%M') AS datetime, reading_id,
       IF(isfinite(temperature__), temperature__, NULL) AS temperature_2m,
       IF(isfinite(precipitation), precipitation, NULL) AS precipitation, weathercode,
       count(*) OVER (PARTITION BY reading_time) AS deliveries
FROM weather_readings
WHERE regexp_full_match(reading_time, '{_TIME_PATTERN}') AND datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reading_time ORDER BY received_at DESC, reading_id DESC) = 1
"""

NORMALIZED_WEATHER = (
    f"SELECT datetime, temperature_2m, precipitation FROM ({LATEST_READINGS})"
)

DEMAND_WITH_WEATHER = f"""
SELECT datetime, total AS hourly_count, temperature_2m, precipitation
FROM ({SYSTEM_HOURLY_TOTALS}) LEFT JOIN ({NORMALIZED_WEATHER}) USING (datetime)
"""

WEATHER_GAPS = f"""
WITH lacking AS (
    SELECT datetime, total,
           datetime - row_number() OVER (ORDER BY datetime) * INTERVAL 1 HOUR AS run
    FROM generate_series(TIMESTAMP '2013-06-01', TIMESTAMP '2025-05-31 23:00:00', INTERVAL 1 HOUR)
        AS spine(datetime)
    LEFT JOIN ({NORMALIZED_WEATHER}) USING (datetime)
    LEFT JOIN ({SYSTEM_HOURLY_TOTALS}) USING (datetime)
    WHERE temperature_2m IS NULL OR precipitation IS NULL)
SELECT min(datetime) AS gap_start, max(datetime) AS gap_end, count(*) AS hours,
       coalesce(sum(total), 0)::BIGINT AS rides
FROM lacking GROUP BY run
"""

WEATHER_SOURCE_AGREEMENT = f"""
SELECT date_trunc('month', datetime)::DATE AS month_start, count(*) AS hours,
       avg(g.temperature_2m - a.temperature_2m) AS temperature_bias,
       avg(abs(g.temperature_2m - a.temperature_2m)) AS temperature_mae,
       avg(g.precipitation - a.precipitation) AS precipitation_bias,
       avg(((g.precipitation > 0) = (a.precipitation > 0))::INT) AS wet_agreement
FROM ({NORMALIZED_WEATHER}) g
JOIN ({ARCHIVE_HOURS}) a ON a.time = strftime(g.datetime, '%Y-%m-%dT%H:%M') GROUP BY ALL
"""
