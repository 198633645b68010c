"""DuckDB SQL reference queries for :mod:`spokecast.plans.demand`."""

VALID_TRIPS = """
SELECT *, date_trunc('hour', started_at) AS datetime, started_at::DATE AS date,
       hour(started_at)::INT AS hour, (isodow(started_at) - 1)::INT AS dow,
       year(started_at)::INT AS year
FROM trips
WHERE started_at IS NOT NULL AND start_station_id <> '' AND start_station_name <> ''
  AND start_lat <> '' AND start_lng <> ''
"""

STATION_HOURS = f"""
SELECT start_station_id, datetime, date, count(*) AS rides FROM ({VALID_TRIPS}) GROUP BY ALL
"""

TRIP_QUALITY_REPORT = """
WITH classed AS (
    SELECT *, CASE
        WHEN started_at IS NULL THEN 'no_time'
        WHEN coalesce(start_station_id, '') = '' OR coalesce(start_station_name, '') = ''
            THEN 'no_station'
        WHEN coalesce(start_lat, '') = '' OR coalesce(start_lng, '') = '' THEN 'no_coordinates'
        ELSE 'counted' END AS class
    FROM trips)
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (class = 'no_time') AS no_time,
       count(*) FILTER (class = 'no_station') AS no_station,
       count(*) FILTER (class = 'no_coordinates') AS no_coordinates,
       count(*) FILTER (class = 'counted') AS counted,
       count(*) - count(DISTINCT ride_id) AS repeats,
       count(*) FILTER (received_at > started_at + INTERVAL 24 HOUR) AS late
FROM classed GROUP BY source_file
"""

STATION_HOURLY_COUNTS = f"""
SELECT date, hour, start_station_id, start_station_name, start_lat, start_lng,
       dayname(date) AS weekday, year, count(*) AS hourly_count
FROM ({VALID_TRIPS}) GROUP BY ALL
"""

SYSTEM_HOURLY_TOTALS = f"""
SELECT datetime, date, hour, count(*) AS total FROM ({VALID_TRIPS}) GROUP BY ALL
"""

HOURLY_WITH_DAILY_TOTAL = f"""
SELECT datetime, total AS hourly_count, date, daily_total
FROM ({SYSTEM_HOURLY_TOTALS})
JOIN (SELECT date, count(*) AS daily_total FROM ({VALID_TRIPS}) GROUP BY date) USING (date)
"""

DENSE_HOURLY_TOTALS = f"""
WITH totals AS ({SYSTEM_HOURLY_TOTALS}),
spine AS (
    SELECT unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime
    FROM totals),
dense AS (
    SELECT datetime, coalesce(total, 0) AS total, count(total) OVER (ORDER BY datetime) AS spell
    FROM spine LEFT JOIN totals USING (datetime))
SELECT datetime, total,
       IF(total > 0, 0, count(*) OVER (PARTITION BY spell) - 1)::BIGINT AS idle_hours
FROM dense
"""

EXACT_PERIOD_DISTINCTS = f"""
SELECT period, count(*) AS counted_trips, count(DISTINCT start_station_id) AS stations,
       count(DISTINCT ride_id) AS rides
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
      FROM ({VALID_TRIPS}))
GROUP BY period
"""

STATION_QUANTILES = f"""
SELECT start_station_id, len(sorted) AS hours, sorted[-1] AS peak,
       sorted[(len(sorted) * 50 + 99) // 100] AS p50,
       sorted[(len(sorted) * 90 + 99) // 100] AS p90,
       sorted[(len(sorted) * 99 + 99) // 100] AS p99
FROM (SELECT start_station_id, list(rides ORDER BY rides) AS sorted
      FROM ({STATION_HOURS}) GROUP BY ALL)
"""

BUSIEST_STATIONS = f"""
SELECT year, start_station_id, sum(count(*)) OVER (PARTITION BY year)::BIGINT AS year_rides,
       count(*) AS rides
FROM ({VALID_TRIPS}) GROUP BY year, start_station_id QUALIFY 100 * rides >= year_rides
"""
