"""DuckDB SQL reference queries for :mod:`spokecast.plans.allocation`."""

from spokecast.plans.demand_sql import VALID_TRIPS
from spokecast.plans.stations_sql import (
    ACTIVE_STATIONS,
    STATION_IDENTITY_GROUPS,
    STATION_SLOTS,
)

STATION_SHARES = f"""
SELECT start_station_id, station_name, lower(dayname(DATE '2024-01-01' + slot // 24)) AS dow,
       slot % 24 AS hour, rides,
       coalesce(rides / nullif(sum(rides) OVER (PARTITION BY slot), 0), 0) AS share
FROM ({STATION_SLOTS})
"""

INHERITED_STATION_SHARES = f"""
WITH owners AS (
    SELECT start_station_id, IF(recent_rows > 0, start_station_id, first(start_station_id) OVER (
               PARTITION BY group_id ORDER BY recent_rows DESC NULLS LAST, start_station_id)) AS id
    FROM ({STATION_IDENTITY_GROUPS}) LEFT JOIN ({ACTIVE_STATIONS}) USING (start_station_id)
    WHERE group_active),
credited AS (
    SELECT id AS start_station_id, lower(dayname(date)) AS dow, hour, count(*) AS n
    FROM ({VALID_TRIPS}) JOIN owners USING (start_station_id) GROUP BY 1, 2, 3)
SELECT start_station_id, dow, hour, coalesce(n, 0) AS rides,
       coalesce(n / sum(n) OVER (PARTITION BY dow, hour), 0) AS share
FROM ({STATION_SHARES}) LEFT JOIN credited USING (start_station_id, dow, hour)
"""

STATION_FORECASTS = f"""
SELECT start_station_id, station_name, forecast_hour AS datetime, predicted * share AS station_pred
FROM (FROM hourly_forecasts WHERE isfinite(predicted) QUALIFY row_number() OVER (
          PARTITION BY forecast_hour ORDER BY issued_at DESC, forecast_id DESC) = 1)
JOIN ({STATION_SHARES}) ON dow = lower(dayname(forecast_hour)) AND hour = hour(forecast_hour)
"""

_FORECASTS_WITH_SHARE = f"""
SELECT *, station_pred / nullif(total_pred, 0) AS pred_share
FROM (SELECT *, sum(station_pred) OVER (PARTITION BY datetime) AS total_pred
      FROM ({STATION_FORECASTS}))
"""

PREDICTED_SHARE = f"SELECT start_station_id, datetime, total_pred, pred_share FROM ({_FORECASTS_WITH_SHARE})"

STATION_WEEKDAY_SHARE = f"""
SELECT station_name, (isodow(datetime) - 1)::INT AS dow, dayname(datetime) AS weekday,
       count(pred_share) AS forecasts, avg(pred_share) AS mean_share
FROM ({_FORECASTS_WITH_SHARE}) GROUP BY ALL
"""

SAMPLE_STATION_FORECASTS = f"""
WITH forecasts AS ({STATION_FORECASTS})
SELECT * FROM forecasts WHERE station_name IN (
    SELECT station_name FROM forecasts GROUP BY station_name
    ORDER BY md5('42' || station_name), station_name LIMIT 2)
"""

REBALANCING_PRIORITIES = f"""
WITH forecasts AS ({STATION_FORECASTS}),
rises AS (
    SELECT a.*, a.station_pred - b.station_pred AS rise
    FROM forecasts a JOIN forecasts b
      ON a.start_station_id = b.start_station_id AND a.datetime = b.datetime + INTERVAL 1 HOUR)
SELECT datetime, row_number() OVER (
           PARTITION BY datetime ORDER BY round(rise, 6) DESC, start_station_id)::INT AS rank,
       start_station_id, station_pred, rise
FROM rises WHERE round(rise, 6) > 0 QUALIFY rank <= 10
"""

SHARE_DRIFT = f"""
WITH counts AS (
    SELECT year, dow, hour, start_station_id, count(*) AS n FROM ({VALID_TRIPS}) GROUP BY ALL),
pairs AS (
    SELECT year, dow, hour, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS prior_n,
           sum(a.n) OVER slot::BIGINT AS rides, sum(b.n) OVER slot::BIGINT AS prior_rides
    FROM counts a FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM counts) b
        USING (year, dow, hour, start_station_id)
    WINDOW slot AS (PARTITION BY year, dow, hour))
SELECT year, dow, hour, rides, prior_rides, sum(abs(n / rides - prior_n / prior_rides)) / 2 AS drift
FROM pairs WHERE rides > 0 AND prior_rides > 0 GROUP BY ALL
"""
