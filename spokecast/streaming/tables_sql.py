"""DuckDB reference queries for the live tables' contents once all input is processed."""

from spokecast.plans.allocation_sql import STATION_FORECASTS, STATION_SHARES
from spokecast.plans.demand_sql import VALID_TRIPS, SYSTEM_HOURLY_TOTALS
from spokecast.plans.evaluation_sql import SCORED_FORECASTS
from spokecast.plans.ingest_sql import PARSED_LINES

TOTAL_BY_HOUR = f"SELECT datetime, total FROM ({SYSTEM_HOURLY_TOTALS})"

DISTINCT_ON_TIME_RIDES = f"""
SELECT start_station_id, datetime, count(DISTINCT (ride_id, started_at)) AS rides
FROM ({VALID_TRIPS}) WHERE received_at <= started_at + INTERVAL 24 HOUR GROUP BY ALL
"""

FILE_DAILY_RIDES = f"""
WITH {PARSED_LINES}
SELECT start_station_id, date, count(*) AS rides FROM timed WHERE is_counted GROUP BY ALL
"""

SHARES_BY_ID = f"SELECT * EXCLUDE station_name FROM ({STATION_SHARES})"

DAILY_STATION_PLAN = f"""
SELECT start_station_id, datetime::DATE AS date, count(*) AS hours,
       sum(station_pred) AS expected_rides
FROM ({STATION_FORECASTS}) GROUP BY ALL
"""

RUN_SCORES = f"""
SELECT run_id, count(*) AS forecasts, avg(abs(residual)) AS mae, avg(residual) AS bias
FROM ({SCORED_FORECASTS}) GROUP BY ALL
"""
