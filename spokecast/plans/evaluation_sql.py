"""DuckDB SQL reference queries for :mod:`spokecast.plans.evaluation`."""

from spokecast.plans.demand_sql import VALID_TRIPS, STATION_HOURS, SYSTEM_HOURLY_TOTALS
from spokecast.plans.features_sql import EXPANDING_FOLDS, HOLDOUT_SPLIT
from spokecast.plans.stations_sql import STATION_SLOTS

SCORED_FORECASTS = f"""
SELECT *, total AS actual, total - predicted AS residual
FROM (SELECT DISTINCT * FROM hourly_forecasts WHERE isfinite(predicted))
JOIN ({SYSTEM_HOURLY_TOTALS}) ON datetime = forecast_hour
"""

ACTUAL_VS_PREDICTED = f"""
SELECT forecast_id, model_name, datetime, actual, predicted, residual FROM ({SCORED_FORECASTS})
"""

_METRICS = """
count(*) AS forecasts, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
avg(residual) AS bias, 1 - avg(residual ** 2) / nullif(var_pop(actual), 0) AS r2,
IF(min(actual) < max(actual) AND min(predicted) < max(predicted), corr(actual, predicted), NULL)
    AS correlation
"""

FORECAST_METRICS = (
    f"SELECT model_name, {_METRICS} FROM ({SCORED_FORECASTS}) GROUP BY ALL"
)

FORECAST_ERROR_BY_LEAD_TIME = f"""
SELECT model_name, floor(date_diff('hour', issued_at, datetime) / 24)::INT AS lead_days, {_METRICS}
FROM ({SCORED_FORECASTS}) GROUP BY ALL
"""

MODEL_VS_BASELINE = f"""
WITH means AS (
    SELECT datetime + INTERVAL 1 HOUR AS ended, avg(total) OVER (ORDER BY datetime) AS baseline
    FROM ({SYSTEM_HOURLY_TOTALS})),
paired AS (SELECT * FROM ({SCORED_FORECASTS}) ASOF JOIN means ON issued_at >= ended),
errors(model_name, metric, model_error, baseline_error) AS (
    SELECT model_name, 'MAE', avg(abs(residual)), avg(abs(actual - baseline))
    FROM paired GROUP BY 1
    UNION ALL
    SELECT model_name, 'RMSE', sqrt(avg(residual ** 2)), sqrt(avg((actual - baseline) ** 2))
    FROM paired GROUP BY 1)
SELECT *, 100 * (1 - model_error / nullif(baseline_error, 0)) AS improvement_pct FROM errors
"""

RESIDUAL_HISTOGRAM = f"""
WITH scored AS ({SCORED_FORECASTS}),
ranges AS (
    SELECT model_name, IF(min(residual) = max(residual), 0.5, 0) AS margin,
           min(residual) - margin AS lo, max(residual) + margin AS hi
    FROM scored GROUP BY model_name),
bins AS (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
SELECT model_name, bin, lo + bin * (hi - lo) / 50 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
       count(*) FILTER (least(floor((residual - lo) / (hi - lo) * 50), 49) = bin) AS forecasts
FROM bins JOIN scored USING (model_name) GROUP BY ALL
"""

_HOUR_MEANS = ", ".join(
    f"avg(residual) FILTER (hour = {h}) AS h{h:02d}" for h in range(24)
)

RESIDUAL_BY_WEEKDAY_HOUR = f"""
WITH scored AS (SELECT *, isodow(date) - 1 AS dow FROM ({SCORED_FORECASTS})),
days AS (SELECT *, unnest(range(7))::INT AS dow FROM (SELECT DISTINCT model_name FROM scored))
SELECT model_name, dow, dayname(DATE '2024-01-01' + dow) AS weekday, {_HOUR_MEANS}
FROM days LEFT JOIN scored USING (model_name, dow) GROUP BY ALL
"""

FORECAST_ERROR_MONITOR = f"""
WITH scored AS (
    SELECT *, avg(abs(residual)) OVER (PARTITION BY model_name ORDER BY date
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior
    FROM ({SCORED_FORECASTS}))
SELECT model_name, date, count(*) AS forecasts, avg(abs(residual)) AS mae,
       min(prior) AS prior_mae, coalesce(mae > 1.5 * prior_mae, false) AS alert
FROM scored GROUP BY model_name, date
"""

MEAN_BASELINE = f"""
WITH split AS ({HOLDOUT_SPLIT}),
training AS (FROM split WHERE NOT is_test),
tested AS (
    SELECT *, hourly_count - (SELECT avg(hourly_count) FROM training) AS residual
    FROM split WHERE is_test)
SELECT (SELECT count(*) FROM training) AS train_hours, count(*) AS test_hours,
       (SELECT avg(hourly_count) FROM training) AS train_mean, avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse,
       1 - avg(residual ** 2) / nullif(var_pop(hourly_count), 0) AS r2
FROM tested
"""

NAIVE_FORECAST_BACKTEST = f"""
WITH hours AS (
    SELECT fold, datetime, total, strftime(datetime, '%a %H') AS slot,
           datetime >= test_start AS is_test
    FROM ({SYSTEM_HOURLY_TOTALS}) JOIN ({EXPANDING_FOLDS}) ON datetime <= test_end),
overall AS (SELECT fold, avg(total) AS mean FROM hours WHERE NOT is_test GROUP BY ALL),
slots AS (
    SELECT fold, slot, avg(total) AS slot_mean, arg_max(total, datetime) AS last_seen
    FROM hours WHERE NOT is_test GROUP BY ALL),
errors AS (
    SELECT fold, unnest(['mean', 'weekday_hour_mean', 'last_seen']) AS method,
           total - unnest([mean, coalesce(slot_mean, mean), coalesce(last_seen, mean)]) AS residual
    FROM hours JOIN overall USING (fold) LEFT JOIN slots USING (fold, slot) WHERE is_test)
SELECT fold, method, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse
FROM errors GROUP BY ALL
"""

STATION_ALLOCATION_BACKTEST = f"""
WITH earlier AS (
    SELECT start_station_id, dow * 24 + hour AS slot, count(*) AS n
    FROM ({VALID_TRIPS}) WHERE year < 2025 GROUP BY ALL),
shares AS (
    SELECT start_station_id, slot, coalesce(n / sum(n) OVER (PARTITION BY slot), 0) AS share,
           coalesce(sum(n) OVER (PARTITION BY start_station_id) / sum(n) OVER (), 0) AS flat_share
    FROM ({STATION_SLOTS}) LEFT JOIN earlier USING (start_station_id, slot)),
grid AS (
    SELECT start_station_id, datetime, total * share AS allocated, total * flat_share AS flat
    FROM ({SYSTEM_HOURLY_TOTALS}) JOIN shares ON slot = (isodow(date) - 1) * 24 + hour
    WHERE year(date) >= 2025)
SELECT start_station_id, sum(coalesce(rides, 0))::BIGINT AS actual_rides,
       sum(allocated) AS allocated_rides, avg(abs(coalesce(rides, 0) - allocated)) AS mae,
       avg(abs(coalesce(rides, 0) - flat)) AS flat_mae
FROM grid LEFT JOIN ({STATION_HOURS}) USING (start_station_id, datetime) GROUP BY ALL
"""
