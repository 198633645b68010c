"""DuckDB SQL equivalents of the queries in :mod:`spokecast.plans.stations`."""

from spokecast.operators.stations import SLOT_COLUMNS
from spokecast.plans.demand_sql import VALID_TRIPS, STATION_HOURS

ACTIVE_STATIONS = """
SELECT start_station_id, count(*) AS recent_rows FROM trips
WHERE source_file LIKE '2025%' AND start_station_id <> '' AND start_lat <> '' AND start_lng <> ''
GROUP BY ALL
"""

_ACTIVE_STATIONS_JOIN = f"SEMI JOIN ({ACTIVE_STATIONS}) USING (start_station_id)"

ACTIVE_STATION_HISTORY = f"""
SELECT start_station_id, date, hour, count(*) AS hourly_count
FROM ({VALID_TRIPS}) {_ACTIVE_STATIONS_JOIN} GROUP BY ALL
"""

STATION_VARIANT_TOTALS = f"""
SELECT start_station_id, start_station_name, start_lat, start_lng, count(*) AS total
FROM ({VALID_TRIPS}) GROUP BY ALL
"""

STATION_DIMENSION = f"""
SELECT *, sum(total) OVER (PARTITION BY start_station_id)::BIGINT AS total_all_variants,
       count(*) OVER (PARTITION BY start_station_id) AS variants
FROM ({STATION_VARIANT_TOTALS})
QUALIFY row_number() OVER (
    PARTITION BY start_station_id ORDER BY total DESC, start_station_name, start_lat, start_lng) = 1
"""

DISTINCT_STATION_NAMES = f"""
SELECT start_station_name AS station_name, count(*) AS ids, min(start_station_id) AS first_id,
       max(start_station_id) AS last_id, sum(total_all_variants)::BIGINT AS rides
FROM ({STATION_DIMENSION}) {_ACTIVE_STATIONS_JOIN} GROUP BY ALL
"""

STATION_NAME_HISTORY = f"""
WITH days AS (
    SELECT start_station_id, date, start_station_name,
           sum(count(*)) OVER (PARTITION BY start_station_id, date) AS rides
    FROM ({VALID_TRIPS}) GROUP BY start_station_id, date, start_station_name
    QUALIFY row_number() OVER (
        PARTITION BY start_station_id, date ORDER BY count(*) DESC, start_station_name) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY date)
        - row_number() OVER (PARTITION BY start_station_id, start_station_name ORDER BY date) AS run
    FROM days)
SELECT start_station_id, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY start_station_id ORDER BY min(date)) AS valid_to,
       start_station_name, sum(rides)::BIGINT AS rides
FROM runs GROUP BY start_station_id, start_station_name, run
"""

STATION_IDENTITY_GROUPS = f"""
WITH RECURSIVE names AS (
    SELECT start_station_id AS id, start_station_name AS name, count(*) AS rides
    FROM ({VALID_TRIPS}) GROUP BY ALL),
links AS (SELECT DISTINCT a.id, b.id AS other FROM names a JOIN names b USING (name)),
reach AS (
    SELECT id, other FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id),
ids AS (
    SELECT id AS other, sum(rides) AS rides,
           id IN (SELECT start_station_id FROM ({ACTIVE_STATIONS})) AS active
    FROM names GROUP BY id)
SELECT id AS start_station_id, min(other) AS group_id, count(*) AS group_size,
       sum(rides)::BIGINT AS group_rides, bool_or(active) AS group_active
FROM reach JOIN ids USING (other) GROUP BY id
"""

STATION_SLOTS = f"""
SELECT start_station_id, station_name, slot, coalesce(rides, 0) AS rides
FROM (SELECT start_station_id, start_station_name AS station_name, unnest(range(168))::INT AS slot
      FROM ({STATION_DIMENSION}) {_ACTIVE_STATIONS_JOIN})
LEFT JOIN (SELECT start_station_id, dow * 24 + hour AS slot, count(*) AS rides
           FROM ({VALID_TRIPS}) GROUP BY ALL) USING (start_station_id, slot)
"""

_SLOT_COUNTS = ", ".join(
    f"count(CASE WHEN slot_name = '{name}' THEN 1 END) AS {name}"
    for name in SLOT_COLUMNS
)

STATION_PROFILE = f"""
SELECT * EXCLUDE (total_all_variants, variants)
FROM ({STATION_DIMENSION}) {_ACTIVE_STATIONS_JOIN}
JOIN (SELECT start_station_id, {_SLOT_COUNTS}
      FROM (SELECT *, strftime(datetime, '%A_%H') AS slot_name FROM ({VALID_TRIPS}))
      GROUP BY ALL) USING (start_station_id)
"""

STATION_PEAK_SLOTS = f"""
SELECT start_station_id,
       row_number() OVER (PARTITION BY start_station_id ORDER BY rides DESC, slot)::INT AS rank,
       slot // 24 AS dow, slot % 24 AS hour, rides,
       rides / sum(rides) OVER (PARTITION BY start_station_id) AS week_fraction
FROM ({STATION_SLOTS}) WHERE rides > 0 QUALIFY rank <= 3
"""

STATION_QUIET_WINDOWS = f"""
WITH slots AS ({STATION_SLOTS})
SELECT start_station_id, a.slot // 24 AS start_dow, a.slot % 24 AS start_hour,
       (sum(b.rides) FILTER ((b.slot - a.slot + 168) % 168 < 4))::BIGINT AS window_rides,
       sum(b.rides)::BIGINT AS total_rides
FROM slots a JOIN slots b USING (start_station_id) GROUP BY start_station_id, a.slot
QUALIFY row_number() OVER (PARTITION BY start_station_id ORDER BY window_rides, a.slot) = 1
"""

STATION_DEMAND_SPIKES = f"""
WITH hours AS ({STATION_HOURS}),
lookback AS (
    SELECT *, datetime - unnest([7, 14, 21, 28]) * INTERVAL 1 DAY AS earlier
    FROM (FROM hours QUALIFY
          datetime >= min(datetime) OVER (PARTITION BY start_station_id) + INTERVAL 28 DAY))
SELECT a.start_station_id, a.datetime, a.rides, avg(coalesce(b.rides, 0)) AS usual
FROM lookback a
LEFT JOIN hours b ON a.start_station_id = b.start_station_id AND a.earlier = b.datetime
GROUP BY ALL HAVING a.rides >= 5 AND a.rides >= 3 * usual
"""

STATION_TRENDS = f"""
WITH days AS (
    SELECT start_station_id, date, ln(count(*)) AS y,
           date - min(date) OVER (PARTITION BY start_station_id) AS x
    FROM ({VALID_TRIPS}) GROUP BY start_station_id, date)
SELECT start_station_id, min(date) AS first_date, count(*) AS days,
       IF(count(*) > 1, regr_intercept(y, x), avg(y)) AS intercept,
       IF(count(*) > 1, regr_slope(y, x), 0) AS slope, exp(intercept + slope * max(x)) AS last_trend
FROM days GROUP BY start_station_id
"""

AREA_DEMAND_GROWTH = rf"""
WITH placed AS (
    SELECT *, try_cast(start_lat AS DECIMAL(38, 30)) AS lat,
           try_cast(start_lng AS DECIMAL(38, 30)) AS lng
    FROM ({VALID_TRIPS})
    WHERE regexp_full_match(start_lat, '-?\d+(\.\d+)?')
      AND regexp_full_match(start_lng, '-?\d+(\.\d+)?')),
cells AS (
    SELECT floor(lat * 100)::INT AS cell_lat, floor(lng * 100)::INT AS cell_lng, year,
           count(*) AS rides, count(DISTINCT start_station_id) AS stations
    FROM placed
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0) AND year <> 2025
    GROUP BY ALL)
SELECT a.*, a.rides / b.rides AS growth
FROM cells a
LEFT JOIN cells b ON a.cell_lat = b.cell_lat AND a.cell_lng = b.cell_lng AND a.year = b.year + 1
"""

_STATION_DAYS = f"""
SELECT start_station_id, date, count(*) AS rides FROM ({VALID_TRIPS}) GROUP BY ALL
"""

STATION_OUTAGES = f"""
WITH days AS ({_STATION_DAYS}),
everyone AS (SELECT date, sum(rides) AS total FROM days GROUP BY ALL),
lives AS (
    SELECT *, (SELECT sum(total) FROM everyone WHERE date >= opened) AS since_opening
    FROM (SELECT start_station_id, min(date) AS opened, sum(rides) AS own FROM days GROUP BY ALL)),
gaps AS (
    SELECT start_station_id, date + 1 AS silent_from,
           lead(date) OVER (PARTITION BY start_station_id ORDER BY date) AS resumed,
           coalesce(resumed - 1, max(date) OVER ()) AS silent_to
    FROM days),
spells AS (
    SELECT start_station_id, silent_from, silent_to, resumed, own, since_opening,
           sum(total) AS missed
    FROM gaps JOIN lives USING (start_station_id)
    JOIN everyone ON date BETWEEN silent_from AND silent_to
    GROUP BY ALL HAVING pow(1 - missed / since_opening, own) <= exp(-20))
SELECT start_station_id, silent_from, silent_to, resumed IS NULL AS is_ongoing, missed * own
       / nullif(since_opening - own - sum(missed) OVER (PARTITION BY start_station_id), 0)
       AS expected_rides
FROM spells
"""

STATION_OPENING_IMPACT = rf"""
WITH days AS ({_STATION_DAYS}),
placed AS (
    SELECT start_station_id AS id, radians(try_cast(start_lat AS DOUBLE)) AS lat,
           radians(try_cast(start_lng AS DOUBLE)) AS lng
    FROM ({STATION_DIMENSION})
    WHERE regexp_full_match(start_lat, '-?\d+(\.\d+)?')
      AND regexp_full_match(start_lng, '-?\d+(\.\d+)?') AND (lat <> 0 OR lng <> 0)
      AND abs(try_cast(start_lat AS DECIMAL(38, 30))) <= 90
      AND abs(try_cast(start_lng AS DECIMAL(38, 30))) <= 180),
openings AS (
    SELECT id, lat, lng, min(date) AS opened_on FROM placed JOIN days ON id = start_station_id
    GROUP BY ALL
    HAVING opened_on - 91 >= (SELECT min(date) FROM days)
       AND opened_on + 90 <= (SELECT max(date) FROM days)),
periods AS (
    SELECT o.id, opened_on, start_station_id = o.id AS is_own,
           coalesce(sum(rides) FILTER (date < opened_on), 0) AS before,
           coalesce(sum(rides) FILTER (date >= opened_on), 0) AS after,
           before > 0 AND bool_or(2 * 6371000 * asin(least(1, sqrt(pow(sin((o.lat - p.lat) / 2), 2)
               + cos(o.lat) * cos(p.lat) * pow(sin((o.lng - p.lng) / 2), 2)))) <= 500) AS is_near
    FROM openings o JOIN days ON date BETWEEN opened_on - 91 AND opened_on + 90
    LEFT JOIN placed p ON p.id = start_station_id
    GROUP BY o.id, opened_on, start_station_id)
SELECT id AS start_station_id, opened_on, count(*) FILTER (is_near) AS neighbours,
       (sum(after) FILTER (is_own))::BIGINT AS own_rides,
       sum(IF(is_near, before, 0))::BIGINT AS near_before,
       sum(IF(is_near, after, 0))::BIGINT AS near_after,
       sum(after) FILTER (NOT is_near AND NOT is_own)
           / nullif(sum(before) FILTER (NOT is_near), 0) AS growth,
       own_rides + near_after - near_before * growth AS net_rides
FROM periods GROUP BY id, opened_on
"""
