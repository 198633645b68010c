"""DuckDB SQL equivalents of the queries in :mod:`spokecast.plans.ingest`."""

from spokecast.functions.csv_text import NULL_TOKENS
from spokecast.operators.trip_files import COLUMN_ALIASES
from spokecast.plans.stations_sql import STATION_PROFILE

_POSITIONS = ", ".join(
    f"""coalesce({", ".join(f"list_position(fields, '{name}')" for name in names)}) AS {column}"""
    for column, names in COLUMN_ALIASES.items()
)
_FIRST_MISSING = " ".join(
    f"WHEN {column} IS NULL THEN '{column}'" for column in COLUMN_ALIASES
)
_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)
_VALUE_EXPRS = ", ".join(
    f"IF(fields[f.{column}] IN ({_NULL_TOKENS_SQL}), NULL, fields[f.{column}]) AS {column}"
    for column in COLUMN_ALIASES
)
_STATION_COLUMNS_SQL = "start_station_id, start_station_name, start_lat, start_lng"

_SPLIT_LINES = """
SELECT file_path, line_no, is_header, len(regexp_replace(text, '[^"]', '', 'g')) % 2 = 1 AS is_odd,
       list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
             IF(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) AS text
      FROM trip_csv_lines WHERE line_text <> '')
"""

PARSED_LINES = rf"""
split AS ({_SPLIT_LINES}),
headers AS (SELECT file_path, len(fields) AS width, {_POSITIONS} FROM split WHERE is_header),
broken AS (
    SELECT DISTINCT file_path FROM split JOIN headers USING (file_path)
    WHERE is_odd OR len(fields) > width),
files AS (
    SELECT *, CASE {_FIRST_MISSING} END AS missing, CASE
        WHEN name NOT LIKE '%.csv' OR name LIKE '.%' THEN 'ignored'
        WHEN width IS NULL THEN 'empty'
        WHEN file_path IN (FROM broken) THEN 'malformed'
        WHEN missing IS NOT NULL THEN 'missing_column' END AS fault
    FROM (SELECT file_path, split_part(file_path, '/', -1) AS name, count(*) AS line_count
          FROM trip_csv_lines GROUP BY ALL) LEFT JOIN headers USING (file_path)),
records AS (
    SELECT file_path, line_no, {_VALUE_EXPRS}
    FROM split JOIN files f USING (file_path) WHERE fault IS NULL AND NOT is_header),
timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(
                started_at, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
            THEN try_cast(started_at AS TIMESTAMP)
        WHEN regexp_full_match(started_at, '\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3])(:[0-5]\d){{1,2}}')
            THEN try_strptime(started_at, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
        END AS datetime, datetime::DATE AS date, hour(datetime)::INT AS hour,
        datetime IS NOT NULL AND len(start_station_id || start_station_name || start_lat
            || start_lng) IS NOT NULL AS is_counted
    FROM records)
"""

TRIP_CSV_SCAN = f"WITH {PARSED_LINES} SELECT * FROM records"

HEADER_POSITIONS = f"""
WITH {PARSED_LINES}
SELECT file_path, {", ".join(f"({column} - 1)::INT AS {column}" for column in COLUMN_ALIASES)}
FROM files WHERE fault IS NULL
"""

FILE_QUARANTINE = f"""
WITH {PARSED_LINES}
SELECT file_path,
       coalesce(fault, IF(file_path IN (SELECT file_path FROM timed WHERE datetime IS NOT NULL),
                          'ok', 'no_valid_rows')) AS status,
       IF(fault = 'missing_column', missing, NULL) AS missing_column, line_count
FROM files
"""

CLEAN_TRIP_TIMES = f"""
WITH {PARSED_LINES}
SELECT file_path, line_no, datetime, date, hour, dayname(date) AS weekday,
       year(date)::INT AS year, {_STATION_COLUMNS_SQL}
FROM timed WHERE datetime IS NOT NULL
"""

INGEST_AUDIT = f"""
WITH {PARSED_LINES},
active AS (
    SELECT start_station_id FROM records
    WHERE split_part(file_path, '/', -1) LIKE '2025%' AND start_station_id IS NOT NULL
      AND start_lat IS NOT NULL AND start_lng IS NOT NULL),
per_file AS (
    SELECT file_path, 1::BIGINT AS files, count(*) AS records, count(datetime) AS timed_records,
           count(*) FILTER (is_counted) AS counted_records,
           count(DISTINCT (date, hour, {_STATION_COLUMNS_SQL})) FILTER (is_counted) AS hourly_rows,
           count(DISTINCT (date, hour, {_STATION_COLUMNS_SQL}))
               FILTER (is_counted AND start_station_id IN (FROM active)) AS kept_rows
    FROM timed GROUP BY file_path HAVING timed_records > 0)
SELECT * FROM per_file
UNION ALL
SELECT 'ALL', coalesce(sum(COLUMNS(* EXCLUDE file_path)), 0)::BIGINT FROM per_file
"""

MERGED_FILE_COUNTS = f"""
WITH {PARSED_LINES}
SELECT date, hour, {_STATION_COLUMNS_SQL}, count(*) AS hourly_count, count(DISTINCT file_path) AS files
FROM timed WHERE is_counted GROUP BY ALL
"""

FILE_HOURLY_TOTALS = f"""
WITH {PARSED_LINES}
SELECT date, hour, count(*) AS total, count(DISTINCT file_path) AS files
FROM timed WHERE is_counted GROUP BY ALL
"""

INGESTED_HOURLY_TOTALS = f"SELECT date, hour, total FROM ({FILE_HOURLY_TOTALS})"

INGESTED_STATION_PROFILE = f"""
WITH {PARSED_LINES},
trips AS (
    SELECT datetime AS started_at, {_STATION_COLUMNS_SQL}, split_part(file_path, '/', -1) AS source_file
    FROM timed)
SELECT * FROM ({STATION_PROFILE})
"""

DUPLICATE_TRIP_FILES = """
SELECT file_path,
       first(file_path) OVER (PARTITION BY content ORDER BY landed_at, file_path) AS original_path,
       line_count
FROM (SELECT file_path, max(landed_at) AS landed_at, count(*) AS line_count,
             string_agg(line_no || ':' || line_text, chr(10) ORDER BY line_no) AS content
      FROM trip_csv_lines GROUP BY file_path)
QUALIFY file_path <> original_path
"""
