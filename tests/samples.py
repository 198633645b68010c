"""Test data. All of it is synthetic, including the corrupted files and API responses."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokecast.operators.allocation import compute_slot_shares
from spokecast.sources.tables import (
    HOURLY_FORECASTS,
    TRIP_CSV_LINES,
    TRIPS,
    WEATHER_READINGS,
    WEATHER_RESPONSES,
    SourceTable,
    create_dataframe,
)

FEEDS = (TRIPS, TRIP_CSV_LINES, HOURLY_FORECASTS, WEATHER_RESPONSES, WEATHER_READINGS)
HOUR = dt.timedelta(hours=1)
HEADER = "started_at,start_station_id,start_station_name,start_lat,start_lng"
SERIES_SCHEMA = "datetime TIMESTAMP_NTZ, hourly_count BIGINT"
WEATHER_SCHEMA = "datetime TIMESTAMP_NTZ, temperature_2m DOUBLE, precipitation DOUBLE"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

at = dt.datetime.fromisoformat
parse_date = dt.date.fromisoformat

# Three header versions and one file with missing columns: ten records, seven of them valid.
TRIP_FILES = {
    "new/202501.csv": [
        "ride_id,started_at,start_station_name,start_station_id,start_lat,start_lng",
        "r1,2025-01-06 08:05:00.123,Alpha,1,40.70,-74.00",
        "r2,2025-01-06 08:40:00.000,Alpha,1,40.70,-74.00",
        "r3,2025-01-06 08:59:59.999,Beta,2.10,40.80,-73.90",
        "r4,2025-01-06 09:00:00.000,Beta,2.10,40.80,-73.90",
        "r5,2025-01-06 09:10:00.000,Gamma,3,\\N,",
        "r6,not a time,Delta,4,40.60,-73.80",
    ],
    "old/201409.csv": [
        "starttime,start station id,start station name,start station latitude,"
        "start station longitude",
        "9/1/2014 08:15:00,1,Alpha Old,40.7,-74.0",
        "9/1/2014 08:20:00,9,Retired,40.5,-74.1",
    ],
    "old/deep [a+b] 5%/201610.csv": [
        "Start Station ID,Start Time,Start Station Name,Start Station Latitude,"
        "Start Station Longitude",
        "2.10,2016-10-01 00:00:07,Beta,40.80,-73.90",
        "NULL,2016-10-01 00:30:00,NULL,40.1,-73.1",
    ],
    "broken.csv": ["started_at,start_station_id", "2025-01-06 08:00:00,1"],
}
TRIP_FILE_TOTALS = [
    (parse_date("2014-09-01"), 8, 2),
    (parse_date("2016-10-01"), 0, 1),
    (parse_date("2025-01-06"), 8, 3),
    (parse_date("2025-01-06"), 9, 1),
]

_RECORD = "2025-03-09 02:30:00,7,Seven,40.7,-74.0"
INVALID_FILES = {
    "a/notes.txt": [HEADER, _RECORD],
    "a/UPPER.CSV": [HEADER, _RECORD],
    "a/.hidden.csv": [HEADER, _RECORD],
    "a/blank.csv": ["", ""],
    "a/cut.csv": [HEADER, _RECORD, '2025-03-09 02:30:00,7,"Sev'],
    "a/wide.csv": [HEADER, _RECORD, f"{_RECORD},"],
    "a/wide and short.csv": ["just a note", "with, a comma"],
    "a/headerless.csv": [_RECORD, HEADER],
    "a/no_lng.csv": [HEADER.replace("start_lng", "START_LNG"), _RECORD],
    "a/header_only.csv": [HEADER],
    "a/2025-untimed.csv": [HEADER, "soon,9,Retired,40.5,-74.1"],
}
EDGE_CASE_FILES = {
    "b/202503 quoted.csv": [
        "",
        '\ufeff"note, first","starttime",started_at,start_station_id,start_station_name,'
        "start_lat,start_lng,start_lat",
        'x,1/1/2020 0:00,2025-03-09 02:30:00,"7","Seven, ""Old"" Gate",40.7,-74.0,1',
        '"",,2024-11-03 01:30:00.5,7," padded ","40,7",-74.0,2',
        'started_at,,3/9/2025 2:05,7,"NULL",40.7,""',
        "",
        ",,2025-02-30 10:00:00,7,Seven,40.7,-74.0",
        ",,2025-03-09 24:00:00,7,Seven,40.7,-74.0",
        ",,12/31/2024 23:59:59,7",
        " ",
        f',,2025-03-09 02:31:00,8,"{'long ""name"", ' * 3000}",40.7,-74.0',
    ],
    "copy/202501.csv": TRIP_FILES["new/202501.csv"],
    "b/repeats.csv": [HEADER, _RECORD, HEADER, _RECORD],
}
# Paths that Spark's built-in readers skip or fail on.
EDGE_CASE_PATHS = (
    "x.csv",
    "_x.csv",
    "_dir/x.csv",
    "a/b/.c/_d/x.csv",
    "2025-01-06T08:00.csv",
)
EXPECTED_SKIPPED_FILES = [
    ("bad end.csv", "unreadable"),
    ("bad start.csv", "unreadable"),
    ("broken link.csv", "unreadable"),
    ("not text.zip", "ignored"),
    ("zero.csv", "empty"),
]


def trip(
    started: str | dt.datetime | None,
    station: str | None = "1",
    name: str | None = "Alpha",
    lat: str | None = "40.70",
    lng: str | None = "-74.00",
    file: str = "202501-feed.csv",
    ride: int = 0,
    delay_hours: float = 0,
) -> tuple:
    """Build a row for the trip feed."""
    started_at = at(started) if isinstance(started, str) else started
    received_at = (started_at or at("2025-01-01")) + delay_hours * HOUR
    return ride, started_at, station, name, lat, lng, file, received_at


def trips_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, TRIPS.schema)


def file_lines(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Convert files to ``TRIP_CSV_LINES`` rows, with file arrival times one day apart."""
    return [
        (path, line_number, text, at("2025-06-01") + 24 * file_index * HOUR)
        for file_index, (path, lines) in enumerate(files.items())
        for line_number, text in enumerate(lines, start=1)
    ]


def lines_table(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    return create_dataframe(spark, file_lines(files), TRIP_CSV_LINES.schema)


def write_files(
    directory: Path, files: Mapping[str, Sequence[str]], newline: str = "\n"
) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            "".join(line + newline for line in lines).encode()
        )
    return str(directory)


def write_file_discovery_cases(directory: Path) -> str:
    """Write a one-trip CSV at each of ``EDGE_CASE_PATHS``, plus ``EXPECTED_SKIPPED_FILES``."""
    write_files(
        directory, {**dict.fromkeys(EDGE_CASE_PATHS, (HEADER, _RECORD)), "zero.csv": []}
    )
    valid_csv = "\n".join([HEADER, *[_RECORD] * 300]).encode()
    (directory / "bad end.csv").write_bytes(valid_csv + b"\n\xff")
    (directory / "bad start.csv").write_bytes(b"\xff" + valid_csv)
    (directory / "broken link.csv").symlink_to("nowhere")
    (directory / "not text.zip").write_bytes(b"\xff")
    return str(directory)


def write_rows(path: Path, feed: SourceTable, rows: Iterable[tuple]) -> None:
    """Write a feed's rows to a single Parquet file."""
    columns = [column.split() for column in feed.schema.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_feeds(data_dir: Path, rows: Mapping[SourceTable, Iterable[tuple]]) -> str:
    """Write every feed to ``data_dir``, using an empty table for any missing from ``rows``."""
    for feed in FEEDS:
        write_rows(Path(feed.path(str(data_dir))), feed, rows.get(feed, ()))
    return str(data_dir)


def make_weather_response(
    response_id: int,
    body: object,
    status: int | None = 200,
    fetched: str = "2025-06-01",
):
    """Build a January 2025 archive response row, nesting a mapping ``body`` under ``hourly``."""
    payload = json.dumps({"hourly": body}) if isinstance(body, Mapping) else body
    return (
        response_id,
        parse_date("2025-01-01"),
        parse_date("2025-01-31"),
        at(fetched),
        status,
        payload,
    )


def generate_synthetic_demand(
    days: int = 200, start: str = "2024-09-01"
) -> tuple[list[tuple], list[tuple]]:
    """Return noise-free demand driven by rush hours, weekends and temperature, plus weather rows."""
    series, weather = [], []
    for step in range(days * 24):
        time = at(start) + step * HOUR
        temperature = 12 + 8 * math.sin(step / 37) - abs(time.hour - 14) / 2
        is_rush_hour = time.weekday() < 5 and time.hour in (7, 8, 9, 16, 17)
        series.append(
            (
                time,
                round(
                    50 + 80 * is_rush_hour - 20 * (time.weekday() > 4) + 2 * temperature
                ),
            )
        )
        if step % 97:
            weather.append(
                (time, temperature, None if step % 89 == 0 else float(step % 11 == 0))
            )
    return series, weather


def make_two_station_shares(spark: SparkSession) -> DataFrame:
    """Build shares that allocate 75% of each hour's demand to ``big`` and 25% to ``small``."""
    weekly_profiles = [("big", [3] * 168), ("small", [1] * 168)]
    return compute_slot_shares(
        create_dataframe(
            spark, weekly_profiles, "start_station_id STRING, week ARRAY<BIGINT>"
        )
    )


def generate_edge_case_feeds() -> dict[SourceTable, list[tuple]]:
    """Generate feeds with nulls, duplicates, ties, station skew, a missing year and both DST changes."""
    rng = random.Random(7)
    return {
        TRIPS: _generate_edge_case_trips(rng),
        TRIP_CSV_LINES: file_lines({**TRIP_FILES, **INVALID_FILES, **EDGE_CASE_FILES}),
        HOURLY_FORECASTS: _generate_edge_case_forecasts(rng),
        WEATHER_RESPONSES: _generate_edge_case_responses(),
        WEATHER_READINGS: _generate_edge_case_readings(rng),
    }


def _generate_edge_case_trips(rng: random.Random) -> list[tuple]:
    station_ids = ["61.10"] * 9 + [
        "61.1",
        "007",
        "7",
        "a",
        "A",
        " ",
        "",
        None,
        "\uff5e",
        "\U0001f6b2",
    ]
    station_ids += [f"s{i}" for i in range(6)]
    name_variants = ["Café", "Cafe\u0301", "café ", "x" * 4000, " ", "", None]
    latitudes = [
        "40.70",
        "40.7",
        "40.6999999999999999999",
        "-0.001",
        "0.0",
        "90",
        "90.0001",
    ]
    latitudes += ["40,7", "4e1", " 40.7", "40.", "0040.715", "9" * 50, "", None]
    rows = []
    for ride_id in range(-100, 12_000):
        start = at("2024-10-20") + dt.timedelta(seconds=rng.randrange(190 * 86_400))
        station = rng.choice(station_ids)
        is_edge_case = rng.random() < 0.1
        is_closed = station == "61.10" and start.month == 2 and start.day < 15
        if (
            is_closed
            or start.date() == parse_date("2024-12-18")
            or (start.weekday(), start.hour) == (1, 3)
        ):
            continue
        rows += rng.choice([1] * 20 + [2]) * [
            trip(
                None if rng.random() < 0.01 else start,
                station,
                (
                    rng.choice(name_variants)
                    if is_edge_case and station in ("a", "7")
                    else f"At {station}"
                ),
                rng.choice(latitudes) if is_edge_case else "40.70",
                (
                    rng.choice(["-73.981", "-74", "0", "-180.00", None])
                    if is_edge_case
                    else "-74.00"
                ),
                f"{'annex-' if station == 's5' else ''}{start:%Y%m}-feed.csv",
                ride_id if rng.random() < 0.98 else 2**62,
                rng.choice([0, 0, 0, 24, 24.001, 900]),
            )
        ]
    for link in range(12):
        rows.append(
            trip(
                "2021-01-19 23:10", f"chain{link:02d}", f"Link {link}", file="2021.csv"
            )
        )
        rows.append(
            trip(
                "2022-12-31 05:00", f"chain{link:02d}", f"Link {link + 1}", file="2022"
            )
        )
    rows += [
        trip(None, "chain07", None),
        trip(None, "never counted"),
        trip("2021-01-20 04:00"),
    ]
    rows += [trip("2025-03-09 02:30", "s0", "At s0", ride=n) for n in range(9)]
    rows += [
        trip("2024-11-03 01:30", "twin", "At s1"),
        trip("2025-04-30 23:59:59.999999", "new"),
    ]
    rng.shuffle(rows)
    return rows


def _generate_edge_case_forecasts(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id in range(40):
        first_hour = at("2025-02-25") + rng.randrange(70 * 24) * HOUR
        issued_at = (
            first_hour.replace(hour=0) + rng.choice([0, 0.5, 30, -40_000]) * HOUR
        )
        model = rng.choice(["big", "big", "Big", "big "])
        for step in range(rng.choice([24, 168])):
            edge_case_value = rng.choice(
                [None, math.nan, math.inf, -math.inf, 0.0, -2.5]
            )
            value = edge_case_value if rng.random() < 0.15 else rng.uniform(0, 6)
            rows.append(
                (len(rows), run_id, model, issued_at, first_hour + step * HOUR, value)
            )
    issued_at = at("2025-03-09 02:00")
    rows.append((len(rows), 50, "once", issued_at, at("2025-03-09 02:00"), 4.0))
    rows.append((len(rows), 51, "off the hour", issued_at, at("2025-03-09 02:30"), 4.0))
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _generate_edge_case_responses() -> list[tuple]:
    times = [
        "2025-01-06T07:00",
        "2025-01-06T08:00",
        "2025-01-06T08:00",
        "2025-03-09T02:00",
    ]
    times += ["2025-02-30T00:00", "2025-01-06 09:00", None, "2025-06-01T00:00"]
    hourly = {
        "time": times,
        "temperature_2m": [*range(8)],
        "precipitation": [0.5, None] * 4,
    }
    return [
        make_weather_response(1, {**hourly, "weathercode": [3] * 8}),
        make_weather_response(2, {"time": times[:1], "temperature_2m": [None]}),
        make_weather_response(
            0, {"time": times[3:4], "precipitation": [9.5]}, fetched="2025-06-02"
        ),
        make_weather_response(3, {**hourly, "weathercode": [3]}, fetched="2025-07-01"),
        make_weather_response(4, hourly, status=500, fetched="2025-07-01"),
        make_weather_response(
            5, json.dumps({"hourly": hourly})[:-1], fetched="2025-07-01"
        ),
        make_weather_response(
            6, json.dumps({"hourly": hourly}) + " trailing", fetched="2025-07-01"
        ),
        make_weather_response(
            7, json.dumps([{"hourly": hourly}]), fetched="2025-07-01"
        ),
        make_weather_response(8, {"time": []}),
        make_weather_response(9, "{}"),
        make_weather_response(10, "<html>busy</html>"),
        make_weather_response(11, ""),
        make_weather_response(12, None),
        make_weather_response(13, hourly, status=None),
    ]


def _generate_edge_case_readings(rng: random.Random) -> list[tuple]:
    hours = [
        at("2024-10-20") + step * HOUR for step in range(200 * 24) if step % 500 > 20
    ]
    times = [f"{hour:%Y-%m-%dT%H:%M}" for hour in hours + rng.sample(hours, 400)]
    times += [
        None,
        "",
        "2025-02-30T01:00",
        "2025-01-06T24:00",
        "2025-01-06T08:30",
        "2025-1-6T8:00",
    ]
    times += ["2025-01-06T08:00\n", "2013-06-01T01:00", "2025-05-31T23:00"]
    rng.shuffle(times)

    def maybe_corrupt(value: float) -> float | None:
        return rng.choice([None, math.nan, math.inf]) if rng.random() < 0.03 else value

    return [
        (
            reading_id,
            time,
            maybe_corrupt(round(rng.uniform(-10, 30), 1)),
            maybe_corrupt(rng.choice([0.0, 0.0, 0.0, 0.1, 2.0, 4.0])),
            rng.choice([None, 0, 61]),
            at("2025-06-01") + rng.randrange(3) * HOUR,
        )
        for reading_id, time in enumerate(times)
    ]
