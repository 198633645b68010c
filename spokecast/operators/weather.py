"""Hourly weather from two sources: monthly JSON archive responses and a flat gauge feed."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, expr, from_json, posexplode, struct

from spokecast.functions.clock import parse_weather_time
from spokecast.functions.stats import finite_or_null, mae
from spokecast.operators import timeline
from spokecast.operators.frames import (
    get_latest_by_key,
    summarize,
    with_column_evaluated_once,
)
from spokecast.sources.workspace import materialize

MEASURES = ("temperature_2m", "precipitation")
READING_ORDER = ("received_at", "reading_id")
LEGACY_COLUMN_NAMES = {"temperature__": "temperature_2m"}

_VALUE_ARRAYS = (*MEASURES, "weathercode")
_ARRAY_FIELDS = ("time", *_VALUE_ARRAYS)
# Read elements as strings so a type mismatch nulls one value instead of the whole response.
_ENVELOPE_SCHEMA = (
    f"body STRUCT<hourly STRUCT<{', '.join(f'{name} ARRAY<STRING>' for name in _ARRAY_FIELDS)}>>,"
    " closed BOOLEAN, unreadable STRING"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The range ends on {self.end}, before its start on {self.start}"
            )

    def from_month_start(self) -> DateRange:
        """Return the range with its start truncated to the first of the month."""
        return DateRange(self.start.replace(day=1), self.end)


# Date range covered by the weather archive.
ARCHIVE_RANGE = DateRange(dt.date(2013, 6, 1), dt.date(2025, 5, 31))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body_text`` into ``hourly`` arrays, with a rejection ``reason`` if it is invalid."""
    # from_json ignores text after the first value. To detect it, parse the body both as an object
    # member and as a one-element array; only a single JSON value is valid in both.
    envelope = expr("""concat('{"body":', body_text, ',"closed":true}')""")
    length_mismatch = " OR ".join(
        f"array_size(hourly.{name}) <> array_size(hourly.time)"
        for name in _VALUE_ARRAYS
    )
    reason = f"""CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
        WHEN parsed.unreadable IS NOT NULL OR parsed.closed IS NULL THEN 'unreadable_body'
        WHEN json_array_length('[' || body_text || ']') IS DISTINCT FROM 1 THEN 'unreadable_body'
        WHEN coalesce(array_size(hourly.time), 0) = 0 THEN 'no_hours'
        WHEN {length_mismatch} THEN 'unequal_arrays'
    END"""
    return (
        with_column_evaluated_once(
            responses, "parsed", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON)
        )
        .withColumn("hourly", col("parsed.body.hourly"))
        .withColumn("reason", expr(reason))
        .drop("body_text", "parsed")
    )


def explode_archive_readings(parsed_responses: DataFrame) -> DataFrame:
    """Explode the parallel arrays of each valid response into one row per position ``pos``."""
    array_exprs = (
        f"coalesce(hourly.{name}, array()) AS {name}" for name in _ARRAY_FIELDS
    )
    return (
        parsed_responses.filter("reason IS NULL")
        .selectExpr("fetched_at", "response_id", *array_exprs)
        .select(
            "fetched_at",
            "response_id",
            posexplode(arrays_zip(*_ARRAY_FIELDS)).alias("pos", "r"),
        )
        .selectExpr(
            "response_id",
            "pos",
            "fetched_at",
            "r.time",
            *(f"try_cast(r.{name} AS DOUBLE) AS {name}" for name in MEASURES),
            "try_cast(try_cast(r.weathercode AS DOUBLE) AS INT) AS weathercode",
        )
    )


def get_latest_archive_readings(
    parsed_responses: DataFrame, dates: DateRange = ARCHIVE_RANGE
) -> DataFrame:
    """Return the last reading from the latest fetch for each valid ``time`` in the range."""
    in_range = parse_weather_time("time").cast("date").between(dates.start, dates.end)
    readings = explode_archive_readings(parsed_responses).filter(in_range)
    return get_latest_by_key(
        readings, ["time"], ["fetched_at", "response_id", "pos"]
    ).select(*_ARRAY_FIELDS)


def month_windows(spark: SparkSession, dates: DateRange = ARCHIVE_RANGE) -> DataFrame:
    """Return monthly request windows starting on the 1st, clipping the last to the range end."""
    first = f"DATE '{dates.from_month_start().start}'"
    last = f"DATE '{dates.end}'"
    months = spark.sql(
        f"SELECT explode(sequence({first}, {last}, INTERVAL 1 MONTH)) AS start"
    )
    return months.selectExpr(
        "start AS month_start", f"least(last_day(start), {last}) AS month_end"
    )


def month_coverage(
    parsed_responses: DataFrame, readings: DataFrame, dates: DateRange
) -> DataFrame:
    """Count responses and covered hours per request window, and flag windows to refetch.

    One hour may be missing without a refetch, because daylight saving skips one.
    """
    response_counts = summarize(
        parsed_responses,
        ["trunc(start_date, 'month') AS month_start"],
        responses="count(*)",
        usable_responses="count_if(reason IS NULL)",
    )
    hour_counts = summarize(
        readings,
        ["trunc(CAST(time AS DATE), 'month') AS month_start"],
        covered_hours="count(*)",
    )
    return (
        month_windows(parsed_responses.sparkSession, dates)
        .join(response_counts, "month_start", "left")
        .join(hour_counts, "month_start", "left")
        .fillna(0)
        .withColumn(
            "expected_hours", expr("24 * (datediff(month_end, month_start) + 1)")
        )
        .selectExpr(
            "month_start",
            "month_end",
            "responses",
            "usable_responses",
            "expected_hours",
            "covered_hours",
            "expected_hours - covered_hours > 1 AS refetch",
        )
    )


def parse_readings(readings: DataFrame) -> DataFrame:
    """Parse gauge readings, dropping invalid timestamps and nulling NaN and infinite measures."""
    renamed = readings.withColumnsRenamed(LEGACY_COLUMN_NAMES)
    parsed = with_column_evaluated_once(
        renamed, "datetime", parse_weather_time("reading_time")
    )
    return parsed.filter("datetime IS NOT NULL").select(
        "datetime",
        *READING_ORDER,
        *(finite_or_null(name).alias(name) for name in MEASURES),
        "weathercode",
    )


def get_rejected_readings(readings: DataFrame) -> DataFrame:
    """Return the gauge readings that :func:`parse_readings` drops, with the ``reason``."""
    return readings.filter(parse_weather_time("reading_time").isNull()).withColumn(
        "reason", expr("IF(reading_time <> '', 'invalid_time', 'no_time')")
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the last-received reading per timestamp, nulls included, and count ``deliveries``."""
    latest = get_latest_by_key(
        parse_readings(readings), ["datetime"], READING_ORDER, deliveries="count(*)"
    )
    return latest.select("datetime", "reading_id", *_VALUE_ARRAYS, "deliveries")


def normalize(readings: DataFrame) -> DataFrame:
    """Deduplicate the gauge feed to one row per ``datetime``, ready to join to demand."""
    return get_latest_readings(readings).select("datetime", *MEASURES)


def find_outages(
    weather: DataFrame, series: DataFrame, dates: DateRange = ARCHIVE_RANGE
) -> DataFrame:
    """Find runs of hours in the range with a missing measure, and count the rides in each."""
    lower_bound = f"TIMESTAMP_NTZ '{dates.start}' - INTERVAL 1 HOUR"
    upper_bound = f"TIMESTAMP_NTZ '{dates.end}' + INTERVAL 24 HOURS"
    complete_readings = weather.dropna(subset=MEASURES).filter(
        f"minute(datetime) = 0 AND datetime > {lower_bound} AND datetime < {upper_bound}"
    )
    # Add a sentinel hour on each side of the range so outages at its edges are detected as gaps.
    sentinels = weather.sparkSession.sql(
        f"SELECT explode(array({lower_bound}, {upper_bound})) AS datetime"
    )
    present_hours = materialize(complete_readings.select("datetime").union(sentinels))
    missing_hours = timeline.explode_hour_ranges(timeline.find_gaps(present_hours))
    return summarize(
        missing_hours.join(series, "datetime", "left"),
        ["first_no"],
        gap_start="min(datetime)",
        gap_end="max(datetime)",
        hours="count(*)",
        rides="coalesce(sum(hourly_count), 0)",
    ).drop("first_no")


def compare_sources_by_month(archive: DataFrame, gauge: DataFrame) -> DataFrame:
    """Compare the gauge with :func:`get_latest_archive_readings` by month, on shared timestamps.

    These differences cause training-serving skew if a model is trained on one source and
    served from the other.
    """
    archive_readings = archive.select(
        parse_weather_time("time").alias("datetime"),
        struct(*MEASURES).alias("archived"),
    )
    temperature_diff = "temperature_2m - archived.temperature_2m"
    return summarize(
        gauge.join(archive_readings, "datetime"),
        ["trunc(CAST(datetime AS DATE), 'month') AS month_start"],
        hours="count(*)",
        temperature_bias=f"avg({temperature_diff})",
        temperature_mae=mae(temperature_diff),
        precipitation_bias="avg(precipitation - archived.precipitation)",
        wet_agreement="avg(INT((precipitation > 0) = (archived.precipitation > 0)))",
    )
