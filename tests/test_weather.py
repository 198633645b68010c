"""Tests for weather ingestion and for loading weather data into the feature table."""

from __future__ import annotations

import pytest

from spokecast.jobs.features import DuplicateHourError, build_features, load_weather
from spokecast.jobs.weather_ingest import ingest_weather
from spokecast.operators.features import FEATURE_COLUMNS
from spokecast.operators.weather import DateRange, month_windows
from spokecast.sources.tables import (
    WEATHER_RESPONSES,
    MissingColumnsError,
    create_dataframe,
    write_table,
)
from tests.compare import rows
from tests.samples import TRIP_FILE_TOTALS, at, parse_date, make_weather_response


def test_ingest_keeps_latest_reading_and_reports_rejection_reasons(
    spark, awkward_dir, tmp_path, caplog
):
    date_range = DateRange(parse_date("2025-01-20"), parse_date("2025-04-10"))
    result = ingest_weather(
        WEATHER_RESPONSES.read(spark, awkward_dir), str(tmp_path), date_range
    )
    assert rows(result.hourly_weather) == [
        ("2025-01-06T07:00", None, None, None),
        ("2025-01-06T08:00", 2.0, 0.5, 3),
        ("2025-03-09T02:00", None, 9.5, None),
    ]
    assert dict(rows(result.rejected_responses, "response_id", "reason")) == {
        3: "unequal_arrays",
        **dict.fromkeys([4, 13], "request_failed"),
        **dict.fromkeys([5, 6, 7, 10, 11, 12], "unreadable_body"),
        **dict.fromkeys([8, 9], "no_hours"),
    }
    assert "months 2025-02, 2025-04" in caplog.text


def test_response_body_must_be_single_valid_json_value(spark, tmp_path):
    valid_body = '{"hourly": {"time": ["2025-01-06T07:00"], "temperature_2m": [1.5]}}'
    bodies = [
        valid_body,
        valid_body.replace("1.5", "NaN"),
        *(valid_body + suffix for suffix in (',"x":1', ",1", "]")),
    ]
    responses = [
        make_weather_response(response_id, body)
        for response_id, body in enumerate(bodies)
    ]
    result = ingest_weather(
        create_dataframe(spark, responses, WEATHER_RESPONSES.schema), str(tmp_path)
    )
    reasons = rows(result.rejected_responses, "response_id", "reason")
    assert reasons == [(response_id, "unreadable_body") for response_id in range(1, 5)]


def test_request_windows_align_to_month_start_and_clip_to_range_end(spark):
    assert rows(
        month_windows(
            spark, DateRange(parse_date("2024-01-15"), parse_date("2024-03-10"))
        )
    ) == [
        (parse_date("2024-01-01"), parse_date("2024-01-31")),
        (parse_date("2024-02-01"), parse_date("2024-02-29")),
        (parse_date("2024-03-01"), parse_date("2024-03-10")),
    ]
    with pytest.raises(ValueError, match="before its start"):
        DateRange(parse_date("2024-02-01"), parse_date("2024-01-01"))


@pytest.mark.parametrize(
    ("count", "temperature"),
    [("total", "temperature__"), ("hourly_count", "temperature_2m")],
)
def test_build_features_accepts_legacy_and_current_column_names(
    spark, tmp_path, count, temperature
):
    readings = [("2025-01-06T07:00", -1.5, 0.0), *[("2025-01-06T08:00", 0.5, None)] * 2]
    totals_df = create_dataframe(
        spark, TRIP_FILE_TOTALS, f"date DATE, hour INT, {count} BIGINT"
    )
    schema = f"time STRING, {temperature} DOUBLE, precipitation DOUBLE"
    write_table(totals_df, f"{tmp_path}/totals")
    write_table(create_dataframe(spark, readings, schema), f"{tmp_path}/weather")
    features_df = build_features(
        spark, f"{tmp_path}/totals", f"{tmp_path}/weather", f"{tmp_path}/out"
    )
    assert features_df.columns == list(FEATURE_COLUMNS)
    assert rows(features_df, "datetime", "hourly_count", "temperature_in_celsius") == [
        (at("2014-09-01 08:00"), 2, None),
        (at("2016-10-01 00:00"), 1, None),
        (at("2025-01-06 08:00"), 3, 0.5),
        (at("2025-01-06 09:00"), 1, None),
    ]


def test_load_weather_rejects_conflicting_readings_and_missing_columns(spark, tmp_path):
    readings = [("2025-01-06T08:00", 0.5, 0.0), ("2025-01-06T08:00", 9.0, 0.0)]
    schema = "time STRING, temperature_2m DOUBLE, precipitation DOUBLE"
    weather_df = create_dataframe(spark, readings, schema)
    write_table(weather_df, f"{tmp_path}/repeated")
    write_table(weather_df.drop("time"), f"{tmp_path}/untimed")
    with pytest.raises(DuplicateHourError, match="2025-01-06 08:00"):
        load_weather(spark, f"{tmp_path}/repeated")
    with pytest.raises(MissingColumnsError, match="datetime"):
        load_weather(spark, f"{tmp_path}/untimed")
