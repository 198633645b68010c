"""Test predefined queries on small synthetic datasets against hand-computed results."""

from __future__ import annotations

import pytest

from spokecast.operators.openings import opening_impact
from spokecast.plans import allocation, demand, evaluation, ingest, stations, weather
from spokecast.sources.tables import (
    HOURLY_FORECASTS,
    TRIP_CSV_LINES,
    TRIPS,
    WEATHER_READINGS,
    WEATHER_RESPONSES,
)
from tests import samples
from tests.compare import rows
from tests.samples import HOUR, at, parse_date, trip


def make_daily_trips(station_id, days, rides, **fields):
    """Build ``rides`` trips for each offset in ``days``, where day 0 is 2025-01-01."""
    base_time = at("2025-01-01 12:00")
    return [
        trip(base_time + 24 * day * HOUR, station_id, **fields) for day in days
    ] * rides


def test_detects_resolved_and_ongoing_outages(spark, tmp_path):
    service_days = [day for day in range(80) if day not in (5, 6)]
    trips = [
        *make_daily_trips("steady", service_days, 100),
        *make_daily_trips(
            "back", [day for day in service_days if not 30 <= day < 50], 50
        ),
        *make_daily_trips("quiet", [0, 55], 1),
    ]
    outages_df = stations.station_outages(
        spark, samples.write_feeds(tmp_path, {TRIPS: trips})
    )
    missed_rides = pytest.approx(1000, rel=0.001)
    assert rows(outages_df) == [
        (
            "back",
            parse_date("2025-01-31"),
            parse_date("2025-02-19"),
            False,
            missed_rides,
        )
    ]

    trips = [
        *make_daily_trips("steady", service_days, 100),
        *make_daily_trips("gone", service_days[:-20], 50),
    ]
    outages_df = stations.station_outages(
        spark, samples.write_feeds(tmp_path, {TRIPS: trips})
    )
    assert rows(outages_df) == [
        ("gone", parse_date("2025-03-02"), parse_date("2025-03-21"), True, missed_rides)
    ]


def test_detects_outages_in_realistic_data(spark, data_root):
    assert not stations.station_outages(spark, f"{data_root}/sf0.01").isEmpty()


def test_opening_impact_excludes_rides_diverted_from_nearby_stations(spark):
    days_before, days_after = range(2), range(2, 4)
    new_coords = {"lat": "0.0", "lng": "179.999"}
    far_coords = {"lat": "0.0046", "lng": "179.999"}
    across_antimeridian_coords = {"lat": "0.0", "lng": "-179.997"}
    trips = [
        *make_daily_trips("new", days_after, 10, **new_coords),
        *make_daily_trips("near", days_before, 10, **across_antimeridian_coords),
        *make_daily_trips("near", days_after, 8, **across_antimeridian_coords),
        *make_daily_trips("far", days_before, 10, **far_coords),
        *make_daily_trips("far", days_after, 20, **far_coords),
        *make_daily_trips("off the map", range(4), 10, lat="0.0", lng="0"),
    ]
    impact_df = opening_impact(samples.trips_table(spark, trips), days=2)
    assert rows(impact_df) == [
        ("new", parse_date("2025-01-03"), 1, 20, 20, 16, 1.5, 6.0)
    ]


def test_station_inherits_history_after_id_change(spark, tmp_path):
    trips = [
        *[trip("2014-01-06 08:10", "old", "Pier", file="2014.csv")] * 2,
        trip("2025-01-06 08:10", "new", "Pier"),
        trip("2025-01-06 08:20", "other", "Park"),
        trip("2014-01-06 08:30", "closed", "Mill", file="2014.csv"),
    ]
    data_dir = samples.write_feeds(tmp_path, {TRIPS: trips})
    shares_df = allocation.inherited_station_shares(spark, data_dir).filter("rides > 0")
    assert rows(shares_df) == [
        ("new", "monday", 8, 3, 0.75),
        ("other", "monday", 8, 1, 0.25),
    ]


def test_duplicate_files_must_match_in_content_and_line_order(spark, tmp_path):
    files = {"z.csv": "hab", "a.csv": "hab", "swapped.csv": "hba", "longer.csv": "habb"}
    data_dir = samples.write_feeds(
        tmp_path, {TRIP_CSV_LINES: samples.file_lines(files)}
    )
    assert rows(ingest.duplicate_trip_files(spark, data_dir)) == [("a.csv", "z.csv", 3)]


def test_compares_gauge_and_archive_on_overlapping_hours(spark, tmp_path):
    times = [f"2025-01-06T0{hour}:00" for hour in range(3)]
    archive = {
        "time": times,
        "temperature_2m": [1.0, 2.0, 3.0],
        "precipitation": [0.0, 1.0, 0.0],
    }
    received_at = at("2025-02-01")
    gauge_rows = [
        (1, times[0], 4.0, 0.5, 0, received_at),
        (2, times[1], 1.0, 2.5, 0, received_at),
    ]
    feeds = {
        WEATHER_RESPONSES: [samples.make_weather_response(1, archive)],
        WEATHER_READINGS: gauge_rows,
    }
    agreement_df = weather.weather_source_agreement(
        spark, samples.write_feeds(tmp_path, feeds)
    )
    assert rows(agreement_df) == [(parse_date("2025-01-01"), 2, 1.0, 2.0, 1.0, 0.5)]


def test_forecast_errors_are_grouped_by_lead_days(spark, tmp_path):
    hour = at("2025-01-06 08:00")
    prediction_by_lead = {1: 3.0, 23: 7.0, 24: 14.0}
    forecast_rows = [
        (lead, lead, "m", hour - lead * HOUR, hour, value)
        for lead, value in prediction_by_lead.items()
    ]
    data_dir = samples.write_feeds(
        tmp_path, {TRIPS: [trip(hour)] * 4, HOURLY_FORECASTS: forecast_rows * 2}
    )
    errors_df = evaluation.forecast_error_by_lead_time(spark, data_dir)
    assert rows(errors_df, "lead_days", "forecasts", "mae", "bias") == [
        (0, 2, 2, -1),
        (1, 1, 10, -10),
    ]


def test_hourly_rows_include_matching_daily_total(spark, tmp_path):
    times = [
        "2025-01-06 00:00",
        "2025-01-06 23:10",
        "2025-01-06 23:59",
        "2025-01-07 00:00",
    ]
    data_dir = samples.write_feeds(tmp_path, {TRIPS: list(map(trip, times))})
    hourly_rows = rows(demand.hourly_with_daily_total(spark, data_dir))
    assert [(count, total) for _, count, _, total in hourly_rows] == [
        (1, 3),
        (2, 3),
        (1, 1),
    ]
