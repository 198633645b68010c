"""Check that each predefined query with a SQL equivalent matches DuckDB and has a scalable plan."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokecast.plans import (
    allocation,
    allocation_sql,
    demand,
    demand_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    stations,
    stations_sql,
    weather,
    weather_sql,
)
from spokecast.sources.tables import HOURLY_FORECASTS, TRIPS, WEATHER_READINGS
from tests import samples
from tests.compare import assert_same_table, run_sql
from tests.samples import at

SQL_BY_QUERY = {
    ingest.trip_csv_scan: ingest_sql.TRIP_CSV_SCAN,
    ingest.harmonize_schemas: ingest_sql.HEADER_POSITIONS,
    ingest.file_quarantine: ingest_sql.FILE_QUARANTINE,
    ingest.duplicate_trip_files: ingest_sql.DUPLICATE_TRIP_FILES,
    ingest.clean_trip_times: ingest_sql.CLEAN_TRIP_TIMES,
    ingest.ingest_audit: ingest_sql.INGEST_AUDIT,
    ingest.merge_partial_counts: ingest_sql.MERGED_FILE_COUNTS,
    ingest.trip_ingest_job: ingest_sql.INGESTED_HOURLY_TOTALS,
    ingest.station_profile_job: ingest_sql.INGESTED_STATION_PROFILE,
    weather.weather_json_scan: weather_sql.ARCHIVE_READINGS,
    weather.weather_ingest_job: weather_sql.ARCHIVE_HOURS,
    weather.weather_month_coverage: weather_sql.WEATHER_MONTH_COVERAGE,
    weather.normalize_weather: weather_sql.NORMALIZED_WEATHER,
    weather.weather_gaps: weather_sql.WEATHER_GAPS,
    weather.weather_source_agreement: weather_sql.WEATHER_SOURCE_AGREEMENT,
    demand.trip_quality_report: demand_sql.TRIP_QUALITY_REPORT,
    demand.station_hourly_counts: demand_sql.STATION_HOURLY_COUNTS,
    demand.system_hourly_totals: demand_sql.SYSTEM_HOURLY_TOTALS,
    demand.hourly_with_daily_total: demand_sql.HOURLY_WITH_DAILY_TOTAL,
    demand.dense_hourly_totals: demand_sql.DENSE_HOURLY_TOTALS,
    demand.approx_station_quantiles: demand_sql.STATION_QUANTILES,
    demand.approx_busiest_stations: demand_sql.BUSIEST_STATIONS,
    stations.active_stations: stations_sql.ACTIVE_STATIONS,
    stations.active_station_history: stations_sql.ACTIVE_STATION_HISTORY,
    stations.station_variant_totals: stations_sql.STATION_VARIANT_TOTALS,
    stations.station_dimension: stations_sql.STATION_DIMENSION,
    stations.distinct_station_names: stations_sql.DISTINCT_STATION_NAMES,
    stations.station_name_history: stations_sql.STATION_NAME_HISTORY,
    stations.station_identity_groups: stations_sql.STATION_IDENTITY_GROUPS,
    stations.station_profile: stations_sql.STATION_PROFILE,
    stations.station_peak_slots: stations_sql.STATION_PEAK_SLOTS,
    stations.station_quiet_windows: stations_sql.STATION_QUIET_WINDOWS,
    stations.station_demand_spikes: stations_sql.STATION_DEMAND_SPIKES,
    stations.station_outages: stations_sql.STATION_OUTAGES,
    stations.station_trends: stations_sql.STATION_TRENDS,
    stations.area_demand_growth: stations_sql.AREA_DEMAND_GROWTH,
    stations.station_opening_impact: stations_sql.STATION_OPENING_IMPACT,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.holiday_calendar: features_sql.HOLIDAY_CALENDAR,
    features.holiday_features: features_sql.HOLIDAY_FEATURES,
    features.daily_vs_trend: features_sql.DAILY_VS_TREND,
    features.feature_job: features_sql.FEATURE_TABLE,
    features.station_hour_features: features_sql.STATION_HOUR_FEATURES,
    features.holdout_split: features_sql.HOLDOUT_SPLIT,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.expanding_folds: features_sql.EXPANDING_FOLDS,
    exploration.demand_exploration_job: exploration_sql.DEMAND_PROFILES,
    exploration.demand_hour_by_day: exploration_sql.DEMAND_HOUR_BY_DAY,
    exploration.precipitation_density: exploration_sql.PRECIPITATION_DENSITY,
    exploration.temperature_density: exploration_sql.TEMPERATURE_DENSITY,
    exploration.weather_correlations: exploration_sql.WEATHER_CORRELATIONS,
    exploration.holiday_effects: exploration_sql.HOLIDAY_EFFECTS,
    exploration.station_weather_sensitivity: exploration_sql.STATION_WEATHER_SENSITIVITY,
    allocation.station_shares: allocation_sql.STATION_SHARES,
    allocation.profile_unpivot: allocation_sql.STATION_SHARES,
    allocation.inherited_station_shares: allocation_sql.INHERITED_STATION_SHARES,
    allocation.allocate_forecast: allocation_sql.STATION_FORECASTS,
    allocation.predicted_share: allocation_sql.PREDICTED_SHARE,
    allocation.station_weekday_share: allocation_sql.STATION_WEEKDAY_SHARE,
    allocation.sample_station_forecasts: allocation_sql.SAMPLE_STATION_FORECASTS,
    allocation.rebalancing_priorities: allocation_sql.REBALANCING_PRIORITIES,
    allocation.share_drift: allocation_sql.SHARE_DRIFT,
    evaluation.actual_vs_predicted: evaluation_sql.ACTUAL_VS_PREDICTED,
    evaluation.forecast_metrics: evaluation_sql.FORECAST_METRICS,
    evaluation.forecast_error_by_lead_time: evaluation_sql.FORECAST_ERROR_BY_LEAD_TIME,
    evaluation.model_vs_baseline: evaluation_sql.MODEL_VS_BASELINE,
    evaluation.residual_histogram: evaluation_sql.RESIDUAL_HISTOGRAM,
    evaluation.residual_by_weekday_hour: evaluation_sql.RESIDUAL_BY_WEEKDAY_HOUR,
    evaluation.forecast_error_monitor: evaluation_sql.FORECAST_ERROR_MONITOR,
    evaluation.mean_baseline: evaluation_sql.MEAN_BASELINE,
    evaluation.naive_forecast_backtest: evaluation_sql.NAIVE_FORECAST_BACKTEST,
    evaluation.station_allocation_backtest: evaluation_sql.STATION_ALLOCATION_BACKTEST,
}

# Matches Cartesian and nested loop joins, unpartitioned windows, and row-at-a-time Python UDFs.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((\w+#\w+ (ASC|DESC)|specifiedwindowframe)"
)

MINIMAL_FEED_ROWS = {
    TRIPS: [samples.trip("2025-01-06 08:05")],
    HOURLY_FORECASTS: [
        (1, 1, "only", at("2025-01-06 09:00"), at("2025-01-06 08:00"), 2.0)
    ],
    WEATHER_READINGS: [(1, "2025-01-06T08:00", 1.5, 0.0, 3, at("2025-01-06 08:10"))],
}


@pytest.fixture(scope="module", params=["realistic", "awkward", "single", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "realistic":
        return f"{request.getfixturevalue('data_root')}/sf0.01"
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    feeds = MINIMAL_FEED_ROWS if request.param == "single" else {}
    return samples.write_feeds(tmp_path_factory.mktemp(request.param), feeds)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield a (result, plan) future per selected query. Queries are small, so run concurrently."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(query, data_dir, outcomes):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    actual, plan = outcomes[query].result()
    assert_same_table(actual, expected)
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)
