"""Tests for calendar, holiday and trend features and series splits against hand-computed values."""

from __future__ import annotations

import math
from itertools import accumulate

import pytest

from spokecast.functions import holidays
from spokecast.operators import splits, timeline
from spokecast.operators.calendar import Calendar
from spokecast.operators.features import FeatureState, series_features
from spokecast.sources.tables import create_dataframe
from tests.compare import rows
from tests.samples import HOUR, SERIES_SCHEMA, WEATHER_SCHEMA, at, parse_date


def make_series(spark, counts):
    return create_dataframe(
        spark, [(at(time), n) for time, n in counts.items()], SERIES_SCHEMA
    )


def hours(spark, *times):
    return make_series(spark, dict.fromkeys(times, 1))


def collect_calendar_features(spark, times, *columns, **options):
    """Fit a calendar on ``times`` and return the requested columns in timestamp order."""
    df = hours(spark, *times)
    result = Calendar.fit(df, **options).apply(df)
    return [row[1:] for row in rows(result, "datetime", *columns)]


def test_day_index_increments_at_series_start_hour_not_midnight(spark):
    times = ["2025-03-08 05:00", "2025-03-09 04:00", "2025-03-09 05:00"]
    assert collect_calendar_features(spark, times, "day_index") == [(0,), (0,), (1,)]


def test_rush_hours_apply_on_weekdays_including_holidays(spark):
    times = [f"2024-07-04 {hour:02d}:00" for hour in (6, 7, 9, 10, 15, 16, 17, 18)]
    flags = collect_calendar_features(spark, [*times, "2024-07-06 08:00"], "work_rush")
    assert [flag for (flag,) in flags] == [0, 1, 1, 0, 0, 1, 1, 0, 0]


def test_holiday_flags_and_codes_are_derived_from_input_dates(spark):
    times = [
        "2020-12-31",
        "2021-01-18",
        "2021-01-19",
        "2021-01-22",
        "2021-12-25",
        "2021-12-31",
    ]
    assert collect_calendar_features(
        spark, times, "is_holiday", "is_near_holiday", "holiday_code"
    ) == [
        (0, 1, -1),
        (1, 1, 1),
        (0, 1, -1),
        (0, 0, -1),
        (1, 1, 0),
        (0, 0, -1),
    ]


def test_supports_custom_holidays_and_rush_hours(spark):
    options = {
        "rules": {"Fête nationale": holidays.fixed_date(7, 14)},
        "rush_hours": [18],
    }
    times = ["2025-07-04 08:00", "2025-07-14 18:00"]
    assert collect_calendar_features(
        spark, times, "is_holiday", "work_rush", **options
    ) == [(0, 0), (1, 1)]


def test_trend_slope_is_ln_2_when_demand_doubles_daily(spark):
    counts = {"2024-01-01 05:00": 100, "2024-01-02 06:00": 150, "2024-01-02 09:00": 50}
    state = FeatureState.fit(make_series(spark, {**counts, "2024-01-03 05:00": 400}))
    assert (state.intercept, state.slope) == pytest.approx((math.log(100), math.log(2)))
    assert [trend for (trend,) in rows(state.days, "trend")] == pytest.approx(
        [100, 200, 400]
    )


def test_single_day_with_zero_rides_has_flat_finite_trend(spark):
    state = FeatureState.fit(make_series(spark, {"2024-01-01 05:00": 0}))
    assert (state.intercept, state.slope) == pytest.approx((math.log(0.001), 0))


def test_unseen_hours_are_encoded_with_fitted_state(spark):
    state = FeatureState.fit(
        make_series(spark, {"2024-12-25 05:00": 100, "2024-12-26 05:00": 200})
    )
    times = ["2024-12-26 00:00", "2024-12-31 12:00", "2025-01-01 12:00"]
    result = state.apply(
        create_dataframe(spark, [(at(t), None, None) for t in times], WEATHER_SCHEMA)
    )
    assert rows(
        result, "day_index", "is_holiday", "is_near_holiday", "holiday_code", "trend"
    ) == [
        (0, 0, 1, -1, pytest.approx(200)),
        (6, 0, 1, -1, pytest.approx(100 * 2**5)),
        (7, 1, 1, -1, pytest.approx(100 * 2**6)),
    ]


def test_series_features_support_custom_key_columns(spark):
    df = create_dataframe(
        spark,
        [
            ("north", 1, at("2024-01-01 05:00"), 10),
            ("north", 1, at("2024-01-03 05:00"), 90),
            ("north", 2, at("2024-01-03 05:00"), 7),
        ],
        f"city STRING, zone INT, {SERIES_SCHEMA}",
    )
    result = series_features(
        df, create_dataframe(spark, [], WEATHER_SCHEMA), ["city", "zone"]
    )
    assert rows(result, "zone", "day_index", "is_holiday", "trend") == [
        (1, 0, 1, pytest.approx(10)),
        (1, 2, 0, pytest.approx(90)),
        (2, 0, 0, pytest.approx(7)),
    ]


def test_running_sums_span_year_boundaries_and_gaps(spark):
    counts = {
        "1969-12-31 23:00": 1,
        "1970-01-01": 2,
        "1970-06-01": 4,
        "2024-12-31 23:00": 8,
    }
    sums = timeline.with_running_sums(make_series(spark, counts), so_far="hourly_count")
    assert [n for (n,) in rows(sums, "so_far")] == list(accumulate(counts.values()))


class TestSplits:
    TIMES = [at("2023-12-01") + 3 * step * HOUR for step in range(4000)]

    def table(self, spark, num_rows=4000):
        return create_dataframe(
            spark, [(time, 1) for time in self.TIMES[:num_rows]], SERIES_SCHEMA
        )

    def test_folds_are_sized_by_rows_not_hours(self, spark):
        folds = splits.fold_table(spark, splits.plan_folds(self.table(spark)))
        times = self.TIMES
        assert rows(folds) == [
            (
                fold,
                start,
                672,
                times[0],
                times[start - 1],
                times[start],
                times[start + 671],
            )
            for fold, start in enumerate([640, 1312, 1984, 2656, 3328])
        ]

    def test_logs_when_series_is_too_short_for_folds(self, spark, caplog):
        assert splits.plan_folds(self.table(spark, 3361))[0].train_rows == 1
        assert not caplog.text
        assert splits.plan_folds(self.table(spark, 3360)) == []
        assert "too short" in caplog.text

    def test_holdout_assignment_is_independent_of_other_rows_and_partitioning(
        self, spark
    ):
        all_rows = rows(splits.with_holdout(self.table(spark)))
        subset_rows = rows(splits.with_holdout(self.table(spark, 500).repartition(7)))
        assert subset_rows == all_rows[:500]
        assert sum(is_test for *_, is_test in all_rows) == pytest.approx(800, abs=75)

    def test_cutoff_is_date_of_80th_percentile_row(self, spark):
        assert (
            splits.cutoff_date(self.table(spark))
            == self.TIMES[3200].date()
            == parse_date("2025-01-04")
        )
        assert splits.cutoff_date(self.table(spark, 3999)) == parse_date("2025-01-03")
        assert splits.cutoff_date(self.table(spark, 0)) is None
