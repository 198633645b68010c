"""Tests for error metrics against hand-computed values and approximations against exact results."""

from __future__ import annotations

import math

import pytest

from spokecast.operators import allocation, diagnostics, planning
from spokecast.plans import demand, demand_sql, evaluation, evaluation_sql
from spokecast.sources.tables import create_dataframe
from tests.compare import rows, run_sql
from tests.samples import HOUR, at


@pytest.fixture(params=["realistic", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.1"


@pytest.fixture
def scored(spark):
    forecasts = [("m", 10, 12.0), ("m", 20, 18.0), ("m", 30, 33.0), ("m", 40, 35.0)]
    df = create_dataframe(
        spark, forecasts, "model_name STRING, actual BIGINT, predicted DOUBLE"
    )
    return df.selectExpr("*", "actual - predicted AS residual")


def test_error_metrics_match_hand_computed_values(scored):
    (metrics,) = rows(diagnostics.error_metrics(scored), "mae", "rmse", "bias", "r2")
    assert metrics == pytest.approx((3, math.sqrt(10.5), 0.5, 0.916))


def test_only_last_histogram_bin_includes_upper_edge(scored):
    bins = diagnostics.histogram(scored, bins=8)
    assert rows(bins, "bin_start", "forecasts") == [
        *zip(range(-3, 5), [1, 1, 0, 0, 0, 1, 0, 1], strict=True)
    ]


def test_predicted_share_handles_arbitrary_station_forecasts(spark):
    noon = at("2025-01-06 12:00")
    forecasts = [("a", noon, -1.0), ("b", noon, -3.0), ("a", noon + HOUR, 0.0)]
    schema = "dock STRING, datetime TIMESTAMP_NTZ, station_pred DOUBLE"
    df = create_dataframe(spark, forecasts, schema)
    assert rows(
        allocation.with_predicted_share(df), "dock", "total_pred", "pred_share"
    ) == [
        ("a", -4, 0.25),
        ("a", 0, None),
        ("b", -4, 0.75),
    ]


def test_top_demand_increases_rank_by_volume_not_share(spark):
    midnight = at("2025-01-06 00:00")
    weekly_profiles = [
        ("large", [80, *[0] * 166, 90]),
        ("growing", [20, *[0] * 166, 10]),
    ]
    shares = allocation.compute_slot_shares(
        create_dataframe(
            spark, weekly_profiles, "start_station_id STRING, week ARRAY<BIGINT>"
        )
    )
    forecasts = [(midnight - HOUR, 10.0), (midnight, 100.0)]
    totals = create_dataframe(
        spark, forecasts, "datetime TIMESTAMP_NTZ, total_pred DOUBLE"
    )
    top_increases = planning.top_demand_increases(totals, shares, count=1)
    assert rows(top_increases) == [(midnight, 1, "large", 80, 71)]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(demand_sql.EXACT_PERIOD_DISTINCTS, data_dir).to_pandas()
    assert rows(demand.approx_monthly_distincts(spark, data_dir)) == [
        (period, trips, *(pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts))
        for period, trips, *distinct_counts in sorted(exact.itertuples(index=False))
    ]


def test_residual_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    exact = run_sql(evaluation_sql.ACTUAL_VS_PREDICTED, data_dir).to_pandas()
    groups = exact.groupby(["model_name", exact["datetime"].dt.hour])["residual"]
    estimates = rows(evaluation.approx_residual_intervals(spark, data_dir))
    assert len(estimates) == groups.ngroups
    for model, hour, count, *quantiles in estimates:
        residuals = groups.get_group((model, hour)).to_numpy()
        assert count == len(residuals)
        for level, value in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert value in residuals
            assert (residuals < value).mean() <= level + 0.01
            assert (residuals <= value).mean() >= level - 0.01
