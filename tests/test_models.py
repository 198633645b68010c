"""Test the demand models on a synthetic signal that takes only a few trees to learn."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from spokecast.jobs import scoring
from spokecast.models import forecaster as forecaster_module
from spokecast.models import per_station, validation
from spokecast.models.boosting import (
    BoostingSettings,
    DemandModel,
    NoTrainingHoursError,
    fit_with_holdout,
)
from spokecast.models.forecaster import Forecaster
from spokecast.operators import splits
from spokecast.operators.features import MODEL_INPUTS, FeatureState, feature_table
from spokecast.sources.tables import create_dataframe
from spokecast.sources.workspace import materialize
from tests import samples
from tests.compare import assert_same_table, rows
from tests.faults import stop_at
from tests.samples import HOUR, SERIES_SCHEMA, WEATHER_SCHEMA, at

SETTINGS = BoostingSettings(rounds=4)
DEMAND, WEATHER = samples.generate_synthetic_demand()


@pytest.fixture(scope="module")
def series(spark):
    return materialize(create_dataframe(spark, DEMAND, SERIES_SCHEMA))


@pytest.fixture(scope="module")
def weather(spark):
    return materialize(create_dataframe(spark, WEATHER, WEATHER_SCHEMA))


@pytest.fixture(scope="module")
def split(series, weather):
    return materialize(splits.with_holdout(feature_table(series, weather)))


@pytest.fixture(scope="module")
def fit(split):
    return fit_with_holdout(split, SETTINGS)


def rmse(df, prediction_col="predicted"):
    return math.sqrt(
        statistics.fmean((a - p) ** 2 for a, p in rows(df, "actual", prediction_col))
    )


class TestBoosting:
    def test_leaf_update_equals_learning_rate_times_mean_residual(
        self, spark, split, fit
    ):
        one_tree_pdf, two_trees_pdf = (
            fit.full.first_rounds(spark, num_trees)
            .score(split.where("NOT is_test"))
            .toPandas()
            for num_trees in (1, 2)
        )
        merged_pdf = one_tree_pdf.merge(
            two_trees_pdf[["datetime", "predicted"]],
            on="datetime",
            suffixes=("", "_later"),
        )
        leaf_updates = (merged_pdf["predicted_later"] - merged_pdf["predicted"]).round(
            9
        )
        mean_residuals = merged_pdf["residual"].groupby(leaf_updates).mean()
        assert len(mean_residuals) > 5
        np.testing.assert_allclose(
            mean_residuals.index, 0.1 * mean_residuals, atol=1e-6
        )

    def test_outperforms_mean_baseline_despite_missing_weather(self, fit, split):
        holdout_df = fit.best.score(split.where("is_test"))
        assert holdout_df.where("temperature_2m IS NULL").count() > 0
        assert rmse(holdout_df) == pytest.approx(fit.best_rmse)
        assert fit.best_rmse < 0.15 * rmse(holdout_df, "baseline")

    def test_trees_are_independent_of_holdout_labels_and_partitioning(self, fit, split):
        relabeled_df = split.withColumn(
            "hourly_count", expr("IF(is_test, 0, hourly_count)")
        )
        refit = fit_with_holdout(relabeled_df.repartition(5), SETTINGS)
        columns = ("datetime", "predicted")
        assert rows(refit.full.predict(split), *columns) == rows(
            fit.full.predict(split), *columns
        )

    def test_best_model_is_truncated_at_lowest_holdout_rmse(self, split):
        noise_df = split.withColumn(
            "hourly_count", expr("pmod(xxhash64(datetime), 50)")
        )
        fit = fit_with_holdout(noise_df, SETTINGS)
        assert fit.best.trees.getNumTrees == fit.best_round < SETTINGS.rounds
        assert rmse(fit.best.score(noise_df.where("is_test"))) == pytest.approx(
            min(fit.test_rmse)
        )

    def test_learning_curve_reports_rmse_per_round(self, spark, fit, split):
        curve = rows(validation.learning_curve(fit, split))
        rounds, train_rmse, test_rmse, baseline_rmse, is_best = zip(*curve, strict=True)
        two_trees_df = fit.full.first_rounds(spark, 2).score(split)
        assert rounds == (1, 2, 3, 4) and list(train_rmse) == sorted(
            train_rmse, reverse=True
        )
        assert train_rmse[1] == pytest.approx(rmse(two_trees_df.where("NOT is_test")))
        assert test_rmse[1] == pytest.approx(rmse(two_trees_df.where("is_test")))
        assert baseline_rmse[0] == pytest.approx(
            rmse(two_trees_df.where("is_test"), "baseline")
        )
        assert is_best == tuple(error == min(test_rmse) for error in test_rmse)

    def test_signal_features_have_highest_importance(self, spark, fit):
        ranked = rows(
            validation.importance_table(spark, fit.best),
            "rank",
            "feature",
            "importance",
        )
        assert [rank for rank, *_ in ranked] == list(range(1, 21))
        assert {name for _, name, _ in ranked} == set(MODEL_INPUTS)
        assert [name for _, name, _ in ranked[:2]] == ["work_rush", "temperature_2m"]
        assert sum(importance for *_, importance in ranked) == pytest.approx(1)

    def test_feature_selection_drops_features_until_accuracy_degrades(self, split):
        top_one, top_five, all_features = rows(
            validation.select_features(split, SETTINGS, sizes=(5, 1))
        )
        assert (top_one[0], top_five[0], all_features[0]) == (1, 5, 20)
        assert top_one[1] == ["work_rush"] and set(top_one[1]) < set(top_five[1]) < set(
            all_features[1]
        )
        assert (top_one[-1], top_five[-1], all_features[-1]) == (False, True, False)

    def test_single_row_without_weather_or_holdout_fits_constant_model(self, split):
        single_row_df = (
            split.orderBy("datetime").limit(1).withColumn("is_test", lit(False))
        )
        fit = fit_with_holdout(single_row_df, SETTINGS)
        assert fit.best_rmse is None and set(fit.best.training.fills.values()) == {0}
        assert set(rows(fit.best.predict(split), "predicted")) == {(DEMAND[0][1],)}
        assert {importance for _, importance in fit.best.ranked_inputs()} == {0}

    def test_fit_raises_on_empty_training_data(self, split):
        with pytest.raises(NoTrainingHoursError):
            DemandModel.fit(split.limit(0))


class TestValidationOverTime:
    def test_each_fold_trains_only_on_earlier_data(self, split):
        cv_df = validation.cross_validate(
            split, splits.plan_folds(split, count=3), SETTINGS
        )
        counts = [count for _, count in DEMAND]
        scores = rows(cv_df)
        fold_maes = [score[5] for score in scores]
        for (
            fold,
            train_rows,
            start,
            end,
            baseline_mae,
            mae,
            mae_mean,
            mae_std,
        ) in scores:
            assert train_rows == len(counts) - (3 - fold) * 672
            assert (start, end) == (DEMAND[train_rows][0], DEMAND[train_rows + 671][0])
            test_counts = np.array(counts[train_rows : train_rows + 672])
            assert baseline_mae == pytest.approx(
                abs(test_counts - np.mean(counts[:train_rows])).mean()
            )
            assert mae < 0.3 * baseline_mae
            assert (mae_mean, mae_std) == pytest.approx(
                (np.mean(fold_maes), np.std(fold_maes))
            )
        assert len(scores) == 3 and rows(validation.cross_validate(split, [])) == []

    def test_demand_after_cutoff_does_not_leak_into_predictions(self, series, weather):
        forecast_df = validation.forecast_after_cutoff(series, weather, SETTINGS)
        inflated_count = expr(
            "hourly_count + IF(datetime >= TIMESTAMP_NTZ '2025-02-08', 500, 0)"
        )
        inflated_df = series.withColumn("hourly_count", inflated_count)
        rerun_df = validation.forecast_after_cutoff(inflated_df, weather, SETTINGS)
        assert rows(forecast_df, "datetime", "actual") == DEMAND[3840:]
        assert rmse(forecast_df) < 0.3 * rmse(forecast_df, "baseline")
        columns = ("datetime", "trend", "baseline", "predicted")
        assert_same_table(
            rerun_df.select(*columns).toArrow(), forecast_df.select(*columns).toArrow()
        )

    def test_single_day_of_history_returns_empty_forecast(self, series, weather):
        one_day_df = series.where("datetime < TIMESTAMP_NTZ '2024-09-02'")
        assert (
            rows(validation.forecast_after_cutoff(one_day_df, weather, SETTINGS)) == []
        )


class TestSavedModel:
    @pytest.fixture(scope="class")
    @staticmethod
    def saved(spark, fit, series, tmp_path_factory):
        model = fit.full.first_rounds(spark, 3)
        forecaster = Forecaster(
            FeatureState.fit(series), model, samples.make_two_station_shares(spark)
        )
        model_dir = str(tmp_path_factory.mktemp("model"))
        forecaster.save(model_dir)
        return forecaster, model_dir

    def test_loaded_model_scores_using_only_timestamps_and_weather(
        self, saved, split, weather
    ):
        forecaster, model_dir = saved
        sample_df = split.where("day_index % 5 = 0 AND hour > 12")
        columns = ("datetime", *MODEL_INPUTS[:-1], "predicted")
        scored_df = scoring.score_hours(
            model_dir, sample_df.select("datetime"), weather
        )
        assert rows(scored_df, *columns) == rows(
            forecaster.model.predict(sample_df), *columns
        )
        np.testing.assert_allclose(
            rows(scored_df, "trend"), rows(sample_df, "trend"), rtol=1e-12
        )

    def test_forecast_is_allocated_to_all_stations(self, saved, weather, tmp_path):
        forecast_df = scoring.forecast_stations(
            saved[1], weather, str(tmp_path), horizon=30
        )
        future_hours = [DEMAND[-1][0] + step * HOUR for step in range(1, 31)]
        assert rows(forecast_df, "datetime", "start_station_id", "share") == [
            (hour, *station)
            for hour in future_hours
            for station in (("big", 0.75), ("small", 0.25))
        ]
        for share, total_pred, station_pred in rows(
            forecast_df, "share", "total_pred", "station_pred"
        ):
            assert 30 < total_pred < 200 and station_pred == share * total_pred

    def test_partial_save_fails_to_load_and_is_overwritten_on_retry(
        self, spark, saved, fit, tmp_path
    ):
        original, _ = saved
        replacement = Forecaster(original.state, fit.full, original.shares)
        original.save(str(tmp_path))
        with stop_at(forecaster_module, "write_table"):
            replacement.save(str(tmp_path))
        with pytest.raises(FileNotFoundError):
            Forecaster.load(spark, str(tmp_path))
        replacement.save(str(tmp_path))
        assert Forecaster.load(spark, str(tmp_path)).model.trees.getNumTrees == 4


class TestPerStation:
    OPENINGS = {"old": "2024-09-01", "new": "2024-12-31 20:00", "unborn": "2025-01-01"}

    @pytest.fixture(scope="class")
    @classmethod
    def demand(cls):
        rng = random.Random(5)
        return {
            (station, time): count // 10 + rng.randrange(3)
            for station, opened_at in cls.OPENINGS.items()
            for time, count in DEMAND
            if time >= at(opened_at) and time.hour > 2
        }

    @staticmethod
    def table(spark, demand):
        records = [(*key, count) for key, count in demand.items()]
        return create_dataframe(
            spark, records, f"start_station_id STRING, {SERIES_SCHEMA}"
        )

    @pytest.fixture(scope="class")
    @classmethod
    def predictions(cls, spark, demand, split):
        return materialize(
            per_station.predict_by_station(cls.table(spark, demand), split)
        )

    def test_matches_ridge_regression_on_dense_grid(self, predictions, demand, split):
        hourly_pdf = split.toPandas().sort_values("datetime")
        is_before_cutoff = (hourly_pdf["datetime"] < at("2025-01-01")).to_numpy()
        scaled_temp = (
            hourly_pdf["temperature_2m"]
            - hourly_pdf["temperature_2m"][is_before_cutoff].mean()
        ) / 10
        design_matrix = np.column_stack(
            [
                np.ones(len(hourly_pdf)),
                hourly_pdf[["is_weekend", "is_holiday", "month_sin", "month_cos"]],
                scaled_temp.fillna(0),
                hourly_pdf["precipitation"] > 0,
                (hourly_pdf["datetime"] - at("2025-01-01")).dt.days / 1826,
            ]
        )
        expected = []
        for station in ("new", "old"):
            rides = np.array(
                [demand.get((station, time), 0) for time in hourly_pdf["datetime"]]
            )
            train_mask = is_before_cutoff & (rides.cumsum() > 0)
            baseline, predicted = rides[train_mask].mean(), np.zeros(len(hourly_pdf))
            for hour in range(24):
                hour_mask = (hourly_pdf["hour"] == hour).to_numpy()
                x = design_matrix[train_mask & hour_mask]
                y = rides[train_mask & hour_mask] - baseline
                coefficients = np.linalg.solve(x.T @ x + 20 * np.eye(8), x.T @ y)
                predicted[hour_mask] = np.maximum(
                    baseline + design_matrix[hour_mask] @ coefficients, 0
                )
            expected += [
                (a, baseline, p)
                for a, p in zip(rides[~is_before_cutoff], predicted[~is_before_cutoff])
            ]
        np.testing.assert_allclose(
            [row[2:] for row in rows(predictions)], expected, atol=1e-9
        )
        assert rmse(predictions) < rmse(predictions, "baseline")

    def test_comparison_scores_all_methods_on_same_rows(
        self, spark, predictions, demand
    ):
        totals_df = predictions.groupBy("datetime").agg(
            expr("DOUBLE(sum(actual)) AS total_pred")
        )
        uniform_demand = {
            (name, time): 1 for name in ("old", "new") for time, _ in DEMAND[:168]
        }
        result_df = per_station.compare_with_allocation(
            predictions, totals_df, self.table(spark, uniform_demand)
        )
        even_split_df = predictions.join(totals_df, "datetime").withColumn(
            "half", expr("total_pred / 2")
        )
        row_count = predictions.count()
        assert rows(result_df, "method", "forecasts", "rmse") == [
            (
                "global_model_with_shares",
                row_count,
                pytest.approx(rmse(even_split_df, "half")),
            ),
            ("per_station_model", row_count, pytest.approx(rmse(predictions))),
            ("station_mean", row_count, pytest.approx(rmse(predictions, "baseline"))),
        ]
