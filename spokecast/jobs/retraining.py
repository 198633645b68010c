"""Retrain the saved model when due, and promote a candidate only if it has a lower MAE.

Models are evaluated on the latest hours of demand that the current model was not trained on. The
candidate is fitted with those hours held out; if it scores better, it is refitted on all hours
and saved. A promoted model's forecasts therefore start right after the last observed hour.

A model directory holds ``versions/<run>`` for each promoted model and ``decisions/<run>.json``
for each run. The latest decision points to the current version, so writing it commits the
promotion, and a run that fails before then has no effect.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from spokecast.functions import stats
from spokecast.functions.clock import HOURS_PER_WEEK, from_epoch_hour, to_epoch_hour
from spokecast.models.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    DemandModel,
    NoTrainingHoursError,
)
from spokecast.models.forecaster import Forecaster
from spokecast.operators.features import (
    LABEL,
    FeatureState,
    feature_table,
    with_weather,
)
from spokecast.operators.splits import FOLD_ROWS, plan_folds
from spokecast.sources import folders
from spokecast.sources.tables import create_dataframe
from spokecast.sources.workspace import materialize, scratch

log = logging.getLogger(__name__)

_DECISION_SCHEMA = (
    "run INT, data_through BIGINT, trigger STRING, new_hours BIGINT, current_mae DOUBLE,"
    " candidate_mae DOUBLE, promoted BOOLEAN, version INT, accepted_mae DOUBLE,"
    " tried_through BIGINT"
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds that trigger training a candidate model.

    Retraining is due after ``new_hours`` hours of demand since the last attempt, or after any new
    hour if the current model's MAE exceeds ``drift_factor`` times its last accepted MAE. The MAE
    is computed on at most ``evaluation_hours`` unseen hours, once ``least_hours`` are available.
    """

    evaluation_hours: int = FOLD_ROWS
    new_hours: int = FOLD_ROWS
    drift_factor: float = 1.5
    least_hours: int = HOURS_PER_WEEK


DEFAULT_POLICY = RetrainingPolicy()


@dataclass(frozen=True)
class RetrainingDecision:
    """Metrics and outcome of one retraining run. Both ``*_through`` fields are epoch hours.

    ``trigger`` is ``first_model``, ``drift``, ``new_data`` or ``not_due``. ``version`` is the run
    whose model is current after this decision.
    """

    run: int
    data_through: int
    trigger: str
    new_hours: int
    current_mae: float | None
    candidate_mae: float | None
    promoted: bool
    version: int
    accepted_mae: float
    tried_through: int


def load_decisions(spark: SparkSession, model_dir: str) -> list[RetrainingDecision]:
    """Load the decisions of all completed runs, oldest first."""
    decisions_dir = f"{model_dir}/decisions"
    names = sorted(
        name
        for name in folders.list_child_names(spark, decisions_dir)
        if name.endswith(".json")
    )
    records = (
        folders.read_metadata(spark, f"{decisions_dir}/{name}") for name in names
    )
    return [RetrainingDecision(**record) for record in records if record]


def load_decision_log(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return the result of :func:`load_decisions` as a DataFrame."""
    decisions = create_dataframe(
        spark, map(astuple, load_decisions(spark, model_dir)), _DECISION_SCHEMA
    )
    return decisions.withColumn("data_through", from_epoch_hour("data_through")).drop(
        "tried_through"
    )


def current_model_path(spark: SparkSession, model_dir: str) -> str | None:
    """Return the path of the current model, or None before the first run."""
    history = load_decisions(spark, model_dir)
    return _version_path(model_dir, history[-1].version) if history else None


def _version_path(model_dir: str, version: int) -> str:
    return f"{model_dir}/versions/{version}"


def retrain(
    series: DataFrame,
    weather: DataFrame,
    shares: DataFrame,
    model_dir: str,
    policy: RetrainingPolicy = DEFAULT_POLICY,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> RetrainingDecision:
    """Evaluate the current model on a stored series, and replace it if a candidate is better."""
    spark = series.sparkSession
    previous = next(reversed(load_decisions(spark, model_dir)), None)
    run = previous.run + 1 if previous else 1
    current = (
        Forecaster.load(spark, _version_path(model_dir, previous.version))
        if previous
        else None
    )
    unseen_hours = (
        _count_hours_after(series, current.state.calendar.last_hour) if current else 0
    )
    can_evaluate = unseen_hours >= min(
        policy.least_hours, policy.evaluation_hours, policy.new_hours
    )
    holdout_hours = (
        min(unseen_hours, policy.evaluation_hours)
        if can_evaluate
        else policy.evaluation_hours
    )
    folds = plan_folds(series, count=1, rows=holdout_hours)
    if not folds:
        raise NoTrainingHoursError(f"Retraining needs over {holdout_hours} hours")
    fold = folds[0]

    def compute_holdout_mae(forecaster: Forecaster) -> float:
        predictions = forecaster.predict(
            with_weather(series.filter(fold.is_test()), weather)
        )
        return predictions.agg(stats.mae(f"{LABEL} - predicted")).first()[0]

    if previous:
        current_mae = compute_holdout_mae(current) if can_evaluate else None
        new_hours = _count_hours_after(series, previous.tried_through)
        trigger = _determine_trigger(
            policy, new_hours, current_mae, previous.accepted_mae
        )
    else:
        current_mae = None
        new_hours = fold.train_rows + fold.test_rows
        trigger = "first_model"
    common_fields = (run, fold.test_end, trigger, new_hours, current_mae)

    if trigger == "not_due":
        decision = RetrainingDecision(
            *common_fields,
            None,
            False,
            previous.version,
            previous.accepted_mae,
            previous.tried_through,
        )
    else:
        candidate = _fit_forecaster(
            series.filter(fold.is_training()), weather, shares, settings
        )
        mae = compute_holdout_mae(candidate)
        if current_mae is None or mae < current_mae:
            _fit_forecaster(series, weather, shares, settings).save(
                _version_path(model_dir, run)
            )
            decision = RetrainingDecision(
                *common_fields, mae, True, run, mae, fold.test_end
            )
        else:
            decision = RetrainingDecision(
                *common_fields, mae, False, previous.version, current_mae, fold.test_end
            )
    folders.write_note(spark, f"{model_dir}/decisions/{run:08d}.json", asdict(decision))
    log.info("Retraining: %s", decision)
    return decision


def _count_hours_after(series: DataFrame, epoch_hour: int) -> int:
    return series.filter(to_epoch_hour("datetime") > epoch_hour).count()


def _determine_trigger(
    policy: RetrainingPolicy,
    new_hours: int,
    current_mae: float | None,
    accepted_mae: float,
) -> str:
    if current_mae is None:
        return "not_due"
    if new_hours and current_mae > policy.drift_factor * accepted_mae:
        return "drift"
    return "new_data" if new_hours >= policy.new_hours else "not_due"


def _fit_forecaster(
    series: DataFrame, weather: DataFrame, shares: DataFrame, settings: BoostingSettings
) -> Forecaster:
    state = FeatureState.fit(series)
    with scratch(series.sparkSession):
        model = DemandModel.fit(
            materialize(feature_table(series, weather, state)), settings
        )
    return Forecaster(state, model, shares)
