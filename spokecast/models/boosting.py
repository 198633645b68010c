"""The system-wide demand model: MLlib gradient-boosted trees trained on the feature table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokecast.functions.literals import sql_double
from spokecast.operators.features import LABEL, MODEL_INPUTS, WEATHER_COLUMNS
from spokecast.operators.frames import summarize
from spokecast.sources.workspace import shared_folder

# Every tree level is one Spark job, so scheduling overhead dominates for tasks smaller than this.
_ROWS_PER_TASK = 25_000


class NoTrainingHoursError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. A depth of 5 allows up to 32 leaves.

    The first tree gives the initial estimate. Each subsequent tree adjusts a leaf's prediction by
    ``learning_rate`` times its mean residual.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 20
    max_bins: int = 255
    seed: int = 42


DEFAULT_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class TrainingSummary:
    """Training set statistics: row count, mean demand and the weather means used for imputation."""

    hours: int
    mean_demand: float | None
    fills: Mapping[str, float]

    @classmethod
    def of(cls, training: DataFrame) -> TrainingSummary:
        """Summarize the training rows. An all-null weather column gets a fill value of 0."""
        mean_exprs = {name: f"coalesce(avg({name}), 0D)" for name in WEATHER_COLUMNS}
        row = summarize(
            training, [], hours="count(*)", demand=f"avg({LABEL})", **mean_exprs
        ).first()
        return cls(
            row["hours"], row["demand"], {name: row[name] for name in mean_exprs}
        )


def build_feature_array(
    fill_values: Mapping[str, float], inputs: Sequence[str] = MODEL_INPUTS
) -> Column:
    """Assemble the input columns into an array of doubles, imputing nulls from ``fill_values``."""
    exprs = (
        (
            f"coalesce({name}, {sql_double(fill_values[name])})"
            if name in fill_values
            else f"DOUBLE({name})"
        )
        for name in inputs
    )
    return expr(f"array({', '.join(exprs)})")


def _with_feature_vector(
    features: DataFrame, fill_values: Mapping[str, float], inputs: Sequence[str]
) -> DataFrame:
    return features.withColumn(
        "features", array_to_vector(build_feature_array(fill_values, inputs))
    )


@dataclass(frozen=True)
class DemandModel:
    """A fitted GBT model with its ordered input columns and training summary."""

    trees: GBTRegressionModel
    inputs: Sequence[str]
    training: TrainingSummary

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        inputs: Sequence[str] = MODEL_INPUTS,
    ) -> DemandModel:
        """Fit the model on a materialized feature table, without early stopping.

        Rows are partitioned and sorted by ``datetime`` only, so the result does not depend on the
        input partitioning. MLlib checkpoints its residuals to the shared folder during training.
        """
        summary = TrainingSummary.of(training)
        if not summary.hours:
            raise NoTrainingHoursError("There are no hours of demand to train on")
        shared_folder(training.sparkSession)
        num_partitions = math.ceil(summary.hours / _ROWS_PER_TASK)
        partitioned = training.repartition(
            num_partitions, "datetime"
        ).sortWithinPartitions("datetime")
        # Checkpoint to truncate the lineage, which is serialized for each of roughly 500 jobs.
        examples = (
            _with_feature_vector(partitioned, summary.fills, inputs)
            .select("features", LABEL)
            .checkpoint()
        )
        regressor = GBTRegressor(
            labelCol=LABEL,
            lossType="squared",
            maxIter=settings.rounds,
            # MLlib fits each tree to the squared-error gradient, which is twice the residual.
            stepSize=settings.learning_rate / 2,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            seed=settings.seed,
            checkpointInterval=5,
        )
        return cls(regressor.fit(examples), list(inputs), summary)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, which is finite even when weather values are missing."""
        scored = self.trees.transform(
            _with_feature_vector(features, self.training.fills, self.inputs)
        )
        return scored.drop("features").withColumnRenamed("prediction", "predicted")

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``actual``, ``predicted``, ``residual`` and the training mean as ``baseline``."""
        return self.predict(features).selectExpr(
            "*",
            f"{LABEL} AS actual",
            f"{LABEL} - predicted AS residual",
            f"{sql_double(self.training.mean_demand)} AS baseline",
        )

    def rmse_by_round(self, features: DataFrame) -> list[float]:
        """Return the RMSE after each boosting round in one pass, or ``[]`` for empty input."""
        if features.isEmpty():
            return []
        examples = _with_feature_vector(features, self.training.fills, self.inputs)
        return [
            math.sqrt(mse)
            for mse in self.trees.evaluateEachIteration(examples, "squared")
        ]

    def first_rounds(self, spark: SparkSession, num_trees: int) -> DemandModel:
        """Return the model truncated to its first ``num_trees`` trees, without refitting."""
        if num_trees >= self.trees.getNumTrees:
            return self
        # PySpark does not wrap the JVM model's public constructor.
        java_model = self.trees._java_obj
        truncated = spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
            len(self.inputs),
        )
        truncated.set(truncated.labelCol(), LABEL)
        return replace(self, trees=GBTRegressionModel(truncated))

    def ranked_inputs(self) -> list[tuple[str, float]]:
        """Return features with their importance (share of variance reduction), highest first."""
        importances = self.trees.featureImportances.toArray().tolist()
        pairs = zip(self.inputs, importances, strict=True)
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))


@dataclass(frozen=True)
class HoldoutFit:
    """The full and best models from a train/test split, with the hold-out RMSE per round."""

    full: DemandModel
    best: DemandModel
    best_round: int
    test_rmse: Sequence[float]

    @property
    def best_rmse(self) -> float | None:
        """The hold-out RMSE of ``best``, or None if the hold-out set is empty."""
        return min(self.test_rmse, default=None)


def fit_with_holdout(
    split: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> HoldoutFit:
    """Fit on the training rows and select the best number of trees on the ``is_test`` rows."""
    model = DemandModel.fit(split.filter("NOT is_test"), settings, inputs)
    test_rmse = model.rmse_by_round(split.filter("is_test"))
    best_round = test_rmse.index(min(test_rmse)) + 1 if test_rmse else settings.rounds
    return HoldoutFit(
        model, model.first_rounds(split.sparkSession, best_round), best_round, test_rmse
    )
