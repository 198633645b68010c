"""A demand model bundled with the state needed for inference, and its storage layout.

::

    trees/          the MLlib model
    days/           the trend for each fitted date
    shares/         each station's demand share by day of week and hour
    manifest.json   time origin, holiday codes, trend line, inputs and fill values
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from spokecast.functions.clock import from_epoch_hour
from spokecast.models.boosting import DemandModel, TrainingSummary
from spokecast.operators import allocation
from spokecast.operators.calendar import Calendar
from spokecast.operators.counts import STATION_ID
from spokecast.operators.features import FeatureState
from spokecast.operators.frames import spread
from spokecast.session import run_concurrently
from spokecast.sources import folders
from spokecast.sources.tables import read_table, write_table


@dataclass(frozen=True)
class Forecaster:
    """Fitted feature state, demand model and station shares. Prediction never refits them."""

    state: FeatureState
    model: DemandModel
    shares: DataFrame

    def predict(self, hours: DataFrame) -> DataFrame:
        """Add feature columns and ``predicted`` to rows with ``datetime`` and weather columns."""
        return self.model.predict(self.state.apply(hours))

    def coming_hours(self, count: int, first: dt.datetime | None = None) -> DataFrame:
        """Return ``count`` hourly timestamps from ``first`` (default: last fitted hour + 1)."""
        start = self.state.calendar.last_hour + 1
        if first:
            start = (first - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1)
        epoch_hours = self.shares.sparkSession.range(start, start + count)
        return epoch_hours.select(from_epoch_hour("id").alias("datetime"))

    def predict_stations(self, hours: DataFrame) -> DataFrame:
        """Run :meth:`predict` and allocate each hourly total to stations by their shares."""
        totals = self.predict(hours).selectExpr(
            "datetime", "trend", "predicted AS total_pred"
        )
        return allocation.allocate(totals, self.shares).select(
            STATION_ID, "datetime", "trend", "share", "total_pred", "station_pred"
        )

    def save(self, folder: str) -> None:
        """Overwrite the saved model. The manifest is written last so a partial save cannot load."""
        spark = self.shares.sparkSession
        folders.write_note(spark, f"{folder}/manifest.json", None)
        run_concurrently(
            spark,
            [
                lambda: self.model.trees.write().overwrite().save(f"{folder}/trees"),
                lambda: write_table(
                    self.state.days.select("date", "trend"), f"{folder}/days"
                ),
                lambda: write_table(
                    allocation.label_slots(self.shares), f"{folder}/shares"
                ),
            ],
        )
        manifest = {
            "calendar": asdict(self.state.calendar),
            "intercept": self.state.intercept,
            "slope": self.state.slope,
            "inputs": self.model.inputs,
            "training": asdict(self.model.training),
        }
        folders.write_note(spark, f"{folder}/manifest.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forecaster:
        """Load a model written to ``folder`` by :meth:`save`."""
        manifest = folders.read_metadata(spark, f"{folder}/manifest.json")
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no completely saved model")
        state = FeatureState(
            Calendar(**manifest["calendar"]),
            manifest["intercept"],
            manifest["slope"],
            read_table(spark, f"{folder}/days", ["date", "trend"]),
        )
        model = DemandModel(
            GBTRegressionModel.load(f"{folder}/trees"),
            manifest["inputs"],
            TrainingSummary(**manifest["training"]),
        )
        shares = read_table(
            spark, f"{folder}/shares", [STATION_ID, "dow", "hour", "share"]
        )
        return cls(
            state, model, spread(allocation.parse_slot_labels(shares), STATION_ID)
        )
