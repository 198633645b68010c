"""Exposure-adjusted station weights that do not penalise stations for opening later.

A station's monthly rides are modelled as its weight times a monthly level, over the months in
which it is open. The fit depends only on ride totals by month and by (opening, closing) month
pair. Spark aggregates the trips to those totals and applies the fitted levels to the stations.
The number of totals is bounded by the date range, regardless of the number of stations.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from spokecast.functions.literals import sql_double_array
from spokecast.operators.counts import STATION_ID, counted
from spokecast.operators.frames import summarize
from spokecast.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExposureFit:
    """Station ``weights`` that sum to 1, and the final maximum relative ``error`` across months."""

    weights: DataFrame
    converged: bool
    sweeps: int
    error: float


def fit_exposure(
    trips: DataFrame, tolerance: float = 1e-10, max_sweeps: int = 500_000
) -> ExposureFit:
    """Fit weights and levels by iterative proportional fitting (Deming and Stephan, 1940)."""
    month_expr = "year(started_at) * 12 + month(started_at) AS month"
    station_months = materialize(
        summarize(counted(trips), [STATION_ID, month_expr], rides="count(*)")
    )
    stations = summarize(
        station_months,
        [STATION_ID],
        opened="min(month)",
        closed="max(month)",
        rides="sum(rides)",
    )
    months, month_rides = _to_numpy_columns(
        summarize(station_months, ["month"], rides="sum(rides)").orderBy("month")
    )
    opened, closed, span_rides = _to_numpy_columns(
        summarize(stations, ["opened", "closed"], rides="sum(rides)")
    )
    levels, sweeps, error = _fit_levels(
        month_rides,
        span_rides,
        np.searchsorted(months, opened),
        np.searchsorted(months, closed) + 1,
        tolerance,
        max_sweeps,
    )
    converged = error <= tolerance
    log.log(
        logging.INFO if converged else logging.WARNING,
        "The exposure fit %s after %d sweeps, with a relative error of %.1e",
        "converged" if converged else "had not converged",
        sweeps,
        error,
    )
    open_levels_expr = (
        f"zip_with({sql_double_array(months)}, {sql_double_array(levels)},"
        " (month, level) -> IF(month >= opened AND month <= closed, level, 0D))"
    )
    weights = stations.selectExpr(
        STATION_ID,
        "closed - opened + 1 AS open_months",
        "rides",
        f"rides / aggregate({open_levels_expr}, 0D, (s, level) -> s + level) AS weight",
    )
    return ExposureFit(weights, converged, sweeps, error)


def _to_numpy_columns(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]


def _fit_levels(
    month_rides: np.ndarray,
    span_rides: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    tolerance: float,
    max_sweeps: int,
) -> tuple[np.ndarray, int, float]:
    """Return monthly levels scaled so the weights sum to 1, the sweep count and the final error."""
    num_edges = len(month_rides) + 1
    next_levels = month_rides.astype(float)
    for sweep in range(1, max_sweeps + 1):
        levels = next_levels
        prefix_sums = np.concatenate([[0.0], np.cumsum(levels)])
        weights = span_rides / (prefix_sums[stops] - prefix_sums[starts])
        deltas = np.bincount(starts, weights, num_edges) - np.bincount(
            stops, weights, num_edges
        )
        next_levels = month_rides / np.cumsum(deltas)[:-1]
        error = float(np.abs(levels / next_levels - 1).max(initial=0))
        if error <= tolerance:
            break
    return levels * weights.sum(), sweep, error
