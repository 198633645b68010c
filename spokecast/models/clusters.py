"""Cluster stations by weekly demand profile, using k-means weighted by ride count.

MLlib's k-means ignores weights during initialization, so it wastes centroids on low-volume
stations whose profiles are outliers. Here each new centroid is the station with the highest
weighted squared distance. Each iteration is one aggregation that collects only the centroids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from spokecast.functions.literals import sql_double_array
from spokecast.operators.counts import STATION_ID
from spokecast.operators.frames import summarize, with_column_evaluated_once
from spokecast.sources.workspace import materialize

Centroids = list[list[float]]


def cluster_weekly_profiles(weeks: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each station's ``rides``, ``cluster`` and ``distance`` to the cluster centroid.

    Iterates until the centroids stop changing, which must happen as each update lowers the cost.
    Returns fewer clusters than requested only if there are too few distinct profiles.
    """
    with_totals = with_column_evaluated_once(
        weeks, "rides", expr("aggregate(week, 0L, (s, n) -> s + n)")
    )
    stations = materialize(
        with_totals.filter("rides > 0").selectExpr(
            STATION_ID, "rides", "week", "transform(week, n -> n / rides) AS profile"
        )
    )
    centroids: Centroids = []
    history: list[Centroids] = []
    while not history or centroids != history[-1]:
        seeded_centroids = _init_centroids(stations, centroids, clusters)
        if seeded_centroids in history:
            raise ArithmeticError("Rounding keeps the station clusters from settling")
        history.append(seeded_centroids)
        centroids = _weighted_means(_assign_clusters(stations, seeded_centroids))
    return _assign_clusters(stations, centroids).selectExpr(
        STATION_ID, "rides", "cluster", "sqrt(squared) AS distance"
    )


def _assign_clusters(stations: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's index as ``cluster`` and the ``squared`` distance to it."""
    distances_sql = ", ".join(
        f"aggregate(zip_with(profile, {sql_double_array(centroid)}, (p, c) -> p - c),"
        " 0D, (s, d) -> s + d * d)"
        for centroid in centroids
    )
    squared_distances = expr(f"CAST(array({distances_sql}) AS ARRAY<DOUBLE>)")
    return with_column_evaluated_once(
        stations, "squares", squared_distances
    ).selectExpr(
        "*",
        "array_min(squares) AS squared",
        "INT(array_position(squares, array_min(squares))) - 1 AS cluster",
    )


def _init_centroids(
    stations: DataFrame, centroids: Centroids, clusters: int
) -> Centroids:
    """Add centroids until there are ``clusters`` of them or every profile equals a centroid."""
    centroids = list(centroids)
    while len(centroids) < clusters:
        costs = _assign_clusters(stations, centroids).withColumn(
            "cost", expr("rides * nvl(squared, 1)")
        )
        max_cost_row = (
            costs.orderBy(desc("cost"), STATION_ID).select("cost", "profile").first()
        )
        if max_cost_row is None or max_cost_row["cost"] == 0:
            break
        centroids.append(max_cost_row["profile"])
    return centroids


def _weighted_means(assignments: DataFrame) -> Centroids:
    """Return each non-empty cluster's weighted centroid, using integer sums for determinism."""
    slot_means = summarize(
        assignments.selectExpr("cluster", "rides", "posexplode(week) AS (slot, n)"),
        ["cluster", "slot"],
        mean="sum(n) / sum(rides)",
    )
    centroid_expr = "sort_array(collect_list(struct(slot, mean))).mean"
    centroids = summarize(slot_means, ["cluster"], centre=centroid_expr)
    return [row["centre"] for row in sorted(centroids.collect())]
