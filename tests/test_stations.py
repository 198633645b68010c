"""Test station operators and models that have no SQL reference against brute-force results."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from spokecast.models import clusters
from spokecast.models.clusters import cluster_weekly_profiles
from spokecast.models.exposure import fit_exposure
from spokecast.operators import stations
from spokecast.operators.components import connected_components
from spokecast.plans import demand_sql, inputs
from spokecast.sources.tables import TRIPS, create_dataframe
from tests.compare import rows, run_sql
from tests.samples import trip, trips_table

WEEKS_SCHEMA = "start_station_id STRING, week ARRAY<BIGINT>"


def test_active_stations_are_filtered_by_file_name_by_default(spark):
    trips_df = trips_table(
        spark,
        [
            trip(None, "untimed", name=None),
            trip("2025-01-06 08:00", "annexed", file="annex-202501.csv"),
            trip("2025-01-06 08:00", "nowhere", lat=""),
            trip("2014-01-06 08:00", "filed late"),
        ],
    )
    assert rows(stations.get_active_station_ids(trips_df)) == [
        ("filed late", 1),
        ("untimed", 1),
    ]
    assert rows(
        stations.get_active_station_ids(trips_df, "year(started_at) = 2025")
    ) == [("annexed", 1)]


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, n) for n in range(200, 400))]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    edges_df = create_dataframe(spark, edges, "a INT, b INT")
    assert rows(connected_components(edges_df, "a", "b")) == expected


class TestExposure:
    def test_late_opening_does_not_reduce_station_weight(self, spark):
        monthly_levels = {"2024-11": 1, "2024-12": 4, "2025-02": 2}
        station_specs = {
            "old": (1, monthly_levels),
            "late": (3, ["2025-02"]),
            "gone": (4, ["2024-11", "2024-12"]),
        }
        trips = [
            trip(f"{month}-15", station)
            for station, (size, months) in station_specs.items()
            for month in months
            for _ in range(size * monthly_levels[month])
        ]
        fit = fit_exposure(
            trips_table(spark, [*trips, trip(None), trip("2020-01-01", None)])
        )
        assert fit.converged
        assert rows(fit.weights) == [
            ("gone", 2, 20, pytest.approx(4 / 8)),
            ("late", 1, 6, pytest.approx(3 / 8)),
            ("old", 4, 7, pytest.approx(1 / 8)),
        ]

    @pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
    def test_weights_reproduce_station_and_month_totals(self, spark, data_root, scale):
        data_dir = f"{data_root}/{scale}"
        fit = fit_exposure(TRIPS.read(spark, data_dir))
        trips_pdf = run_sql(demand_sql.VALID_TRIPS, data_dir).to_pandas()
        months = trips_pdf["datetime"].dt.to_period("M")
        counts_pdf = (
            trips_pdf.groupby(["start_station_id", months]).size().unstack(fill_value=0)
        )
        rides = counts_pdf.to_numpy()
        is_open = (rides.cumsum(axis=1) > 0) & (
            rides[:, ::-1].cumsum(axis=1)[:, ::-1] > 0
        )
        weights = counts_pdf.index.map(
            dict(rows(fit.weights, "start_station_id", "weight"))
        ).to_numpy()
        monthly_levels = rides.sum(axis=0) / (weights @ is_open)
        assert fit.converged and weights.sum() == pytest.approx(1, abs=1e-12)
        np.testing.assert_allclose(
            weights * (is_open @ monthly_levels), rides.sum(axis=1), rtol=1e-8
        )

    def test_reports_non_convergence(self, spark, data_root, caplog):
        fit = fit_exposure(TRIPS.read(spark, f"{data_root}/sf0.001"), max_sweeps=2)
        assert not fit.converged and "had not converged" in caplog.text
        assert sum(
            weight for (weight,) in rows(fit.weights, "weight")
        ) == pytest.approx(1)

    def test_empty_input_returns_no_weights(self, spark):
        assert rows(fit_exposure(trips_table(spark, [])).weights) == []


class TestClusters:
    def test_assigns_stations_to_nearest_weighted_centroid(self, spark, data_root):
        weeks_df = inputs.weeks(spark, f"{data_root}/sf0.1")
        counts = np.array(
            [week for _, week in rows(weeks_df, "start_station_id", "week")]
        )
        _, rides, labels, distances = map(
            np.array, zip(*rows(cluster_weekly_profiles(weeks_df)), strict=True)
        )
        profiles = counts / rides[:, None]
        cluster_totals = np.array(
            [counts[labels == label].sum(axis=0) for label in range(4)]
        )
        centroids = cluster_totals / cluster_totals.sum(axis=1, keepdims=True)
        distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        np.testing.assert_array_equal(rides, counts.sum(axis=1))
        np.testing.assert_array_equal(labels, distance_matrix.argmin(axis=1))
        np.testing.assert_allclose(distances, distance_matrix.min(axis=1), atol=1e-12)
        single_cluster_inertia = rides @ (
            (profiles - counts.sum(0) / rides.sum()) ** 2
        ).sum(axis=1)
        assert rides @ distances**2 < 0.3 * single_cluster_inertia

    def test_cluster_count_does_not_exceed_distinct_profiles(self, spark):
        weekly_counts = [
            ("a", [1, 2, 0]),
            ("b", [10, 20, 0]),
            ("c", [0, 0, 5]),
            ("unused", [0, 0, 0]),
        ]
        result = rows(
            cluster_weekly_profiles(
                create_dataframe(spark, weekly_counts, WEEKS_SCHEMA)
            )
        )
        assert Counter(cluster for _, _, cluster, _ in result) == {0: 2, 1: 1}
        assert {distance for *_, distance in result} == {0}

    def test_empty_input_returns_no_clusters(self, spark):
        assert (
            rows(cluster_weekly_profiles(create_dataframe(spark, [], WEEKS_SCHEMA)))
            == []
        )


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    centroid_updates = iter([[[0.0, 1.0]], [[1.0, 0.0]]])
    monkeypatch.setattr(clusters, "_weighted_means", lambda _: next(centroid_updates))
    with pytest.raises(ArithmeticError, match="from settling"):
        cluster_weekly_profiles(
            create_dataframe(spark, [("1", [5, 0])], WEEKS_SCHEMA), clusters=1
        )
