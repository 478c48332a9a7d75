"""Tests for fitted models against in-memory reference implementations and quality thresholds."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel

from kerbside.jobs.training import (
    FitSettings,
    refine_model,
    retrain_and_promote,
    retrain_with_stable_ids,
    train_from_files,
    train_with_mllib,
)
from kerbside.learning import grouped_kmeans, kmeans
from kerbside.learning.forecast import forecast_week
from kerbside.learning.grouped_kmeans import FitLimits, fit_subzones, refine_per_group
from kerbside.learning.medians import geometric_medians
from kerbside.learning.mixture import fit_zones
from kerbside.learning.seeding import sample_candidates
from kerbside.learning.selection import evaluate_challenger
from kerbside.model import ClusterModel
from kerbside.operators.assign import label
from kerbside.operators.fit import (
    compute_silhouette_scores,
    aggregate_weighted_locations,
)
from kerbside.plans import demand, geography, model_fit, training
from kerbside.plans.files import FILE_PICKUPS_SQL
from kerbside.schemas import PICKUP_SCHEMA
from kerbside.sources.dataset import Dataset
from kerbside.sources.model_store import load_model, save_model
from kerbside.sources.pickup_files import PickupFiles
from kerbside.workspace import create_local_df
from tests.support import (
    NOON,
    TWO_CENTERS,
    assert_cluster_stats,
    collect_row_counts,
    sum_squared_deviations,
    with_scan_counter,
    find_nearest_centers,
    create_pickups_df,
    reference_kmeans_step,
    get_coordinates,
    run_sql,
    load_centers,
    load_valid_pickups,
)

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["small_folder", "awkward_folder"], indirect=True
)


def load_initial_centers(folder: str) -> np.ndarray:
    return load_centers(folder)[["clat", "clon"]].to_numpy()


def reference_kmeans(
    points: np.ndarray, centers: np.ndarray, iterations: int
) -> np.ndarray:
    for _ in range(iterations):
        centers = reference_kmeans_step(points, centers)
    return centers


@parametrize_datasets
def test_refined_centers_match_ten_reference_iterations(spark, folder):
    points = get_coordinates(load_valid_pickups(folder))
    refined = training.refine_saved_centers(spark, folder).toPandas().sort_values("cid")
    assert refined.cid.tolist() == load_centers(folder).cid.tolist()
    expected = reference_kmeans(points, load_initial_centers(folder), 10)
    np.testing.assert_allclose(refined[["clat", "clon"]], expected, rtol=0, atol=1e-9)
    assert_cluster_stats(refined, points)


def test_refined_model_is_saved(spark, tmp_path):
    refine_model(
        create_pickups_df(spark, [(39.0, -74.0), (40.0, -73.0)]),
        TWO_CENTERS,
        str(tmp_path),
    )
    assert load_model(spark, str(tmp_path)).centers == (
        (0, 39.5, -73.5),
        (1, 41.0, -74.0),
    )


@parametrize_datasets
def test_convergence_trace_matches_reference_kmeans(spark, folder):
    points = get_coordinates(load_valid_pickups(folder))
    centers = load_initial_centers(folder)
    expected, prev_assignments = [], None
    while len(expected) < 30 and not (expected and expected[-1][-1]):
        assignments, cost = find_nearest_centers(points, centers)
        new_centers = reference_kmeans_step(points, centers)
        reassigned = (
            0 if prev_assignments is None else (assignments != prev_assignments).sum()
        )
        converged = np.linalg.norm(new_centers - centers, axis=1).max() <= 1e-4
        expected.append(
            (len(expected) + 1, pytest.approx(cost.sum()), reassigned, converged)
        )
        centers = new_centers
        prev_assignments = assignments
    assert (
        list(map(tuple, training.kmeans_convergence_trace(spark, folder).collect()))
        == expected
    )


def assert_refined_per_group(
    group_col: str, refined: pd.DataFrame, folder: str, iterations: int
) -> None:
    pickups = load_valid_pickups(folder).assign(hr=lambda pdf: pdf.dt.dt.hour)
    groups = {
        group: get_coordinates(rows)
        for group, rows in pickups.groupby(group_col)
        if len(rows) >= 50
    }
    assert len(groups) > 1 and set(refined[group_col]) == set(groups)
    for group, centers in refined.sort_values("cid").groupby(group_col):
        expected = reference_kmeans(
            groups[group], load_initial_centers(folder), iterations
        )
        np.testing.assert_allclose(
            centers[["clat", "clon"]], expected, rtol=0, atol=1e-9
        )
        assert_cluster_stats(centers, groups[group])


@parametrize_datasets
def test_centers_are_refined_independently_per_base(spark, folder):
    refined = training.refine_centers_per_base(spark, folder)
    assert_refined_per_group("base", refined.toPandas(), folder, 10)


@parametrize_datasets
def test_centers_are_refined_independently_per_hour(spark, folder):
    refined = training.refine_centers_per_hour(spark, folder)
    assert_refined_per_group("hr", refined.toPandas(), folder, 10)


@pytest.mark.parametrize(
    "limits",
    [FitLimits(task_distances=900), FitLimits(900, broadcast_bytes=0)],
    ids=["broadcast", "salted"],
)
def test_bases_exceeding_task_limit_match_reference(spark, awkward_folder, limits):
    dataset = Dataset(spark, awkward_folder)
    refined = refine_per_group(
        dataset.pickups(), "base", dataset.model(), limits=limits
    )
    assert_refined_per_group("base", refined.toPandas(), awkward_folder, 10)


def test_skewed_base_is_not_refined_in_a_single_task(spark, monkeypatch):
    max_group_sizes = []
    original_refine = grouped_kmeans._refine_in_tasks

    def refine_spy(df, *args):
        max_group_sizes.append(
            max(size for _, size in df.groupBy("owner").count().collect())
        )
        return original_refine(df, *args)

    monkeypatch.setattr(grouped_kmeans, "_refine_in_tasks", refine_spy)
    pickups, scan_counter = with_scan_counter(
        spark.range(9000).selectExpr(
            "IF(id % 3 = 0, -1, id % 20) AS base",
            "40 + id / 9000 AS lat",
            "-74D AS lon",
        )
    )
    refined = refine_per_group(
        pickups, "base", TWO_CENTERS, iterations=1, limits=FitLimits(1000)
    )
    assert sum(row.pickups for row in refined.collect()) == scan_counter.value == 9000
    assert max_group_sizes == [300]


def assert_subzones(subzones: pd.DataFrame, pickups: pd.DataFrame) -> None:
    assert set(subzones.cid) == set(pickups.cid)
    for cid, cluster_subzones in subzones.sort_values("sub_id").groupby("cid"):
        members = pickups[pickups.cid == cid]
        assert cluster_subzones.sub_id.tolist() == list(
            range(min(5, len(members.groupby(["lat", "lon"]))))
        )
        assert_cluster_stats(
            cluster_subzones, get_coordinates(members), where=("slat", "slon")
        )
        assert cluster_subzones.cost.sum() <= members.cost.sum()


@parametrize_datasets
def test_subzones_split_each_cluster_and_reduce_cost(spark, folder):
    pickups = load_valid_pickups(folder)
    subzones = training.split_clusters_into_subzones(spark, folder).toPandas()
    assert_subzones(subzones, pickups)
    assert subzones.cost.sum() <= 0.3 * pickups.cost.sum()


def test_subzones_for_clusters_exceeding_task_limit(spark, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    subzones = fit_subzones(
        dataset.pickups(), dataset.model(), iterations=1, limits=FitLimits(0)
    )
    assert_subzones(subzones.toPandas(), load_valid_pickups(awkward_folder))


def test_training_from_files_finds_ten_compact_clusters(spark, medium_folder):
    pickups = run_sql(medium_folder, FILE_PICKUPS_SQL).to_pandas()
    points = get_coordinates(
        pickups[pickups.lat.abs().le(90) & pickups.lon.abs().le(180)]
    )
    stats = (
        training.train_cluster_model(spark, medium_folder).toPandas().sort_values("cid")
    )
    assert stats.cid.tolist() == list(range(10))
    assert_cluster_stats(stats, points)
    assert stats.cost.sum() <= 0.2 * sum_squared_deviations(points)


def test_training_returns_results_and_overwrites_model(spark, tmp_path):
    lines = ["2025-03-17 13:00:00,41,-74,Z1"] * 30 + [
        "2025-03-17 12:00:00,40,-74,Z2"
    ] * 20
    (tmp_path / "pickups.csv").write_text(
        "\n".join(["dt,lat,lon,base", *lines, ",95,-74,Z3"])
    )
    save_model(spark, ClusterModel.from_points([(0, 0)]), f"{tmp_path}/model")
    files = PickupFiles(f"{tmp_path}/pickups.csv")
    result = train_from_files(spark, files, f"{tmp_path}/model", f"{tmp_path}/results")

    assert load_model(spark, f"{tmp_path}/model") == result.model == TWO_CENTERS
    assert result.unusable_count == 1
    assert tuple(result.unusable.first()) == ("pickups.csv", None, "95", "-74", "Z3")
    assert sorted(row.base for row in result.bases.collect()) == ["Z1", "Z2", "Z3"]
    clusters = result.summaries.where("report = 'cluster'").collect()
    assert [(row.cid, row.pickups) for row in clusters] == [(1, 30), (0, 20)]
    assert [row.cid for row in result.labelled.collect()] == [0] * 20 + [1] * 30


def test_kmeans_fit_is_independent_of_partitioning(spark, small_folder):
    locations = aggregate_weighted_locations(Dataset(spark, small_folder).pickups())
    first, second = (
        kmeans.fit(locations.repartition(num_partitions)).points
        for num_partitions in (1, 7)
    )
    np.testing.assert_allclose(first, second, rtol=0, atol=1e-9)


def test_rare_locations_get_centers_despite_extreme_weight_skew(spark):
    values_sql = "(40D, -74D, 1000000000000L), (41D, -74D, 1L), (42D, -74D, 1L), (42.001D, -74D, 1L)"
    model = kmeans.fit(
        spark.sql(f"VALUES {values_sql} AS locations(lat, lon, weight)"), k=3
    )
    assert sorted(model.points[:, 0]) == pytest.approx([40, 41, 42.0005])


def test_mllib_training_overwrites_model_and_labels_match_mllib_predictions(
    spark, small_folder, tmp_path
):
    pickups = Dataset(spark, small_folder).drawn_pickups()
    folder = f"{tmp_path}/model"
    train_with_mllib(pickups, folder, FitSettings(k=2, max_iterations=1))
    stats = train_with_mllib(pickups, folder).toPandas().sort_values("cid")
    points = get_coordinates(load_valid_pickups(small_folder))
    assert len(stats) == 10
    assert_cluster_stats(stats, points)
    _, cost = find_nearest_centers(points, load_model(spark, folder).points)
    assert cost.sum() <= 0.2 * sum_squared_deviations(points)
    labelled = kmeans.with_features(label(pickups, load_model(spark, folder)))
    assert (
        KMeansModel.load(folder)
        .transform(labelled)
        .where("prediction != cid")
        .isEmpty()
    )


def test_larger_k_lowers_cost_using_same_holdout_split(spark, small_folder):
    points = get_coordinates(load_valid_pickups(small_folder))
    all_stats = training.choose_cluster_count(spark, small_folder).toPandas()
    stats_by_k = all_stats.sort_values("cid").groupby("k")
    for k, max_cost_ratio in {5: 0.55, 10: 0.2, 20: 0.06, 40: 0.03}.items():
        stats = stats_by_k.get_group(k)
        assert stats.cid.tolist() == list(range(k))
        assert_cluster_stats(stats, points)
        assert (
            0
            < stats.test_cost.sum()
            < stats.cost.sum()
            <= max_cost_ratio * sum_squared_deviations(points)
        )
    (holdout_count,) = set(stats_by_k.test_pickups.sum())
    assert abs(holdout_count - 0.3 * len(points)) <= 3 * len(points) ** 0.5 + 5


def test_model_with_lower_holdout_cost_is_selected(spark, small_folder):
    pickups = load_valid_pickups(small_folder)
    holdout_points = get_coordinates(pickups[pickups.dt >= training.HOLDOUT_START])
    scores = (
        training.retrain_and_promote_model(spark, small_folder)
        .toPandas()
        .sort_values("cid")
    )
    for _, stats in scores.groupby("model"):
        assert_cluster_stats(stats, holdout_points)
    costs = scores.groupby("model").cost.sum()
    assert scores.chosen.tolist() == (scores.model == costs.idxmin()).tolist()
    assert costs["candidate"] <= 0.2 * sum_squared_deviations(holdout_points)


@pytest.mark.parametrize(
    ("recent_lat", "promoted"), [(10.0, True), (40.0, False), (25.0, False)]
)
def test_candidate_is_promoted_only_if_strictly_better(
    spark, tmp_path, recent_lat, promoted
):
    rows = [
        (NOON - timedelta(days=1), 10.0, -74.0, None),
        (NOON, recent_lat, -74.0, None),
    ]
    save_model(spark, TWO_CENTERS, str(tmp_path))
    retrain_and_promote(
        create_local_df(spark, rows, PICKUP_SCHEMA),
        str(tmp_path),
        NOON,
        FitSettings(k=2),
    )
    candidate = ClusterModel.from_points([(10, -74)])
    assert load_model(spark, str(tmp_path)) == (candidate if promoted else TWO_CENTERS)


def test_retraining_preserves_matched_ids_and_assigns_unused_id_to_new_cluster(
    spark, tmp_path
):
    previous_model = ClusterModel.of([(7, 10, 0), (2, 20, 0), (4, 80, 0)])
    save_model(spark, previous_model, str(tmp_path))
    pickups = create_pickups_df(
        spark, [(8.0, 0.0)] * 2 + [(12.0, 0.0)] * 3 + [(21.0, 0.0), (None, 0.0)]
    )
    stats = retrain_with_stable_ids(pickups, str(tmp_path), FitSettings(k=3))
    assert sorted(stats.collect()) == [
        (2, 21, 0, 1, 1),
        (7, 12, 0, 3, 3),
        (8, 8, 0, 2, 0),
    ]
    assert load_model(spark, str(tmp_path)).cids == [2, 7, 8]


def test_retraining_lowers_cost_and_most_pickups_keep_cluster_id(spark, small_folder):
    pickups = load_valid_pickups(small_folder)
    stats = (
        training.retrain_with_stable_numbers(spark, small_folder)
        .toPandas()
        .sort_values("cid")
    )
    assert_cluster_stats(stats, get_coordinates(pickups))
    assignments, cost = find_nearest_centers(
        get_coordinates(pickups), stats[["clat", "clon"]].to_numpy()
    )
    cid_unchanged = stats.cid.to_numpy()[assignments] == pickups.cid
    assert (
        stats.kept_pickups.tolist()
        == np.bincount(assignments, cid_unchanged, len(stats)).tolist()
    )
    assert cid_unchanged.mean() > 0.5 and cost.sum() < pickups.cost.sum()


def test_seed_candidate_count_is_bounded_and_weights_cover_all_pickups(
    spark, medium_folder
):
    points = get_coordinates(load_valid_pickups(medium_folder))
    locations = aggregate_weighted_locations(Dataset(spark, medium_folder).pickups())
    candidates = sample_candidates(locations, k=10, seed=1)
    assert 100 < len(candidates.points) <= 150 and candidates.weights.sum() == len(
        points
    )
    np.testing.assert_allclose(
        candidates.weights @ candidates.points, points.sum(axis=0)
    )
    assert candidates.cost < 0.02 * sum_squared_deviations(points)


def test_kmeans_fit_iterates_over_all_rows_until_convergence(spark, small_folder):
    locations = kmeans.materialize_weighted_locations(
        Dataset(spark, small_folder).pickups()
    )
    points = get_coordinates(load_valid_pickups(small_folder))
    initial, capped, converged = (
        kmeans.fit(locations, 10, max_iterations).points
        for max_iterations in (0, 3, 200)
    )
    np.testing.assert_allclose(
        capped, reference_kmeans(points, initial, 3), rtol=0, atol=1e-9
    )
    np.testing.assert_allclose(
        converged, reference_kmeans_step(points, converged), rtol=0, atol=1e-9
    )


def test_current_model_is_retained_without_training_data(spark):
    evaluation = evaluate_challenger(
        create_pickups_df(spark, [(10.0, 10.0)]), TWO_CENTERS, NOON
    )
    assert not evaluation.candidate_wins
    assert collect_row_counts(evaluation.scores.select("model", "chosen")) == {
        ("current", True): 2
    }


def assert_silhouettes(actual: pd.DataFrame, pickups: pd.DataFrame) -> None:
    points = get_coordinates(pickups)
    cids = sorted(set(pickups.cid))
    membership = np.array([pickups.cid == cid for cid in cids])
    cluster_indices = np.searchsorted(cids, pickups.cid)
    sq_dist_sums = np.array(
        [
            np.bincount(cluster_indices, ((points - point) ** 2).sum(axis=1))
            for point in points
        ]
    )
    sizes = membership.sum(axis=1)
    is_member = membership.T
    intra_dist = sq_dist_sums[is_member] / np.maximum(is_member @ sizes - 1, 1)
    inter_dist = np.where(is_member, np.inf, sq_dist_sums / sizes).min(axis=1)
    scores = np.where(
        is_member @ sizes > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )

    actual = actual.sort_values("cid")
    assert actual[["cid", "pickups"]].to_numpy().T.tolist() == [cids, sizes.tolist()]
    np.testing.assert_allclose(
        actual.silhouette, membership @ scores / sizes, atol=1e-9
    )


@parametrize_datasets
def test_silhouette_scores_match_pairwise_reference(spark, folder):
    scores = model_fit.cluster_silhouette(spark, folder)
    assert_silhouettes(scores.toPandas(), load_valid_pickups(folder))


def test_silhouette_scores_with_a_thousand_clusters(spark, small_folder):
    dataset = Dataset(spark, small_folder)
    pickups = load_valid_pickups(small_folder)
    assignments, _ = find_nearest_centers(
        get_coordinates(pickups), dataset.fine_model().points
    )
    scores = compute_silhouette_scores(dataset.pickups(), dataset.fine_model())
    assert_silhouettes(
        scores.toPandas(),
        pickups.assign(cid=np.take(dataset.fine_model().cids, assignments)),
    )


def find_min_mean_distance(points: np.ndarray) -> float:
    """Minimize mean distance by coarse-to-fine grid search, safe as the objective is convex."""
    best = points.mean(axis=0)
    radius = np.ptp(points, axis=0).max()
    grid_offsets = (
        np.array([(dlat, dlon) for dlat in range(-4, 5) for dlon in range(-4, 5)]) / 4
    )
    for _ in range(40):
        candidates = best + radius * grid_offsets
        mean_distances = np.linalg.norm(points[:, None] - candidates, axis=2).mean(
            axis=0
        )
        best = candidates[mean_distances.argmin()]
        radius = radius * 0.6
    return mean_distances.min()


def assert_median(median, points: np.ndarray) -> None:
    expected_distance = np.linalg.norm(
        points - (median.mlat, median.mlon), axis=1
    ).mean()
    assert median.pickups == len(points)
    assert median.mean_distance == pytest.approx(expected_distance, abs=1e-12)
    assert median.mean_distance <= 1.001 * find_min_mean_distance(points)


@parametrize_datasets
def test_geometric_medians_are_within_tolerance_of_optimum(spark, folder):
    clusters = dict(iter(load_valid_pickups(folder).groupby("cid")))
    medians = geography.cluster_geometric_medians(spark, folder).collect()
    assert [median.cid for median in medians] == sorted(clusters)
    for median in medians:
        assert_median(median, get_coordinates(clusters[median.cid]))


def test_geometric_medians_of_degenerate_clusters(spark):
    shapes = [
        [(0.1, 0.1)] * 7,
        [(0.0, 0.0)] * 501 + [(1.0, 1.0)] * 499,
        [(0.0, 0.0)] * 50 + [(1.0, 0.0)] * 50,
        [(0.0, 0.0)] * 99 + [(1.0, 0.1), (1.0, -0.1)] * 50,
        [(0.0, 1e-6 * step) for step in range(100)] + [(4.0, 4.0)],
    ]
    clusters = [np.array(shape) + (0, 20 * i) for i, shape in enumerate(shapes)]
    model = ClusterModel.from_points((2, 20 * i + 1) for i in range(len(shapes)))
    medians = geometric_medians(
        create_pickups_df(spark, np.concatenate(clusters)), model
    ).collect()
    for median, points in zip(medians, clusters, strict=True):
        assert_median(median, points)


def normal_density(points: np.ndarray, mean, covariance) -> np.ndarray:
    offsets = points - mean
    mahalanobis_sq = np.einsum(
        "ij,jk,ik->i", offsets, np.linalg.inv(covariance), offsets
    )
    return np.exp(-mahalanobis_sq / 2) / (
        2 * np.pi * np.sqrt(np.linalg.det(covariance))
    )


def assert_valid_mixture(zones: pd.DataFrame, points: np.ndarray) -> None:
    assert zones.zone_id.tolist() == list(range(10))
    assert (zones.weight >= 0).all() and zones.weight.sum() == pytest.approx(1)
    assert (zones.var_lat > 0).all() and (
        zones.var_lat * zones.var_lon > zones["cov"] ** 2
    ).all()
    np.testing.assert_allclose(
        zones.weight @ zones[["mean_lat", "mean_lon"]], points.mean(axis=0)
    )


def test_mixture_has_higher_log_likelihood_than_single_gaussian(spark, medium_folder):
    points = get_coordinates(load_valid_pickups(medium_folder))
    zones = training.gaussian_mixture_zones(spark, medium_folder).toPandas()
    assert_valid_mixture(zones, points)
    mixture_density = sum(
        weight * normal_density(points, (lat, lon), [[var_lat, cov], [cov, var_lon]])
        for _, weight, lat, lon, var_lat, var_lon, cov in zones.to_numpy()
    )
    baseline_density = normal_density(
        points, points.mean(axis=0), np.cov(points.T, bias=True)
    )
    assert np.log(mixture_density).mean() >= np.log(baseline_density).mean() + 0.5


@pytest.mark.parametrize(
    "points", [[(40.0, -74.0)] * 5, [(i, 2.0 * i) for i in range(30)]]
)
def test_mixture_is_nonsingular_for_identical_or_collinear_points(spark, points):
    zones = fit_zones(
        aggregate_weighted_locations(create_pickups_df(spark, points))
    ).toPandas()
    assert_valid_mixture(zones, np.array(points))


@pytest.mark.parametrize("folder", ["small_folder", "medium_folder"], indirect=True)
def test_segments_group_bases_with_similar_territories(spark, folder):
    pickups = load_valid_pickups(folder)
    counts = pd.crosstab(pickups.base, pickups.cid).loc[
        lambda pdf: pdf.sum(axis=1) >= 20
    ]
    segments = (
        demand.segment_bases_by_territory(spark, folder).toPandas().set_index("base")
    )
    assert segments.pickups.to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments.segment) == set(range(5))
    profiles = counts.div(counts.sum(axis=1), axis=0)
    within_segment_sse = sum(
        sum_squared_deviations(group.to_numpy())
        for _, group in profiles.groupby(segments.segment)
    )
    assert within_segment_sse <= 0.8 * sum_squared_deviations(profiles.to_numpy())


@pytest.mark.parametrize("folder", ["small_folder", "medium_folder"], indirect=True)
def test_forecast_outperforms_previous_week_baseline(spark, folder):
    pickups = load_valid_pickups(folder)
    counts = pickups.groupby(["cid", pickups.dt.dt.floor("h")]).size().to_dict()
    forecast = demand.forecast_hourly_demand(spark, folder).toPandas()
    hours = pd.date_range(demand.FORECAST_START, periods=168, freq="h")
    assert sorted(
        forecast.drop(columns="predicted").itertuples(index=False, name=None)
    ) == [
        (
            cid,
            hour,
            counts.get((cid, hour), 0),
            counts.get((cid, hour - timedelta(weeks=1)), 0),
        )
        for cid in range(10)
        for hour in hours
    ]
    assert (forecast.predicted >= 0).all()
    errors = (
        forecast[["predicted", "baseline"]].sub(forecast.actual, axis=0).abs().sum()
    )
    assert errors.predicted < errors.baseline


def test_forecast_has_no_data_leakage_from_target_week(spark, small_folder):
    dataset = Dataset(spark, small_folder)
    start = datetime(2025, 2, 17)
    history = dataset.pickups().where("dt < TIMESTAMP_NTZ '2025-02-17'")
    history_forecast, full_forecast = (
        forecast_week(df, dataset.model(), start) for df in (history, dataset.pickups())
    )
    assert collect_row_counts(history_forecast.drop("actual")) == collect_row_counts(
        full_forecast.drop("actual")
    )
    # Only two weeks of history exist; the empty weeks before them must not lower the forecast.
    predicted_total = sum(row.predicted for row in history_forecast.collect())
    last_two_weeks = label(history, dataset.model()).where(
        "dt >= TIMESTAMP_NTZ '2025-02-03'"
    )
    assert predicted_total == pytest.approx(last_two_weeks.count() / 2)


def test_forecast_downweights_old_and_sparse_weeks_without_dropping_them(spark):
    def predict_total(pickups_by_age: dict[int, int]) -> float:
        timestamps = [
            NOON - timedelta(weeks=age) for age in Counter(pickups_by_age).elements()
        ]
        pickups = create_local_df(
            spark, [(dt, 40.0, -74.0, None) for dt in timestamps], PICKUP_SCHEMA
        )
        return sum(
            row.predicted for row in forecast_week(pickups, TWO_CENTERS, NOON).collect()
        )

    assert predict_total({1: 10, 8: 20}) == pytest.approx(15)
    assert predict_total({1: 10, 16: 16}) == pytest.approx(12)
    assert 99.8 < predict_total({1: 100, 2: 10}) < 99.9
    assert predict_total({1: 10, 2: 11, 3: 13, 4: 20}) == pytest.approx(12)
