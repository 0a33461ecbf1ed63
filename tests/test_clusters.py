"""Validate k-means results by reassigning every row to its nearest centroid."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbside.models import geo_clusters, many_kmeans, rhythm
from kerbside.operators.counts import count_by
from kerbside.queries import models, shared_sql
from kerbside.schema import POINT_COLUMNS
from kerbside.sources.workspace import checkpoint
from tests.compare import assert_same_rows, run_sql
from tests.rows import timestamp_at, make_violations_at, read_rows, make_violation

TOWN_CENTRES = [(10.0, 20.0), (11.0, 20.0), (10.0, 23.0), (-40.0, 100.0), (60.0, -5.0)]


def generate_clustered_points(sizes):
    rng = np.random.default_rng(1)
    blobs = [
        rng.normal(centre, 0.01, (size, 2))
        for centre, size in zip(TOWN_CENTRES, sizes, strict=True)
    ]
    return np.concatenate(blobs).round(3).tolist()


def get_finite_points(rows):
    points = pd.DataFrame(rows)[["latitude", "longitude"]].to_numpy(float)
    return points[np.isfinite(points).all(axis=1)]


def squared_distances(points, centroids):
    return np.square(np.asarray(points)[:, None] - np.asarray(centroids)).sum(axis=2)


def group_by_key(df, key):
    groups = defaultdict(list)
    for row in df.collect():
        groups[row[key]].append(row)
    return groups


def assert_converged_and_get_cost(points, clusters, k):
    """Assert that the clusters are a converged k-means solution and return its cost."""
    cluster_ids = {cluster.prediction for cluster in clusters}
    assert len(cluster_ids) == len(clusters) == min(k, len(np.unique(points, axis=0)))
    assert cluster_ids <= set(range(k))

    centroids = [
        (cluster.centre_latitude, cluster.centre_longitude) for cluster in clusters
    ]
    distances = squared_distances(points, centroids)
    cluster_points = [
        points[distances.argmin(axis=1) == index] for index in range(len(clusters))
    ]
    assert [cluster.violation_count for cluster in clusters] == list(
        map(len, cluster_points)
    )

    cost = distances.min(axis=1).sum()
    assert (
        sum(len(members) * members.var(axis=0).sum() for members in cluster_points)
        >= 0.99 * cost - 1e-18
    )
    return cost


@pytest.fixture
def density(frame):
    return lambda rows: geo_clusters.cluster_density(frame(rows)).collect()


def test_cluster_density(spark, tables):
    clusters = models.kmeans_cluster_density(spark, tables).collect()
    assert_converged_and_get_cost(get_finite_points(read_rows(tables)), clusters, 5)


def test_well_separated_clusters_are_returned_largest_first(density):
    clusters = density(
        make_violations_at(generate_clustered_points([30, 40, 50, 60, 70]))
    )
    assert [cluster.violation_count for cluster in clusters] == [70, 60, 50, 40, 30]


def test_cluster_count_is_capped_at_distinct_point_count(density):
    rows = make_violations_at(TOWN_CENTRES[:3] * 2)
    assert_converged_and_get_cost(get_finite_points(rows), density(rows), 5)


def test_returns_no_clusters_with_fewer_than_k_finite_rows(density):
    assert (
        density(
            make_violations_at(
                [*TOWN_CENTRES[:4], (math.nan, 1.0), (math.inf, 1.0), (None, 1.0)]
            )
        )
        == []
    )


def test_extreme_outliers_do_not_cause_empty_clusters(density):
    rows = make_violations_at(
        [*generate_clustered_points([20] * 5), (1e10, 0.0), (1e30, 0.0), (1e60, 0.0)]
    )
    assert_converged_and_get_cost(get_finite_points(rows), density(rows), 5)


@pytest.mark.parametrize(
    "absurd", [[(1e200, 0.0)], [(1.7e308, 1.7e308), (1.7e308, 1.7e308), (-1e300, 0.0)]]
)
def test_overflowing_coordinates_preserve_cluster_and_row_counts(frame, absurd):
    df = frame(make_violations_at([*generate_clustered_points([20] * 5), *absurd]))
    for fit in (geo_clusters.cluster_density, geo_clusters.clusters_by_type):
        sizes = [cluster.violation_count for cluster in fit(df).collect()]
        assert len(sizes) == 5 and sum(sizes) == 100 + len(absurd) and min(sizes) == 1


@pytest.mark.parametrize("spread", [0.02, 0.00002])
def test_converges_on_closely_spaced_points(density, spread):
    rows = make_violations_at(
        np.random.default_rng(3).uniform(10, 10 + spread, (300, 2)).tolist()
    )
    assert_converged_and_get_cost(get_finite_points(rows), density(rows), 5)


def test_clusters_are_independent_of_row_order(density):
    rows = make_violations_at(np.random.default_rng(2).uniform(0, 1, (300, 2)).tolist())
    assert density(rows) == density(rows[::-1])


def test_new_records_are_assigned_to_nearest_fitted_centroid(spark, odd_tables):
    clusters_pdf = (
        models.kmeans_cluster_density(spark, odd_tables)
        .toPandas()
        .set_index("prediction")
    )
    scored_df = models.kmeans_score_new_violations(spark, odd_tables)
    expected_sql = f"""
        SELECT DISTINCT record_id, violation_id, latitude, longitude FROM {shared_sql.DELIVERIES}
        WHERE isfinite(latitude) AND isfinite(longitude)"""
    assert_same_rows(
        scored_df.select(scored_df.columns[:4]), run_sql(odd_tables, expected_sql)
    )

    scored_pdf = scored_df.toPandas()
    centroid_cols = ["centre_latitude", "centre_longitude"]
    assert (
        scored_pdf[centroid_cols].to_numpy()
        == clusters_pdf.loc[scored_pdf.prediction, centroid_cols].to_numpy()
    ).all()
    min_distances = np.sqrt(
        squared_distances(
            get_finite_points(scored_pdf), clusters_pdf[centroid_cols]
        ).min(axis=1)
    )
    assert scored_pdf.centre_distance.to_numpy() == pytest.approx(min_distances)
    offsets = get_finite_points(scored_pdf) - scored_pdf[centroid_cols].to_numpy()
    assert np.hypot(*offsets.T) == pytest.approx(min_distances)


def test_k_sweep(spark, tables):
    points = get_finite_points(read_rows(tables))
    clusters_by_k = group_by_key(models.kmeans_k_sweep(spark, tables), "k")
    assert sorted(clusters_by_k) == list(range(2, 9))
    for k, clusters in clusters_by_k.items():
        cost = assert_converged_and_get_cost(points, clusters, k)
        assert [cluster.total_cost for cluster in clusters] == pytest.approx([cost] * k)


def test_clusters_by_type(spark, tables, as_if_large):
    rows_by_type = read_rows(tables).groupby("violation_type")
    points = {name: get_finite_points(rows) for name, rows in rows_by_type}
    clusters_by_type = group_by_key(
        models.kmeans_by_type(spark, tables), "violation_type"
    )
    assert set(clusters_by_type) == {name for name in points if len(points[name]) >= 5}
    for name, clusters in clusters_by_type.items():
        assert_converged_and_get_cost(points[name], clusters, 5)
        assert {cluster.type_violations for cluster in clusters} == {len(points[name])}


def test_k_sweep_caps_k_at_row_count(frame):
    clusters_by_k = group_by_key(
        geo_clusters.k_sweep(
            frame(make_violations_at([*TOWN_CENTRES[:3], TOWN_CENTRES[0]]))
        ),
        "k",
    )
    assert {k: len(clusters) for k, clusters in clusters_by_k.items()} == {
        2: 2,
        3: 3,
        4: 3,
    }


def test_empty_cluster_centroids_are_reinitialised(spark, frame):
    rows = make_violations_at(generate_clustered_points([20] * 5))
    points_df = checkpoint(
        count_by(frame(rows), F.lit("").alias("group"), *POINT_COLUMNS)
    )
    distant_centroids_sql = (
        "transform(array(0D, 1e3, 2e3), x -> struct(x AS latitude, x AS longitude))"
    )
    initial_df = spark.range(1).selectExpr(
        "'' AS group", "3 AS k", f"{distant_centroids_sql} AS centres"
    )
    assert_converged_and_get_cost(
        get_finite_points(rows),
        many_kmeans.refine_centres(points_df, initial_df, 3).collect(),
        3,
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        many_kmeans.refine_centres(points_df, initial_df, 3, max_passes=1)


def test_time_of_day_profile_clusters(spark, tables):
    violations_pdf = read_rows(tables).query("location != 'Unknown'")
    window_counts = pd.crosstab(
        violations_pdf.location, violations_pdf.timestamp.dt.hour // 3
    )
    totals = window_counts.sum(axis=1)
    result_pdf = (
        models.location_rhythm_clusters(spark, tables).toPandas().set_index("location")
    )
    assert result_pdf.total_violations.to_dict() == totals[totals >= 50].to_dict()

    profiles = window_counts.div(totals, axis=0).loc[result_pdf.index]
    centroids = profiles.groupby(result_pdf.prediction).mean()
    assert len(centroids) == min(5, len(profiles.drop_duplicates()))
    assigned_distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[result_pdf.prediction].to_numpy(), axis=1
    )
    assert result_pdf.profile_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (
        squared_distances(profiles, centroids).min(axis=1).sum()
        >= 0.99 * np.square(assigned_distances).sum()
    )


def test_locations_cluster_by_time_of_day_profile_not_volume(frame):
    hours = {
        "day": [8] * 5,
        "busy day": [8] * 90 + [2],
        "night": [2] * 6,
        "busy night": [2] * 80,
    }
    rows = [
        make_violation(location=name, timestamp=timestamp_at(hours=h))
        for name in hours
        for h in hours[name]
    ]
    result_pdf = rhythm.location_rhythm_clusters(
        frame(rows), 2, min_violations=5
    ).toPandas()
    groups = result_pdf.groupby("prediction").location.apply(sorted)
    assert sorted(groups) == [["busy day", "day"], ["busy night", "night"]]
