"""Test spatial searches against brute-force SQL that compares every pair of points."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.operators import density, sites, zones
from kerbside.operators.components import find_component_roots
from kerbside.queries.hotspots import DENSITY_CLUSTERS_SQL
from kerbside.queries.sites import NEAREST_SITE_FOR_UNKNOWN_SQL
from kerbside.sources.tables import read_table, read_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_violations_at


def generate_scattered_points(seed, count, spread):
    """Generate points around a mid-latitude location, the antimeridian and the North Pole."""
    rng = random.Random(seed)
    points = []
    for _ in range(count):
        lat_offset = rng.gauss(0, spread)
        lon_offset = rng.gauss(0, spread)
        points.append((45 + lat_offset, 7 + lon_offset))
        points.append((lat_offset, lon_offset % 360 - 180))
        points.append((90 - abs(lat_offset), rng.uniform(-180, 180)))
    return points


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_component_root_is_smallest_connected_node(edges):
    expected = list(range(30))
    for source, target in edges:
        low, high = sorted((expected[source], expected[target]))
        expected = [low if label == high else label for label in expected]
    assert find_component_roots(30, *np.array(edges).T).tolist() == expected


def test_zones_have_no_length_limit(frame):
    diagonal = [
        (step / 1_000, -step / 1_000) for step in range(-5_000, 5_000) if step != 4_000
    ]
    zones_df = zones.violation_zones(
        frame(make_violations_at(diagonal)), min_violations=1
    )
    assert_same_rows(
        zones_df.select("zone_cell", "zone_size").distinct(),
        [("-5.0_5.0", 9_000), ("4.001_-4.001", 999)],
    )


@pytest.mark.parametrize("crowd", [1, 64])
def test_density_clusters_are_independent_of_dense_cell_threshold(
    spark, make_tables, crowd
):
    points = (
        generate_scattered_points(1, 150, spread=0.0015)
        + generate_scattered_points(2, 120, spread=0.0007) * 10
    )
    tables = make_tables(violations=make_violations_at(points))
    clusters_df = density.density_clusters(
        read_table(spark, tables, "violations"), crowd=crowd
    )
    assert_matches_sql(clusters_df, tables, DENSITY_CLUSTERS_SQL)


@pytest.mark.parametrize(("degrees_apart", "clusters"), [(0.000449, 1), (0.000450, 2)])
def test_dense_clusters_merge_only_within_radius(frame, degrees_apart, clusters):
    south = [(-step * 1e-7, step % 7 * 1e-7) for step in range(300)]
    north = [(degrees_apart - latitude, longitude) for latitude, longitude in south]
    clusters_df = density.density_clusters(frame(make_violations_at(south + north)))
    assert (
        clusters_df.select("cluster_latitude", "cluster_longitude").distinct().count()
        == clusters
    )


@pytest.mark.parametrize("crowd", [2, 64])
def test_nearest_sites_are_independent_of_dense_cell_threshold(
    spark, make_tables, crowd
):
    site_points = [
        *generate_scattered_points(3, 30, spread=0.004),
        (-30.0, 0.001),
        (-30.0, -0.001),
        (-30.0, 0.001),
    ]
    unknown_location_rows = make_violations_at(
        [*generate_scattered_points(4, 60, spread=0.008), (-30.0, 0.0), (-30.0, 0.0)]
    )
    tables = make_tables(
        violations=[row | {"location": "Unknown"} for row in unknown_location_rows],
        sites=[
            row | {"location": f"site {index}"}
            for index, row in enumerate(make_violations_at(site_points))
        ],
    )
    violations_df, sites_df = read_tables(spark, tables, "violations", "sites")
    nearest_df = sites.nearest_site_for_unknown(violations_df, sites_df, crowd=crowd)
    assert_matches_sql(nearest_df, tables, NEAREST_SITE_FOR_UNKNOWN_SQL)


def test_coordinates_are_flagged_as_swapped_only_if_swap_matches_site(frame):
    points = [
        (10.0, 120.0),
        (120.0, 10.001),
        (120.0, 50.0),
        (50.0, 50.0),
        (0.0, 0.0),
        (None, 1.0),
    ]
    faults_df = sites.coordinate_faults(
        frame(make_violations_at(points)),
        frame(make_violations_at(points[:1]), "sites"),
    )
    assert_same_rows(
        faults_df,
        [
            ("Mill Road", fault, 1)
            for fault in ("swapped", "out_of_range", "zero", "missing")
        ],
    )
