"""Test distance-based clustering against a brute-force pairwise reference."""

import math
import random

import numpy as np
import pytest

from gridlens.operators import clusters
from gridlens.operators.clusters import distance_clusters
from gridlens.operators.components import EDGE_SCHEMA, connected_components
from gridlens.plans.stations import station_distance_clusters, station_tile_clusters
from tests.support import (
    to_sorted_pandas,
    assert_rows,
    run_sql_definition,
    make_dataframe,
    collect_sorted_rows,
    get_sample_dir,
    shuffle_reads,
    write_tables,
)

SCHEMA = "id long, latitude double, longitude double"
DEGREES_PER_KM = math.degrees(1 / 6371.0088)


def to_unit_vectors(latitude, longitude):
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def assert_equals_brute_force(clusters_df, positions, within_km=3.0):
    """Assert that cluster IDs, sizes and centroids match brute force, and return the cluster count."""
    ids, latitude, longitude = map(np.array, zip(*sorted(positions), strict=True))
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    labels = np.full(len(ids), -1)
    for start in range(len(ids)):
        queue = [start] if labels[start] < 0 else []
        for i in queue:
            haversine = (
                np.sin((lat - lat[i]) / 2) ** 2
                + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
            )
            neighbours = np.flatnonzero(
                (2 * 6371.0088 * np.arcsin(np.sqrt(haversine.clip(0, 1))) <= within_km)
                & (labels < 0)
            )
            labels[neighbours] = start
            queue.extend(neighbours)

    actual_pdf = to_sorted_pandas(
        clusters_df.toDF("id", "cluster_id", "n", "latitude", "longitude"), "id"
    )
    assert list(actual_pdf.id) == list(ids) and list(actual_pdf.cluster_id) == list(
        ids[labels]
    )
    assert list(actual_pdf.n) == list(np.bincount(labels)[labels])
    vector_sums = np.column_stack(
        [
            np.bincount(labels, axis)[labels]
            for axis in to_unit_vectors(latitude, longitude).T
        ]
    )
    centroids = vector_sums / np.linalg.norm(vector_sums, axis=1, keepdims=True)
    assert (
        np.abs(
            to_unit_vectors(actual_pdf.latitude, actual_pdf.longitude) - centroids
        ).max()
        < 1e-9
    )
    return len(set(labels))


def assign_point_ids(rng, points):
    ids = rng.sample(range(-50, 10 * len(points)), len(points))
    return [
        (point_id, lat, (lon + 180) % 360 - 180)
        for point_id, (lat, lon) in zip(ids, points, strict=True)
    ]


def test_sample_and_edge_case_station_clusters_match_brute_force(spark, odd_dir):
    for data_dir in (get_sample_dir("sf0.01"), odd_dir):
        stations_pdf = run_sql_definition("mappable_stations", data_dir)[
            ["station_id", "latitude", "longitude"]
        ]
        assert_equals_brute_force(
            station_distance_clusters(spark, data_dir),
            list(stations_pdf.itertuples(index=False)),
        )


def test_clusters_span_tile_boundaries_antimeridian_and_pole(spark, tmp_path):
    points = [
        (0.001, 0.001),
        (-0.001, -0.001),
        (0.0, 179.99),
        (0.0, -179.99),
        (89.99, 10.0),
        (89.99, -170.0),
    ]
    points += [
        (50.0, 8.0),
        (50 + 2.999 * DEGREES_PER_KM, 8.0),
        (50 + 6 * DEGREES_PER_KM, 8.0),
    ]
    data_dir = write_tables(
        tmp_path,
        stations=[(n, "US", (None, None, *point)) for n, point in enumerate(points)],
    )
    assert station_tile_clusters(spark, data_dir).where("zoom = 12").count() >= 7

    clusters_df = station_distance_clusters(spark, data_dir)
    assert [row[1:3] for row in collect_sorted_rows(clusters_df)] == [(0, 2)] * 2 + [
        (2, 2)
    ] * 2 + [(4, 2)] * 2 + [(6, 2)] * 2 + [(8, 1)]
    centroids_df = clusters_df.where("station_id IN (0, 2)").selectExpr(
        "station_id", "centre_latitude", "abs(centre_longitude)"
    )
    assert_rows(centroids_df, [(0, 0.0, 0.0), (2, 0.0, 180.0)])


@pytest.mark.parametrize("within_km", [3.0, 400.0])
def test_subdivides_cells_unresolved_by_representative_points(
    spark, monkeypatch, within_km
):
    monkeypatch.setattr(clusters, "WITNESSES", 2)
    rng = random.Random(4)
    radius_deg = within_km * DEGREES_PER_KM
    centres = [
        (rng.uniform(-9, 9) * radius_deg, 180 + rng.uniform(-9, 9) * radius_deg)
        for _ in range(110)
    ]
    points = [
        [rng.gauss(degrees, radius_deg / 12) for degrees in centre]
        for centre in centres
        for _ in range(9)
    ]
    positions = assign_point_ids(rng, points + points[:50])
    clusters_df = distance_clusters(
        make_dataframe(spark, positions, SCHEMA), "id", within_km
    )
    assert 10 < assert_equals_brute_force(clusters_df, positions, within_km) < 100


@pytest.mark.usefixtures("small_pieces")
def test_dense_regions_are_split_across_tasks_and_merged_by_single_close_pair(
    spark, limit_tasks, tmp_path
):
    limit_tasks(128)
    rng = random.Random(5)
    dense_points = [
        (
            rng.uniform(0, 0.4) * DEGREES_PER_KM,
            (rng.uniform(0, 0.4) + 3.45 * (n % 2)) * DEGREES_PER_KM,
        )
        for n in range(4000)
    ]
    positions = assign_point_ids(
        rng,
        [*dense_points, (0.0, 0.43 * DEGREES_PER_KM), (0.0, 3.429 * DEGREES_PER_KM)],
    )
    with shuffle_reads(spark, tmp_path, "Total Records Read") as reads_by_stage:
        assert (
            assert_equals_brute_force(
                distance_clusters(make_dataframe(spark, positions, SCHEMA), "id", 3),
                positions,
            )
            == 1
        )
    assert max(map(max, reads_by_stage.values())) < 0.4 * len(positions)


@pytest.mark.usefixtures("small_pieces")
def test_chain_spanning_batches_forms_one_connected_component(spark):
    nodes = random.Random(6).sample(range(1000), 120)
    edges = [
        *zip(nodes, nodes[1:], strict=False),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    expected = [(node, min(nodes)) for node in sorted(nodes)[1:]] + [(2001, 2000)]
    assert (
        collect_sorted_rows(
            connected_components(make_dataframe(spark, edges, EDGE_SCHEMA))
        )
        == expected
    )
