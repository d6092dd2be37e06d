"""Exact k-nearest-neighbour search and radius counts over stations, without a cross join.

Stations are partitioned into *cells* of about equal count, so dense areas have many small cells and
sparse areas a few large ones. Only the cells' bounding boxes are sent to every task. They are used to
prune the search for each query point (a *place*) to a few candidate cells. A cogroup then pairs each
cell's stations with bounded groups of query points.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gridlens.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from gridlens.functions.numbers import hash_sample_predicate
from gridlens.operators.arrow import (
    Columns,
    Rows,
    map_cogroups,
    map_rows,
    column_to_numpy,
)
from gridlens.operators.boxes import BoundingBoxes, Pairs
from gridlens.operators.ordered import top_n_per_key
from gridlens.runtime import materialize, spread, task_rows

POSITION = ("latitude", "longitude")
# Caps the number of bounding boxes and the sample used to fit the cells. Beyond it, cells grow instead.
MAX_CELLS = 65_536

_AXES = ("x", "y", "z")
_SAMPLES_PER_CELL = 16
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class StationIndex:
    """Spatial index of stations partitioned into cells, for searches of up to ``k`` neighbours.

    ``spots`` has one row per distinct position, with the number of stations there and the ``k``
    lowest of their ids. Ties go to the lower id, so the others can never be among the nearest.
    ``directory`` holds the bounding box of each of the ``cells``.
    """

    spots: DataFrame
    cells: np.ndarray
    directory: BoundingBoxes
    k: int

    @classmethod
    def build(cls, stations: DataFrame, k: int) -> StationIndex:
        """Index stations that have a ``station_id`` and a valid position."""
        counts = stations.groupBy(*POSITION).agg(count("*").alias("n_stations"))
        lowest_ids = top_n_per_key(
            stations.select("station_id", *POSITION),
            POSITION,
            ["station_id"],
            k,
            "_rank",
        )
        ids = lowest_ids.groupBy(*POSITION).agg(
            collect_list("station_id").alias("station_ids")
        )
        spots = ids.join(counts, list(POSITION)).withColumns(unit_vector())

        assign = partial(_assign_cells, planes=_fit_split_planes(stations))
        spots = materialize(
            map_rows(spots, spots.columns, assign, "cell int", _ROWS_PER_BATCH)
        )
        bounds = (
            spots.groupBy("cell")
            .agg(
                F.sum("n_stations").alias("n_stations"),
                *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
                *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
            )
            .toArrow()
        )
        boxes = BoundingBoxes(
            _to_points(bounds, "low_"),
            _to_points(bounds, "high_"),
            column_to_numpy(bounds, "n_stations"),
        )
        return cls(spots, column_to_numpy(bounds, "cell"), boxes, k)

    def nearest(self, places: DataFrame, within_km: float = math.inf) -> DataFrame:
        """Return each ``place_id``'s ``k`` nearest stations: ``nearness``, ``station_id`` and ``distance_km``.

        ``nearness`` is a 1-based rank, with ties going to the lower id. ``latitude`` and ``longitude``
        in the result are the station's.
        """
        cells = self.cells
        boxes = self.directory
        k = self.k

        def select_cells(batch: pa.RecordBatch) -> Columns:
            pairs, radii = boxes.near(
                _to_points(batch), k, np.full(batch.num_rows, _chord_length(within_km))
            )
            return {"cells": _cell_lists(pairs, cells, batch.num_rows), "reach": radii}

        def search_cell(queries: pa.Table, spots: pa.Table) -> Columns:
            (query_idx, spot_idx), _ = _as_boxes(spots).near(
                _to_points(queries), k, column_to_numpy(queries, "reach")
            )
            return {
                "place_id": queries["place_id"].take(query_idx),
                **{f"from_{name}": queries[name].take(query_idx) for name in POSITION},
                **{
                    name: spots[name].take(spot_idx)
                    for name in (*POSITION, "station_ids")
                },
            }

        matches = self._visit(
            _route_to_cells(places, select_cells, "reach double"),
            search_cell,
            "place_id long, from_latitude double, from_longitude double, "
            "latitude double, longitude double, station_ids array<long>",
        )
        distance = distance_km("from_latitude", "from_longitude", *POSITION).alias(
            "distance_km"
        )
        candidates = matches.select(
            "place_id", *POSITION, distance, explode("station_ids").alias("station_id")
        )
        ranked = top_n_per_key(
            candidates, ["place_id"], ["distance_km", "station_id"], k, "nearness"
        )
        within_radius = ranked.filter(col("distance_km") <= within_km)
        return within_radius.select(
            "place_id", "nearness", "station_id", "distance_km", *POSITION
        )

    def count_within(self, places: DataFrame, radius_km: float) -> DataFrame:
        """Count the stations at most ``radius_km`` from each ``place_id``, as ``n_in_reach``.

        Cells fully inside the radius use the counts in ``directory``; only cells on the boundary are searched.
        """
        cells = self.cells
        boxes = self.directory
        chord_radius = _chord_length(radius_km)

        def select_cells(batch: pa.RecordBatch) -> Columns:
            pairs, counts = boxes.around(_to_points(batch), chord_radius)
            return {
                "cells": _cell_lists(pairs, cells, batch.num_rows),
                "n_in_reach": counts,
            }

        def count_in_cell(queries: pa.Table, spots: pa.Table) -> Columns:
            _, counts = _as_boxes(spots).around(_to_points(queries), chord_radius)
            return {"place_id": queries["place_id"], "n_in_reach": counts}

        routed = _route_to_cells(places, select_cells, "n_in_reach long")
        boundary_counts = self._visit(
            routed, count_in_cell, "place_id long, n_in_reach long"
        )
        partial_counts = routed.select("place_id", "n_in_reach").unionByName(
            boundary_counts
        )
        return partial_counts.groupBy("place_id").agg(
            F.sum("n_in_reach").alias("n_in_reach")
        )

    def _visit(
        self,
        routed: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup each cell's queries and stations and apply ``func``. Hot cells are salted and replicated."""
        exploded = routed.withColumn("cell", explode("cells")).drop("cells")
        rows_per_replica = max(task_rows(routed.sparkSession) // 4, 1)
        copies = broadcast(
            exploded.groupBy("cell").agg(
                ceil(count("*") / rows_per_replica).alias("copies")
            )
        )
        queries = exploded.join(copies, "cell").withColumn(
            "copy", pmod(xxhash64("place_id"), "copies")
        )
        spots = self.spots.join(copies, "cell").withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )
        return map_cogroups(queries, spots, ["cell", "copy"], func, schema).drop(
            "cell", "copy"
        )


def _route_to_cells(
    places: DataFrame, selector: Callable[[pa.RecordBatch], Columns], extra_schema: str
) -> DataFrame:
    points = spread(places.select("place_id", *POSITION), "place_id").withColumns(
        unit_vector()
    )
    return materialize(
        map_rows(
            points,
            points.columns,
            selector,
            f"cells array<int>, {extra_schema}",
            _ROWS_PER_BATCH,
        )
    )


def _chord_length(km: float) -> float:
    return (
        2 * math.sin(km / EARTH_RADIUS_KM / 2)
        if km < math.pi * EARTH_RADIUS_KM
        else math.inf
    )


def _to_points(rows: Rows, prefix: str = "") -> np.ndarray:
    return np.column_stack([column_to_numpy(rows, prefix + axis) for axis in _AXES])


def _as_boxes(spots: pa.Table) -> BoundingBoxes:
    positions = _to_points(spots)
    return BoundingBoxes(positions, positions, column_to_numpy(spots, "n_stations"))


def _cell_lists(pairs: Pairs, cells: np.ndarray, n_places: int) -> pa.Array:
    place_idx, box_idx = pairs
    return pa.ListArray.from_arrays(
        np.searchsorted(place_idx, np.arange(n_places + 1)).astype(np.int32),
        cells[box_idx],
    )


def _fit_split_planes(stations: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit a k-d tree to a sample, splitting each node at the median of its widest axis.

    Node ``i`` has children ``2i`` and ``2i + 1``.
    """
    n_stations = stations.count()
    rows_per_cell = max(task_rows(stations.sparkSession) // 256, 4)
    n_cells = min(2 ** (n_stations // rows_per_cell).bit_length(), MAX_CELLS)
    is_sampled = hash_sample_predicate(
        math.ceil(n_stations / (n_cells * _SAMPLES_PER_CELL)), *POSITION
    )
    sample = (
        stations.filter(is_sampled)
        .select(*POSITION)
        .distinct()
        .withColumns(unit_vector())
    )

    axes = np.zeros(n_cells, dtype=int)
    thresholds = np.full(n_cells, np.inf)
    node_points = {1: _to_points(sample.toArrow())}
    for node in range(1, n_cells):
        points = node_points.pop(node)
        if len(points):
            axes[node] = np.ptp(points, axis=0).argmax()
            thresholds[node] = np.median(points[:, axes[node]])
        is_right = points[:, axes[node]] > thresholds[node]
        node_points[2 * node], node_points[2 * node + 1] = (
            points[~is_right],
            points[is_right],
        )
    return axes, thresholds


def _assign_cells(
    spots: pa.RecordBatch, planes: tuple[np.ndarray, np.ndarray]
) -> Columns:
    axes, thresholds = planes
    points = _to_points(spots)
    node = np.ones(spots.num_rows, dtype=int)
    while node[0] < len(axes):
        node = 2 * node + (points[np.arange(len(node)), axes[node]] > thresholds[node])
    return {"cell": node}
