"""Single-linkage clustering of positions by a distance threshold, without all-pairs comparisons.

Positions are points on the unit sphere, which avoids edge cases at tile borders, the poles and the antimeridian.
Space is divided into cubic *cells* small enough that all points in a cell are neighbours (Gan and Tao, "DBSCAN
Revisited", 2015). The graph therefore has one node per cell, regardless of density, and an edge between two cells
that contain any pair of neighbours. A few sampled points per cell (*witnesses*) confirm most edges, and bounding
boxes prune the rest. Only when both checks are inconclusive are the two cells subdivided and checked recursively.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    coalesce,
    col,
    collect_list,
    count,
    degrees,
    exists,
    explode,
    expr,
    floor,
    hypot,
    shiftright,
    struct,
    xxhash64,
)

from gridlens.functions.geo import EARTH_RADIUS_KM, unit_vector
from gridlens.operators.components import connected_components
from gridlens.operators.joins import join_skewed
from gridlens.operators.ordered import top_n_per_key
from gridlens.runtime import materialize

WITNESSES = 16

_AXES = ("x", "y", "z")
# Neighbour radius in cell widths: longer than a cell's diagonal, but too short to reach the third cell along an axis.
_SCALED_RADIUS = 1.75
# Bits of resolution that each level adds along each axis.
_LEVEL_BITS = 2
# At this depth a cell's width is a trillionth of the radius, roughly the limit of coordinate precision.
_LEVELS = 20


def distance_clusters(positions: DataFrame, row_id: str, within_km: float) -> DataFrame:
    """Assign each row of ``positions`` to a cluster. Positions must be valid and have unique ids.

    Two positions are neighbours if their great-circle distance is at most ``within_km``, which may range from
    10 m to half the Earth's circumference. Returns the id, ``cluster_id`` (the lowest id in the cluster), the cluster
    ``size``, and ``centre_latitude`` and ``centre_longitude`` (the direction of the vector sum of its points).
    """
    if not 0.01 <= within_km <= math.pi * EARTH_RADIUS_KM:
        raise ValueError(
            "The distance must lie between 10 m and half the way round the globe."
        )
    scale = _SCALED_RADIUS / (2 * math.sin(within_km / EARTH_RADIUS_KM / 2))
    scaled_coords = [
        (value * scale).alias(axis) for axis, value in unit_vector().items()
    ]
    points = positions.select(col(row_id).alias("id"), *scaled_coords).withColumn(
        "cell", _cell_at_level(0)
    )
    coord_sums = [F.sum(axis).alias(axis) for axis in _AXES]
    cells = points.groupBy("cell").agg(
        F.min("id").alias("node"), count("*").alias("size"), *coord_sums
    )

    roots = connected_components(
        _build_edges(points.groupBy(*_AXES).agg(F.min("id").alias("id")))
    )
    cells = materialize(
        cells.join(roots, "node", "left").withColumn(
            "cluster_id", coalesce("root", "node")
        )
    )
    clusters = cells.groupBy("cluster_id").agg(F.sum("size").alias("size"), *coord_sums)
    cell_clusters = join_skewed(
        cells.select("cell", "node", "cluster_id"),
        clusters,
        ["cluster_id"],
        salt="node",
    )
    return join_skewed(
        points.select("id", "cell"), materialize(cell_clusters), ["cell"], salt="id"
    ).select(
        col("id").alias(row_id),
        "cluster_id",
        "size",
        degrees(atan2("z", hypot("x", "y"))).alias("centre_latitude"),
        degrees(atan2("y", "x")).alias("centre_longitude"),
    )


def _build_edges(points: DataFrame) -> DataFrame:
    """Return edges between cells with neighbouring points. ``node`` and ``root`` are the cells' lowest ids."""
    points = materialize(points)
    pairs = _pair_nearby_cells(_summarise_cells(points, 0))
    edges_by_level = []
    for level in range(_LEVELS):
        evaluated = materialize(_evaluate_cell_pairs(pairs))
        edges_by_level.append(
            evaluated.filter("is_proven").select("node", "root").distinct()
        )
        unresolved = evaluated.filter("NOT is_proven").join(
            edges_by_level[-1], ["node", "root"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        cells_to_split = unresolved.select(
            explode(array("one", "other")).alias("cell")
        ).distinct()
        points = materialize(
            join_skewed(
                points.withColumn("cell", _cell_at_level(level)),
                cells_to_split,
                ["cell"],
                salt="id",
            )
        )
        pairs = _expand_to_child_pairs(unresolved, _summarise_cells(points, level + 1))
    return reduce(lambda acc, edges: acc.union(edges), edges_by_level)


def _cell_at_level(level: int) -> Column:
    return struct(
        *[floor(col(axis) * 2.0 ** (_LEVEL_BITS * level)).alias(axis) for axis in _AXES]
    )


def _parent_cell(cell: Column, offsets: tuple[int, ...] = (0, 0, 0)) -> Column:
    """Return the parent of ``cell`` after shifting it by ``offsets`` cells along each axis."""
    axis_offsets = zip(_AXES, offsets, strict=True)
    return struct(
        *[
            shiftright(cell[axis] + offset, _LEVEL_BITS).alias(axis)
            for axis, offset in axis_offsets
        ]
    )


def _summarise_cells(points: DataFrame, level: int) -> DataFrame:
    """Return an ``outline`` per cell: lowest ``id``, bounding box, witnesses, and whether they include every point."""
    points = points.withColumn("cell", _cell_at_level(level))
    bounding_boxes = points.groupBy("cell").agg(
        F.min("id").alias("id"),
        (count("*") <= WITNESSES).alias("is_complete"),
        struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
    )
    sampled = top_n_per_key(points, ["cell"], [xxhash64("id"), "id"], WITNESSES, "draw")
    witnesses = sampled.groupBy("cell").agg(
        collect_list(struct(*_AXES)).alias("witnesses")
    )
    return bounding_boxes.join(witnesses, "cell").select(struct("*").alias("outline"))


def _pair_nearby_cells(summaries: DataFrame) -> DataFrame:
    """Pair each cell (``one``) with every lower-id cell (``other``) that may be within the radius.

    The five cells in range along an axis span two parent cells, so there are eight parents to search.
    """
    nearby_parents = array(
        *[
            _parent_cell(col("outline.cell"), offsets)
            for offsets in product((-2, 2), repeat=3)
        ]
    )
    left_df = summaries.select(
        col("outline").alias("one"), explode(nearby_parents).alias("parent")
    )
    right_df = summaries.select(
        col("outline").alias("other"), _parent_cell(col("outline.cell")).alias("parent")
    )
    # Force a sort-merge join: the planner's size estimate ignores exploded rows, so it might broadcast them.
    pairs = left_df.join(right_df.hint("merge"), "parent").filter("one.id > other.id")
    return pairs.selectExpr("one.id AS node", "other.id AS root", "one", "other")


def _expand_to_child_pairs(unresolved: DataFrame, parts: DataFrame) -> DataFrame:
    """Replace the cells ``one`` and ``other`` with the summaries of their child cells (at most 64 each)."""
    pairs = unresolved.drop("is_proven")
    for side in ("one", "other"):
        by_parent = parts.withColumn(side, _parent_cell(col("outline.cell")))
        pairs = (
            pairs.join(by_parent, side).drop(side).withColumnRenamed("outline", side)
        )
    return pairs


def _evaluate_cell_pairs(pairs: DataFrame) -> DataFrame:
    """Prune cell pairs that cannot contain neighbours, and set ``is_proven`` where witnesses confirm an edge."""

    def is_within_radius(*deltas: Column) -> Column:
        return sum(delta * delta for delta in deltas) <= _SCALED_RADIUS**2

    def is_near_other(point: Column) -> Column:
        return exists(
            "other.witnesses",
            lambda other: is_within_radius(
                *[point[axis] - other[axis] for axis in _AXES]
            ),
        )

    gaps = [
        expr(f"greatest(one.low.{a} - other.high.{a}, other.low.{a} - one.high.{a}, 0)")
        for a in _AXES
    ]
    evaluated = pairs.filter(is_within_radius(*gaps)).withColumn(
        "is_proven", exists("one.witnesses", is_near_other)
    )
    candidates = evaluated.filter(
        "NOT (one.is_complete AND other.is_complete) OR is_proven"
    )
    return candidates.selectExpr(
        "node", "root", "one.cell AS one", "other.cell AS other", "is_proven"
    )
