"""Geospatial helpers: coordinate validation, great-circle distance and Web Mercator map tiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
    when,
)

from gridlens.functions.numbers import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0088


def has_position() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range. Zero is a valid coordinate."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def distance_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    hav_angle = haversine(lat1, lat2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * haversine(lon1, lon2)
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def unit_vector() -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    lat = radians("latitude")
    lon = radians("longitude")
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def map_tile(zoom: int) -> dict[str, Column]:
    """Return a position's ``tile_x`` and ``tile_y``, clamping out-of-bounds positions to the edge tiles."""
    tiles_per_axis = 2**zoom
    x = tiles_per_axis * (col("longitude") + 180) / 360
    y = tiles_per_axis * (1 - asinh(tan(radians("latitude"))) / math.pi) / 2

    def clamp(coordinate: Column) -> Column:
        return least(greatest(coordinate, lit(0)), lit(tiles_per_axis - 1)).cast("int")

    return {"tile_x": clamp(x), "tile_y": clamp(y)}
