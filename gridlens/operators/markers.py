"""Map layers for stations: labelled markers, and clusters by map tile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    sequence,
    trim,
)

from gridlens.functions.geo import has_position, map_tile

# Station finder defaults: country filter, result limit and zoom level.
COUNTRY = "US"
MAX_RESULTS = 10
MAP_ZOOM = 12


def flatten_stations(stations: DataFrame) -> DataFrame:
    """Flatten the stations' address fields into top-level columns."""
    return stations.select("station_id", "country_code", "address_info.*")


def markers(stations: DataFrame, country: str | None = None) -> DataFrame:
    """Return the coordinates and popup ``label`` of stations with a valid position, optionally filtered by country."""
    mappable = flatten_stations(stations).filter(has_position())
    if country is not None:
        mappable = mappable.filter(lower(trim("country_code")) == country.lower())
    label = concat_ws("\n", "title", "address_line1")
    return mappable.select("station_id", "latitude", "longitude", label.alias("label"))


def tile_clusters(positions: DataFrame, max_zoom: int) -> DataFrame:
    """Return the count and centroid of the positions in each map tile, for every zoom from 0 to ``max_zoom``.

    Coarser tiles are rolled up from the finest, so only tiles are exploded per zoom level, not stations.
    """
    sums = [F.sum(name).alias(name) for name in ("latitude", "longitude")]
    finest = (
        positions.withColumns(map_tile(max_zoom))
        .groupBy("tile_x", "tile_y")
        .agg(count("*").alias("n"), *sums)
    )
    per_zoom = finest.withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
    zoom_diff = max_zoom - col("zoom")
    tile = [
        call_function("shiftright", col(name), zoom_diff).alias(name)
        for name in ("tile_x", "tile_y")
    ]
    centroid = [
        (F.sum(name) / F.sum("n")).alias(name) for name in ("latitude", "longitude")
    ]
    return per_zoom.groupBy("zoom", *tile).agg(
        F.sum("n").alias("n_stations"), *centroid
    )
