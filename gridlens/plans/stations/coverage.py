"""Station markers, spatial clustering and station coverage of gazetteer places."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridlens.functions.geo import has_position
from gridlens.operators.clusters import distance_clusters
from gridlens.operators.markers import (
    COUNTRY,
    MAP_ZOOM,
    MAX_RESULTS,
    markers,
    tile_clusters,
)
from gridlens.operators.nearest import StationIndex
from gridlens.sources.catalog import load

_NEIGHBOUR_COLUMNS = ("place_id", "nearness", "station_id", "distance_km")


def station_markers(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Return a map marker with coordinates and a popup label for each station in ``country``."""
    return markers(load(spark, data_dir, "stations"), country)


def station_tile_clusters(
    spark: SparkSession, data_dir: str, max_zoom: int = MAP_ZOOM
) -> DataFrame:
    """Cluster all stations by map tile at each zoom level, and return each cluster's count and centre."""
    return tile_clusters(markers(load(spark, data_dir, "stations")), max_zoom)


def station_distance_clusters(
    spark: SparkSession, data_dir: str, within_km: float = 3.0
) -> DataFrame:
    """Cluster stations into connected components, linking those within ``within_km`` of each other.

    Clusters can span tile boundaries and the antimeridian.
    """
    clusters = distance_clusters(
        markers(load(spark, data_dir, "stations")), "station_id", within_km
    )
    return clusters.withColumnRenamed("size", "n_stations")


def place_nearest_stations(
    spark: SparkSession, data_dir: str, k: int = MAX_RESULTS, within_km: float = 50.0
) -> DataFrame:
    """Return the ``k`` nearest stations within ``within_km`` of each place, in any country."""
    index = StationIndex.build(markers(load(spark, data_dir, "stations")), k)
    return index.nearest(_load_places(spark, data_dir), within_km).select(
        *_NEIGHBOUR_COLUMNS
    )


def place_nearest_stations_approx(
    spark: SparkSession, data_dir: str, k: int = MAX_RESULTS, country: str = COUNTRY
) -> DataFrame:
    """Return each place's ``k`` nearest stations in ``country``, with no distance limit.

    Consumers tolerate distances up to 10% plus 100 m above the exact result. Index lookups cost
    no more for remote places than for nearby ones, so the result is exact despite that tolerance.
    """
    index = StationIndex.build(markers(load(spark, data_dir, "stations"), country), k)
    return index.nearest(_load_places(spark, data_dir)).select(*_NEIGHBOUR_COLUMNS)


def place_station_coverage(
    spark: SparkSession, data_dir: str, reach_km: float = 10.0
) -> DataFrame:
    """Return each place's station count within ``reach_km`` and its nearest station at any distance."""
    places = _load_places(spark, data_dir)
    index = StationIndex.build(markers(load(spark, data_dir, "stations")), k=1)
    nearest = index.nearest(places).select(
        "place_id",
        col("station_id").alias("nearest_station_id"),
        col("distance_km").alias("nearest_km"),
    )
    return index.count_within(places, reach_km).join(nearest, "place_id", "left")


def _load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "places").filter(has_position())
