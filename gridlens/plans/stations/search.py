"""Batch jobs that geocode search requests and find the nearest stations.

Stations are looked up once per distinct place, regardless of how many requests refer to it.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    to_json,
)

from gridlens.functions.geo import map_tile
from gridlens.operators.geocoding import (
    build_gazetteer,
    geocode,
    geocode_free_text,
    request_outcome,
)
from gridlens.operators.joins import join_skewed
from gridlens.operators.markers import COUNTRY, MAP_ZOOM, MAX_RESULTS, markers
from gridlens.operators.nearest import POSITION, StationIndex
from gridlens.runtime import materialize, output_folder, map_concurrently
from gridlens.sources.catalog import load
from gridlens.sources.table import store_all


def request_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode requests by place name, ignoring case and surrounding spaces, and count the candidate matches."""
    geocoded = _load_geocoded_requests(spark, data_dir).fillna({"n_candidates": 0})
    return geocoded.select("request_id", "place_id", *POSITION, "n_candidates")


def request_geocode_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's best-matching place and match method, allowing typos, partial names and extra words."""
    return geocode_free_text(*_load_requests_and_places(spark, data_dir))


def request_status(
    spark: SparkSession, data_dir: str, within_km: float = 50.0, country: str = COUNTRY
) -> DataFrame:
    """Classify each request by outcome: empty query, unknown place, no nearby station or success."""
    geocoded, nearest = _search(spark, data_dir, country, within_km)
    station_counts = nearest.groupBy("place_id").count()
    n_results = coalesce("count", lit(0)).cast("int")
    return _join_to_requests(geocoded, station_counts, "left").select(
        "request_id",
        "place_id",
        n_results.alias("n_results"),
        request_outcome(n_results).alias("status"),
    )


def station_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """Return map markers for the ten stations nearest to each request's place.

    Writes the tables ``map_centres``, ``map_markers`` and ``unanswered_requests`` (with a ``reason`` column).
    """
    geocoded, nearest = _search(spark, data_dir, country, with_labels=True)
    results = _join_to_requests(geocoded.select("request_id", "place_id"), nearest)
    matched = geocoded.filter("place_id IS NOT NULL").withColumn("zoom", lit(MAP_ZOOM))
    unmatched = geocoded.filter("place_id IS NULL").withColumn(
        "reason", request_outcome(lit(0))
    )
    marker_columns = ["station_id", "distance_km", *POSITION, "label"]
    tables = store_all(
        output_folder(spark, output_dir),
        map_markers=results.select(
            "request_id", "nearness", "place_id", *marker_columns
        ),
        map_centres=matched.select("request_id", "place_id", *POSITION, "zoom"),
        unanswered_requests=unmatched.select("request_id", "place_text", "reason"),
    )
    return tables["map_markers"]


def search_map_clusters(
    spark: SparkSession, data_dir: str, zoom: int = MAP_ZOOM, country: str = COUNTRY
) -> DataFrame:
    """Group each request's stations by map tile to build the marker clusters for its initial map view."""
    geocoded, nearest = _search(spark, data_dir, country)
    clusters = (
        nearest.withColumns(map_tile(zoom))
        .groupBy("place_id", "tile_x", "tile_y")
        .agg(
            count("*").cast("int").alias("n_markers"),
            sort_array(collect_list("station_id")).alias("station_ids"),
            *[avg(name).alias(name) for name in POSITION],
        )
    )
    return _join_to_requests(geocoded.select("request_id", "place_id"), clusters).drop(
        "place_id"
    )


def search_map_geojson(
    spark: SparkSession, data_dir: str, country: str = COUNTRY
) -> DataFrame:
    """Build a GeoJSON document per request with results, holding the centre, zoom and markers (nearest first)."""
    geocoded, nearest = _search(spark, data_dir, country, with_labels=True)
    point = array("longitude", "latitude")
    feature = struct(
        lit("Feature").alias("type"),
        struct("nearness", "station_id", "label").alias("properties"),
        struct(lit("Point").alias("type"), point.alias("coordinates")).alias(
            "geometry"
        ),
    )
    sorted_features = sort_array(collect_list(feature)).alias("features")
    features = nearest.groupBy("place_id").agg(sorted_features)
    document = struct(
        lit("FeatureCollection").alias("type"),
        point.alias("centre"),
        lit(MAP_ZOOM).alias("zoom"),
        "features",
    )
    maps = _join_to_requests(geocoded, features)
    return maps.select("request_id", "place_id", to_json(document).alias("geojson"))


def _load_requests_and_places(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "search_requests"), load(spark, data_dir, "places")


def _load_geocoded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, places = _load_requests_and_places(spark, data_dir)
    return geocode(requests, build_gazetteer(places))


def _search(
    spark: SparkSession,
    data_dir: str,
    country: str,
    within_km: float = math.inf,
    with_labels: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the geocoded requests and each requested place's nearest stations. Reads ``stations`` only once."""
    geocoded, stations = map_concurrently(
        materialize,
        [
            _load_geocoded_requests(spark, data_dir),
            markers(load(spark, data_dir, "stations"), country),
        ],
    )
    requested_places = (
        geocoded.filter("place_id IS NOT NULL").select("place_id", *POSITION).distinct()
    )
    nearest = StationIndex.build(stations, MAX_RESULTS).nearest(
        requested_places, within_km
    )
    return geocoded, (
        nearest.join(stations.select("station_id", "label"), "station_id")
        if with_labels
        else nearest
    )


def _join_to_requests(
    requests: DataFrame, place_results: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_skewed(requests, place_results, ["place_id"], "request_id", how)
