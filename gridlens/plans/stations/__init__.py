"""Charging station jobs: service response ingestion, search and coverage."""

from gridlens.plans.stations.coverage import (
    place_nearest_stations,
    place_nearest_stations_approx,
    place_station_coverage,
    station_distance_clusters,
    station_markers,
    station_tile_clusters,
)
from gridlens.plans.stations.dumps import (
    station_dump_audit,
    station_dump_read,
    station_upsert,
)
from gridlens.plans.stations.live import station_search_stream
from gridlens.plans.stations.search import (
    request_geocode,
    request_geocode_free_text,
    request_status,
    search_map_clusters,
    search_map_geojson,
    station_search,
)

__all__ = [
    "place_nearest_stations",
    "place_nearest_stations_approx",
    "place_station_coverage",
    "request_geocode",
    "request_geocode_free_text",
    "request_status",
    "search_map_clusters",
    "search_map_geojson",
    "station_distance_clusters",
    "station_dump_audit",
    "station_dump_read",
    "station_markers",
    "station_search",
    "station_search_stream",
    "station_tile_clusters",
    "station_upsert",
]
