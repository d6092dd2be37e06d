"""Input table schemas and the deduplication rule for each feed.

A feed's first column is a sequence number in arrival order, and any row may be delivered twice.
"""

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators.cleaning import nullify_non_finite, keep_first, keep_last
from gridlens.runtime import repartition_by_size

AREA = ("area_id",)
AREA_AND_TIME = ("area_id", "ts")

SCHEMAS = {
    "landing_files": """
        file_id long, file_kind string, file_name string, area_id long, nominal_hz double,
        time_zone string, http_status int, file_bytes binary""",
    "frequency_readings": """
        reading_id long, area_id long, ts timestamp, frequency_hz double, nominal_hz double,
        received_at timestamp""",
    "spot_prices": "quote_id long, area_id long, ts timestamp, price_eur_mwh double",
    "price_forecasts": "forecast_id long, model_name string, area_id long, ts timestamp, predicted_eur_mwh double",
    "saved_networks": """
        model_name string, w_input array<double>, w_hidden array<double>, b_input array<double>,
        b_hidden array<double>, w_out array<double>, b_out double""",
    "market_hours": "report_id long, area_id long, ts timestamp, temp_c double, load_mw double, price_eur_mwh double",
    "vehicles": """
        vehicle_id long, area_id long, capacity_kwh double, voltage_v double, c_rate double,
        is_1phase boolean, is_3phase boolean, efficiency double""",
    "battery_events": """
        event_id long, vehicle_id long, ts timestamp, power_kw double, duration_h double,
        received_at timestamp""",
    "battery_snapshots": """
        snapshot_id long, vehicle_id long, area_id long, ts timestamp, gauge_kwh double,
        received_at timestamp""",
    "stations": """
        station_id long, country_code string,
        address_info struct<title: string, address_line1: string, latitude: double, longitude: double>""",
    "places": "place_id long, place_name string, latitude double, longitude double",
    "search_requests": "request_id long, requested_at timestamp, place_text string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def load_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet files that appear under ``folder`` as a stream with a table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def first_readings(readings: DataFrame, count: str | None = None) -> DataFrame:
    """Return the first reading for each area and timestamp, even if its value is missing."""
    return nullify_non_finite(
        keep_first(_keyed(readings), AREA_AND_TIME, ["reading_id"], count),
        "frequency_hz",
    )


def usable_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate to the first readings, then drop those with a null frequency."""
    return first_readings(readings).filter("frequency_hz IS NOT NULL")


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each area and timestamp. A null price withdraws earlier quotes."""
    return nullify_non_finite(
        keep_last(_keyed(quotes), AREA_AND_TIME, ["quote_id"]), "price_eur_mwh"
    )


def usable_prices(quotes: DataFrame) -> DataFrame:
    """Deduplicate to the latest quotes, then drop those with a null price."""
    return (
        latest_quotes(quotes)
        .filter("price_eur_mwh IS NOT NULL")
        .select(*AREA_AND_TIME, "price_eur_mwh")
    )


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast for each model, area and timestamp. A null value withdraws earlier forecasts."""
    latest = keep_last(
        _keyed(forecasts), ["model_name", *AREA_AND_TIME], ["forecast_id"]
    )
    return nullify_non_finite(latest, "predicted_eur_mwh")


def usable_forecasts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate to the latest forecasts, then drop those with a null prediction."""
    valid = latest_forecasts(forecasts).filter("predicted_eur_mwh IS NOT NULL")
    return valid.select("model_name", *AREA_AND_TIME, "predicted_eur_mwh")


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest market report for each area and hour."""
    latest = keep_last(_keyed(reports), AREA_AND_TIME, ["report_id"])
    return nullify_non_finite(latest, "price_eur_mwh", "load_mw", "temp_c")


def _keyed(feed: DataFrame) -> DataFrame:
    """Repartition a feed by area and timestamp, and explicitly filter out null keys.

    Catalyst would otherwise infer the not-null filter for only some branches of a plan, preventing
    them from reusing the same scan and shuffle as the others.
    """
    return repartition_by_size(feed, *AREA_AND_TIME).filter(
        "area_id IS NOT NULL AND ts IS NOT NULL"
    )
