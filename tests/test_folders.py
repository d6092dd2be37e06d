"""Test the file readers, including round trips of job output."""

from datetime import UTC, datetime

from gridlens.plans import frequency
from gridlens.sources import folders
from tests.odd_tables import make_raw_frequency_file
from tests.support import assert_rows, collect_sorted_rows, get_sample_dir


def test_archives_round_trip_cleaned_rows(spark, tmp_path):
    cleaned_df = frequency.frequency_clean_months(
        spark, get_sample_dir("sf0.001"), str(tmp_path)
    ).drop("file_name")
    reloaded_df = folders.read_frequency_archives(spark, str(tmp_path / "archives"))
    assert (
        collect_sorted_rows(reloaded_df.select(*cleaned_df.columns))
        == collect_sorted_rows(cleaned_df)
        != []
    )


def test_exports_round_trip_filled_rows(spark, tmp_path):
    restored_df = frequency.frequency_restore_archives(
        spark, get_sample_dir("sf0.001"), str(tmp_path)
    )
    filled_df = restored_df.select("seq", "wall_time", "frequency_hz").dropna()
    reloaded_df = folders.read_frequency_exports(spark, str(tmp_path / "csv"))
    assert (
        collect_sorted_rows(reloaded_df.select(*filled_df.columns))
        == collect_sorted_rows(filled_df)
        != []
    )


def test_readers_select_matching_file_type_from_mixed_folder(spark, tmp_path):
    (tmp_path / "2024_02.txt").write_bytes(
        make_raw_frequency_file("01/02/2024 00:00:00;49,987;é")
    )
    (tmp_path / "spot.csv").write_text("time;price\n2022-01-01T00:00:00+01:00;50,05\n")
    (tmp_path / "dump.json").write_text('[{"ID": 7, "AddressInfo": {"Latitude": 1.5}}]')

    readings_df = folders.read_raw_frequency(spark, str(tmp_path))
    assert_rows(
        readings_df.select("wall_time", "frequency_hz"),
        [(datetime(2024, 2, 1), 49.987)],
    )
    prices_df = folders.read_price_files(spark, str(tmp_path / "spot.csv"))
    assert_rows(
        prices_df.select("ts", "price_eur_mwh"),
        [(datetime(2021, 12, 31, 23, tzinfo=UTC), 50.05)],
    )
    assert_rows(
        folders.read_station_dumps(spark, str(tmp_path)).select(
            "station_id", "latitude"
        ),
        [(7, 1.5)],
    )
