"""Test file input and output for the frequency jobs."""

import io
import zipfile
from datetime import UTC, datetime
from functools import partial
from statistics import fmean
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyarrow.fs import FileSystem

from gridlens.plans import frequency
from gridlens.plans.frequency.files import (
    cleaned_lines,
    restored_lines,
    write_archives,
    write_restored,
)
from gridlens.sources import archives
from gridlens.sources.landing import load_landed_files
from tests.odd_tables import make_raw_frequency_file, make_zip_archive
from tests.support import (
    assert_rows,
    at,
    crash_before_commit,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
    shuffle_reads,
    read_output_table,
    write_tables,
)

JANUARY_RAW_FILE = make_raw_frequency_file(
    "01/01/2020 00:00:00;49,987;",
    "01/01/2020 00:00:10;50,012;",
    "01/01/2020 00:00:10;50,500;",
    "01/01/2020 00:00:20;INVA;",
    "01/01/2020 00:00:50;50,004;",
    "32/01/2020 00:00:00;50,000;",
)
ARCHIVE_PATH = "archives/area_id=1/year=2020/month=01/2020_01.csv.zip"


def make_raw_file_row(file_id, content):
    return (file_id, "frequency_raw", "2020_01.txt", 1, None, None, None, content)


def make_archive_row(file_id, content, nominal_hz=None, zone=None):
    return (
        file_id,
        "frequency_zip",
        "2020_01.csv.zip",
        9,
        nominal_hz,
        zone,
        None,
        content,
    )


def read_zip_members(path):
    with zipfile.ZipFile(path) as archive:
        return {
            name: archive.read(name).decode().splitlines()
            for name in archive.namelist()
        }


def list_files_recursively(directory):
    return sorted(
        str(path.relative_to(directory.parent))
        for path in directory.rglob("*")
        if path.is_file()
    )


def test_clean_months_writes_archive_and_overwrites_it_on_redelivery(spark, tmp_path):
    out_dir = tmp_path / "out with space"
    frequency.frequency_clean_months(
        spark,
        write_tables(
            tmp_path / "a", landing_files=[make_raw_file_row(1, JANUARY_RAW_FILE)]
        ),
        str(out_dir),
    )
    assert read_zip_members(out_dir / ARCHIVE_PATH) == {
        "2020_01.csv": [
            ",Time,Frequency",
            "0,2020-01-01 00:00:00,-13.0",
            "1,2020-01-01 00:00:10,12.0",
            "3,2020-01-01 00:00:20,",
            "4,2020-01-01 00:00:50,4.0",
        ]
    }
    assert collect_sorted_rows(
        read_output_table(spark, out_dir, "rejected_raw_lines")
    ) == [(1, 5, "32/01/2020 00:00:00;50,000;", "unreadable_wall_time")]

    frequency.frequency_clean_months(
        spark,
        write_tables(
            tmp_path / "b",
            landing_files=[
                make_raw_file_row(1, JANUARY_RAW_FILE),
                make_raw_file_row(2, None),
            ],
        ),
        str(out_dir),
    )
    assert read_zip_members(out_dir / ARCHIVE_PATH) == {
        "2020_01.csv": [",Time,Frequency"]
    }
    assert list_files_recursively(out_dir / "archives") == [ARCHIVE_PATH]


def test_clean_months_prevents_path_traversal_via_file_names(spark, odd_dir, tmp_path):
    frequency.frequency_clean_months(spark, odd_dir, str(tmp_path))
    manifest_paths = sorted(
        f"archives/{row.path}"
        for row in read_output_table(spark, tmp_path, "archive_list").collect()
    )
    assert manifest_paths == list_files_recursively(tmp_path / "archives")
    assert sum("/undated/" in path for path in manifest_paths) == 2


def test_restores_valid_archives_and_reports_corrupt_archives(spark, tmp_path):
    # The corruption is synthetic: one truncated archive and one with a flipped data byte.
    text = ",Time,Frequency\r\n7,2020-01-01 00:00:00,-13.0\n\n,Time,Frequency\n"
    text += "3,2020-01-01 00:00:00,x\n9,2020-01-01 00:00:20, 15\n"
    valid_zip = make_zip_archive(text)
    corrupt_zip = valid_zip[:50] + bytes([valid_zip[50] ^ 255]) + valid_zip[51:]
    files = [
        make_archive_row(1, valid_zip, 60.0),
        make_archive_row(2, make_zip_archive("h\n0,2020-01-01 00:00:00,")),
    ]
    files += [
        make_archive_row(3, valid_zip[:-30]),
        make_archive_row(4, corrupt_zip),
        make_archive_row(5, make_zip_archive(text, text)),
        make_archive_row(6, None),
    ]
    restored = frequency.frequency_restore_archives(
        spark, write_tables(tmp_path / "in", landing_files=files), str(tmp_path)
    )

    midnight = datetime(2020, 1, 1)
    assert_rows(
        restored,
        [
            (1, 0, 9, 7, midnight, 59.987, False),
            (1, 2, 9, 3, midnight, 60.001, True),
            (1, 3, 9, 9, midnight.replace(second=20), 60.015, False),
            (2, 0, 9, 0, midnight, None, True),
        ],
    )
    problems = collect_sorted_rows(
        read_output_table(spark, tmp_path, "damaged_archives").select(
            "file_id", "problem"
        )
    )
    assert problems == [
        (3, "damaged"),
        (4, "damaged"),
        (5, "not_one_member"),
        (6, "no_content"),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path, "rejected_archive_lines")
    ) == [(1, 1, ",Time,Frequency", "unreadable_seq")]
    csv_lines = (tmp_path / "csv/file_id=1/frequency.csv").read_text().splitlines()
    assert csv_lines[:2] == [",Time,Frequency", "7,2020-01-01 00:00:00,59.987"]
    assert [line[0] for line in csv_lines[1:]] == ["7", "3", "9"]


def test_local_time_to_utc_conversion_matches_zoneinfo(spark, tmp_path):
    times = [
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 10, 27, 2, 30),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
    ]
    content = make_zip_archive(
        "header\n" + "\n".join(f"{n},{time},1.5" for n, time in enumerate(times))
    )
    valid_zones = [None, "Europe/Paris", "America/Chicago", "EST", "Etc/GMT+3", "UTC"]
    zones = valid_zones + [
        "Mars/Base",
        "+01:00",
        "PST",
        "europe/paris",
        "Europe/Paris ",
        "",
        "UTC,Zulu",
    ]
    data_dir = write_tables(
        tmp_path,
        landing_files=[
            make_archive_row(n, content, zone=zone) for n, zone in enumerate(zones)
        ],
    )
    expected = [
        (
            n,
            line_no,
            time,
            (
                time.replace(tzinfo=ZoneInfo(zone or "UTC")).astimezone(UTC)
                if zone in valid_zones
                else None
            ),
            1.5,
        )
        for n, zone in enumerate(zones)
        for line_no, time in enumerate(times)
    ]
    assert_rows(frequency.archive_times_to_utc(spark, data_dir), expected)


def test_monthly_archive_export_is_idempotent(spark, tmp_path):
    readings = [
        (n, 1, at(seconds=10 * n - 10), 50.0, 50.0, at()) for n in range(25_001)
    ]
    data_dir = write_tables(tmp_path / "in", frequency_readings=readings)
    for _ in range(2):
        exported = frequency.frequency_archive_export(spark, data_dir, str(tmp_path))
    paths = [
        f"archives/area_id=1/year=2022/month={month}/2022_{month}.csv.zip"
        for month in ("08", "09")
    ]
    assert list_files_recursively(tmp_path / "archives") == paths
    assert read_zip_members(tmp_path / paths[0]) == {
        "2022_08.csv": [",Time,Frequency", "0,2022-08-31 23:59:50,0.0"]
    }
    september_lines = read_zip_members(tmp_path / paths[1])["2022_09.csv"]
    assert september_lines[1:] == [
        f"{n},{at(seconds=10 * n):%Y-%m-%d %H:%M:%S},0.0" for n in range(25_000)
    ]
    assert collect_sorted_rows(exported)[1:] == [
        (1, "2022_09.csv.zip", n, line) for n, line in enumerate(september_lines[1:])
    ]


def test_failed_write_preserves_existing_archive(tmp_path):
    def generate_batches(*lines, then_fail=False):
        yield pa.record_batch(
            {
                "file_id": [1] * len(lines),
                "path": ["a.csv.zip"] * len(lines),
                "line": lines,
            }
        )
        if then_fail:
            raise OSError("simulated loss of input")

    root = FileSystem.from_uri(tmp_path.as_uri())
    write = partial(
        archives._write_partition, root=root, file_keys=["file_id"], header="header"
    )
    list(write(generate_batches("first", "second")))
    with pytest.raises(OSError, match="simulated"):
        list(write(generate_batches("third", then_fail=True)))
    assert [path.name for path in tmp_path.iterdir()] == ["a.csv.zip"]
    assert read_zip_members(tmp_path / "a.csv.zip") == {
        "a.csv": ["header", "first", "second"]
    }


def test_raw_to_profile_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", landing_files=[make_raw_file_row(1, JANUARY_RAW_FILE)]
    )
    with crash_before_commit("stages/restored", 0):
        frequency.frequency_raw_to_profile(spark, data_dir, str(tmp_path))
    written_at = (tmp_path / ARCHIVE_PATH).stat().st_mtime_ns

    profile = frequency.frequency_raw_to_profile(spark, data_dir, str(tmp_path))
    assert_rows(
        profile.select("n", "n_filled", "mean_hz", "min_hz", "max_hz"),
        [(4, 1, 50.001, 49.987, 50.012)],
    )
    assert (tmp_path / ARCHIVE_PATH).stat().st_mtime_ns == written_at


def test_clean_and_restore_do_not_shuffle_individual_lines(spark, tmp_path):
    times = [
        f"01/01/2020 00:{minute:02}:{second:02}"
        for minute in range(60)
        for second in range(60)
    ]
    raw_file = make_raw_frequency_file(
        *[f"{time};50,010;" for time in times],
        "02/01/2020 00:00:00;INVA;",
        "no time;50,000;",
    )
    landed_files = load_landed_files(
        spark,
        write_tables(tmp_path / "in", landing_files=[make_raw_file_row(1, raw_file)]),
        "frequency_raw",
    )

    with shuffle_reads(spark, tmp_path, "Total Records Read") as stages:
        manifest = write_archives(cleaned_lines(landed_files), str(tmp_path))
        exports = write_restored(
            restored_lines(archives.fetch_files(manifest, f"{tmp_path}/archives")),
            str(tmp_path),
        )
    assert sum(map(sum, stages.values())) < 100
    assert collect_sorted_rows(exports.select("file_id", "n_lines", "n_filled")) == [
        (1, 3601, 1)
    ]
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path, "rejected_raw_lines").select("line_no")
    ) == [(3601,)]


def test_archive_with_only_invalid_lines_reports_rejects_and_writes_no_csv(
    spark, tmp_path, small_pieces
):
    # The malformed lines are synthetic.
    invalid_lines = "".join(f"bad {n}\n" for n in range(20))
    files = [
        make_archive_row(1, make_zip_archive(f"h\n{invalid_lines}")),
        make_archive_row(
            2, make_zip_archive(f"h\n{invalid_lines}5,2020-01-01 00:00:00,1.0")
        ),
    ]
    files.append(make_archive_row(3, make_zip_archive("h\n")))
    frequency.frequency_restore_archives(
        spark, write_tables(tmp_path / "in", landing_files=files), str(tmp_path)
    )

    assert list_files_recursively(tmp_path / "csv") == ["csv/file_id=2/frequency.csv"]
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path, "csv_list").select(
            "file_id", "n_lines", "n_filled"
        )
    ) == [(2, 1, 0)]
    assert (
        collect_sorted_rows(read_output_table(spark, tmp_path, "damaged_archives"))
        == []
    )
    expected = [
        (file_id, n, f"bad {n}", "unreadable_seq")
        for file_id in (1, 2)
        for n in range(20)
    ]
    assert (
        sorted(
            collect_sorted_rows(
                read_output_table(spark, tmp_path, "rejected_archive_lines")
            )
        )
        == expected
    )


def test_month_scan_prunes_other_partitions(spark, tmp_path):
    readings = [
        (n, 1, at(days=days), 50.0, 50.0, at()) for n, days in enumerate([-1, 0, 200])
    ]
    scanned = frequency.frequency_month_scan(
        spark, write_tables(tmp_path / "in", frequency_readings=readings), str(tmp_path)
    )
    other_month_files = [
        path
        for path in (tmp_path / "readings").rglob("*.parquet")
        if "ts_month=9" not in path.parts
    ]
    assert len(other_month_files) == 2
    for path in other_month_files:
        # Deliberately corrupt these files so the scan fails if it reads them.
        path.write_bytes(b"not parquet")
    assert collect_sorted_rows(scanned) == [(1, at(), 2022, 9, 1, 50.0)]


def test_sample_archives_match_line_by_line_reference(spark):
    data_dir = get_sample_dir("sf0.01")
    expected_restored, expected_utc = [], []
    for file in run_sql(
        "FROM landing_files WHERE file_kind = 'frequency_zip' ORDER BY file_id",
        data_dir,
    ).to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(file["file_bytes"])):
            continue
        ((_, *lines),) = read_zip_members(io.BytesIO(file["file_bytes"])).values()
        records = [
            (n, *line.split(","))
            for n, line in enumerate(filter(None, lines))
            if line[0].isdigit()
        ]
        observed_mhz = [float(mhz) for *_, mhz in records if mhz]
        for n, index, time, mhz in records:
            wall_time = datetime.fromisoformat(time)
            deviation = float(mhz) if mhz else None
            hz = (
                (file["nominal_hz"] or 50)
                + (deviation if mhz else fmean(observed_mhz)) / 1000
                if observed_mhz
                else None
            )
            expected_restored.append(
                (
                    file["file_id"],
                    n,
                    file["area_id"],
                    int(index),
                    wall_time,
                    hz,
                    not mhz,
                )
            )
            utc_time = wall_time.replace(
                tzinfo=ZoneInfo(file["time_zone"] or "UTC")
            ).astimezone(UTC)
            expected_utc.append((file["file_id"], n, wall_time, utc_time, deviation))
    assert_rows(
        frequency.frequency_restore_archives(spark, data_dir), expected_restored
    )
    assert_rows(frequency.archive_times_to_utc(spark, data_dir), expected_utc)
