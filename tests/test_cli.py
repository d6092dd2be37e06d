"""Test the CLI end to end, from input files to output tables."""

import re
from pathlib import Path

import pytest

from gridlens import cli
from gridlens.plans.registry import JOBS
from tests.odd_tables import make_raw_frequency_file
from tests.support import assert_rows, read_output_table


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_ingests_and_cleans_files_from_disk(spark, run, tmp_path):
    for batch, area, value in [
        ("first", 1, "60,1"),
        ("first", 2, "60,2"),
        ("second", 1, "60,3"),
    ]:
        folder = tmp_path / batch / f"area_id={area}"
        folder.mkdir(parents=True)
        (folder / "2024_01.txt").write_bytes(
            make_raw_frequency_file(f"01/01/2024 00:00:00;{value};")
        )
        (folder / "notes.md").write_text("not a delivery")
    input_args = ["--input", tmp_path / "tables"]
    for batch in ("first", "second"):
        run(
            "land_files",
            *input_args,
            "--source",
            tmp_path / batch,
            "--kind",
            "frequency_raw",
            "--pattern",
            "*.txt",
            "--nominal-hz",
            60,
        )

    run("frequency_clean_months", *input_args, "--output", tmp_path / "out")
    cleaned_df = read_output_table(spark, tmp_path / "out", "frequency_clean_months")
    assert_rows(
        cleaned_df.select("area_id", "file_name", "deviation_mhz"),
        [(1, "2024_01.txt", 300.0), (2, "2024_01.txt", 200.0)],
    )


def test_docs_list_all_registered_jobs():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(JOBS)
