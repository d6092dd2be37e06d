"""Three-stage pipeline for monthly frequency files: clean and archive, restore and impute, profile.

Each file is a single input row, so a window over its lines covers a bounded group that is already in one partition,
and the task that parses a file also writes its output. Only whole files are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    last,
    lit,
    trunc,
    when,
    xxhash64,
)

from gridlens.functions.clock import (
    normalize_zone,
    slots_in_month,
    wall_seconds,
    wall_to_instant,
)
from gridlens.functions.frequency import READING_STEP, to_deviation_mhz, to_hz
from gridlens.functions.numbers import bounded_mean, format_plain, round_to_tenth
from gridlens.operators.ordered import SeriesOrder
from gridlens.operators.profiling import describe, moments
from gridlens.operators.seasonality import detect_seasonality
from gridlens.runtime import materialize, output_folder, spread
from gridlens.sources import frequency_files as formats
from gridlens.sources.archives import fetch_files, unzip, write_files_and_report
from gridlens.sources.delimited import (
    REJECTION_COLUMNS,
    filter_accepted,
    is_valid_line,
    parse_lines,
    read_delimited,
    filter_rejected,
)
from gridlens.sources.landing import load_landed_files, latest_deliveries
from gridlens.sources.table import Table, store_all

FILE_KEY = ["file_id"]
FILE_METADATA_COLUMNS = ("file_id", "area_id", "file_name")


def frequency_clean_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each area's raw monthly files, archive them as zipped series of deviations in mHz, and return the rows.

    Writes the folder ``archives`` and the tables ``archive_list`` and ``rejected_raw_lines``.
    """
    lines = materialize(
        cleaned_lines(load_landed_files(spark, data_dir, "frequency_raw"))
    )
    write_archives(lines, output_folder(spark, output_dir))
    deduplicated = lines.filter(formats.is_first_valid_line())
    return deduplicated.select(
        "area_id",
        "file_name",
        col("line_no").alias("seq"),
        "wall_time",
        "deviation_mhz",
    )


def frequency_restore_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unzip each archive, convert mHz back to Hz, impute missing values with the file's mean, and return the rows.

    Writes the folder ``csv`` and the tables ``csv_list``, ``damaged_archives`` and ``rejected_archive_lines``.
    """
    lines = materialize(
        restored_lines(load_landed_files(spark, data_dir, "frequency_zip"))
    )
    write_restored(lines, output_folder(spark, output_dir))
    return filter_accepted(lines).select(
        "file_id",
        "line_no",
        "area_id",
        "seq",
        "wall_time",
        "frequency_hz",
        "was_missing",
    )


def frequency_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and the seasonal period of each indexed CSV file."""
    files = load_landed_files(spark, data_dir, "frequency_csv")
    return files.select("file_id", "area_id").join(profile_files(files), FILE_KEY)


def frequency_raw_to_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all three stages on the raw monthly files, with each stage reading the previous stage's output files.

    A rerun with the same ``output_dir`` and deliveries resumes after the last completed stage.
    """
    folder = output_folder(spark, output_dir)
    raw_files = load_landed_files(spark, data_dir, "frequency_raw")
    input_fingerprint = list(
        raw_files.agg(count("*"), bit_xor(xxhash64("file_id"))).first()
    )

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        stage_table = Table(spark, f"{folder}/stages/{name}")
        last_commit = stage_table.latest()
        if last_commit is None or last_commit.notes["deliveries"] != input_fingerprint:
            stage_table.replace(compute(), deliveries=input_fingerprint)
        return stage_table.read()

    archives = run_stage(
        "cleaned", lambda: write_archives(cleaned_lines(raw_files), folder)
    )
    archive_files = fetch_files(archives, f"{folder}/archives")
    exports = run_stage(
        "restored", lambda: write_restored(restored_lines(archive_files), folder)
    )
    profiles = run_stage(
        "profiled",
        lambda: profile_files(fetch_files(exports, f"{folder}/csv"), quartiles=False),
    )
    return exports.join(profiles.filter(col("n") > 0), FILE_KEY).select(
        "area_id",
        "file_name",
        "n",
        "n_filled",
        "mean_hz",
        "std_hz",
        "min_hz",
        "max_hz",
        "is_seasonal",
        "period_steps",
    )


def frequency_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines, duplicates, out-of-order or out-of-month timestamps and empty slots per raw file.

    Superseded files are included.
    """
    raw_files = load_landed_files(spark, data_dir, "frequency_raw")
    files = raw_files.select(
        "file_id", formats.month_from_file_name().alias("month"), "file_bytes"
    )
    is_first_valid = formats.is_first_valid_line()
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_time = last(when(is_first_valid, col("wall_time")), ignorenulls=True).over(
        preceding_window
    )
    in_month = trunc(col("wall_time").cast("date"), "month") == col("month")
    checks = {
        "n_lines": col("line_no").isNotNull(),
        "n_bad_time": col("reason").isNotNull(),
        "n_kept": is_first_valid,
        "n_repeated": col("is_repeat"),
        "n_bad_value": is_first_valid & col("frequency_hz").isNull(),
        "n_backwards": is_first_valid & (col("wall_time") < col("kept_before")),
        "n_outside": is_first_valid & ~in_month,
        "n_on_slot": is_first_valid
        & in_month
        & (wall_seconds("wall_time") % READING_STEP.seconds == 0),
    }
    lines = formats.read_raw_lines(files).withColumn("kept_before", previous_time)
    audit = lines.groupBy("file_id", "month").agg(
        *[count_if(check).alias(name) for name, check in checks.items()]
    )
    return audit.withColumns(
        {
            "n_outside": when(col("month").isNotNull(), col("n_outside")),
            "n_empty_slots": slots_in_month("month", READING_STEP) - col("n_on_slot"),
        }
    ).drop("month", "n_on_slot")


def archive_times_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archives' local timestamps to UTC so that areas in different time zones can be compared."""
    archives = load_landed_files(spark, data_dir, "frequency_zip")
    members = _extract_members(
        archives.select(
            "file_id", normalize_zone("time_zone").alias("zone"), "file_bytes"
        )
    )
    lines = filter_accepted(parse_lines(members, formats.ARCHIVE_MEMBER))
    utc_ts = wall_to_instant("wall_time", "zone")
    return lines.select(
        "file_id", "line_no", "wall_time", utc_ts.alias("ts"), "deviation_mhz"
    )


def cleaned_lines(raw_files: DataFrame) -> DataFrame:
    """Parse the latest delivery per area and month into lines, adding ``deviation_mhz`` and an archive ``path``."""
    month = formats.month_from_file_name()
    path = when(month.isNull(), formats.undated_path(".csv.zip")).otherwise(
        formats.month_path(month, ".csv.zip")
    )
    files = latest_deliveries(raw_files).select(
        *FILE_METADATA_COLUMNS, formats.nominal_hz(), path.alias("path"), "file_bytes"
    )
    return formats.read_raw_lines(files).withColumn(
        "deviation_mhz", round_to_tenth(to_deviation_mhz())
    )


def write_archives(lines: DataFrame, folder: str) -> DataFrame:
    """Archive the output of :func:`cleaned_lines` and report rejected lines in one pass. Returns the archive list.

    A delivery with no valid lines still overwrites its month's archive with an empty one.
    """
    line = when(
        formats.is_first_valid_line(),
        formats.indexed_line("line_no", "wall_time", format_plain("deviation_mhz")),
    )
    manifest, report_rows = _write_indexed(
        lines.withColumn("line", line), f"{folder}/archives", "nominal_hz"
    )
    return store_all(
        folder, archive_list=manifest, rejected_raw_lines=filter_rejected(report_rows)
    )["archive_list"]


def restored_lines(archives: DataFrame) -> DataFrame:
    """Parse archives into lines with ``frequency_hz``, imputing the file's mean where ``was_missing`` is true."""
    members = _extract_members(
        archives.select(*FILE_METADATA_COLUMNS, formats.nominal_hz(), "file_bytes")
    )
    lines = read_delimited(members, formats.ARCHIVE_MEMBER).withColumns(
        {
            "frequency_hz": when(is_valid_line(), to_hz()),
            "was_missing": is_valid_line() & isnull("deviation_mhz"),
        }
    )
    file_window = Window.partitionBy(*FILE_KEY)
    return lines.drop("deviation_mhz").withColumns(
        {
            "frequency_hz": coalesce(
                "frequency_hz", bounded_mean("frequency_hz", over=file_window)
            ),
            "n_filled": count_if("was_missing").over(file_window),
            "has_rows": bool_or(is_valid_line()).over(file_window),
        }
    )


def write_restored(lines: DataFrame, folder: str) -> DataFrame:
    """Write the output of :func:`restored_lines` as CSV and report corrupt archives and rejected lines in one pass.

    Returns the list of CSV files. No file is written for an archive with no valid lines.
    """
    output_columns = {
        "path": when(
            col("has_rows"), concat(lit("file_id="), "file_id", lit("/frequency.csv"))
        ),
        "line": when(
            is_valid_line(),
            formats.indexed_line("seq", "wall_time", format_plain("frequency_hz")),
        ),
    }
    manifest, report_rows = _write_indexed(
        lines.withColumns(output_columns), f"{folder}/csv", "n_filled", "problem"
    )
    tables = store_all(
        folder,
        csv_list=manifest.drop("problem"),
        damaged_archives=report_rows.filter(col("problem").isNotNull()).select(
            *FILE_METADATA_COLUMNS, "problem"
        ),
        rejected_archive_lines=filter_rejected(report_rows),
    )
    return tables["csv_list"]


def profile_files(csv_files: DataFrame, quartiles: bool = True) -> DataFrame:
    """Compute statistics and the seasonal period of each ``file_id``'s parseable values, in line order.

    Computing quartiles requires a sort.
    """
    lines = read_delimited(
        csv_files.select("file_id", "file_bytes"), formats.INDEXED_CSV
    )
    has_value = col("frequency_hz").isNotNull()
    indexed = SeriesOrder(FILE_KEY, ["line_no"]).with_sum_before(
        lines, has_value.cast("int"), "position"
    )
    values = materialize(
        indexed.select("file_id", "line_no", "position", "frequency_hz")
    )

    if quartiles:
        statistics = describe(
            values, FILE_KEY, "frequency_hz", row_id="line_no", suffix="hz"
        )
    else:
        statistics = values.groupBy(*FILE_KEY).agg(*moments("frequency_hz", "hz"))
    seasonality = detect_seasonality(
        values.filter(has_value), FILE_KEY, col("position"), col("frequency_hz")
    )
    return statistics.join(seasonality.drop("n"), FILE_KEY, "left").fillna(
        {"is_seasonal": False, "period_steps": 0}
    )


def _extract_members(archives: DataFrame) -> DataFrame:
    return unzip(spread(archives, "file_id"))


def _write_indexed(
    lines: DataFrame, root: str, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Write the files and return a manifest that includes ``extra_columns``, which are constant within a file.

    Also returns the rejected lines and each file's first row, which supplies the values of those columns.
    """
    is_first_row = coalesce("line_no", lit(0)) == 0
    metadata_columns = ["area_id", "file_name", *extra_columns]
    written_files, report_rows = write_files_and_report(
        lines.withColumn("seq", col("line_no")),
        root,
        FILE_KEY,
        formats.INDEXED_HEADER,
        notable=is_first_row | col("reason").isNotNull(),
        columns=[*metadata_columns, *REJECTION_COLUMNS],
    )
    return (
        written_files.join(
            report_rows.filter(is_first_row).select(*FILE_KEY, *metadata_columns),
            FILE_KEY,
        ),
        report_rows,
    )
