"""Cleaning, data quality and export jobs for the meter feed.

Every job first deduplicates readings by area and timestamp, keeping the earliest arrival.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    sequence,
    substring_index,
    try_divide,
    when,
    year,
)

from gridlens.functions import clock
from gridlens.functions.frequency import (
    BAND_HZ,
    READING_STEP,
    band_side,
    clip_to_band,
    to_deviation_mhz,
)
from gridlens.functions.numbers import format_fixed
from gridlens.operators.anomalies import Sensitivity, find_anomaly_episodes
from gridlens.operators.cleaning import impute_mean
from gridlens.operators.cycles import find_cycles
from gridlens.operators.ordered import SeriesOrder
from gridlens.operators.profiling import approximate_quantiles, find_gaps, head
from gridlens.operators.seasonality import autocorrelation
from gridlens.operators.segments import level_segments, remove_spikes
from gridlens.runtime import materialize, output_folder
from gridlens.sources import frequency_files
from gridlens.sources.archives import read_back_archives, write_files
from gridlens.sources.catalog import AREA, first_readings, load, usable_readings
from gridlens.sources.months import MONTH_PARTITION_COLUMNS, scan_months, with_month
from gridlens.sources.table import store

# The defaults give a window of five minutes on each side and a minimum spread of 1 mHz, the meters' resolution.
METER_SENSITIVITY = Sensitivity()


def frequency_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reading per area and timestamp as deviation from nominal, with its duplicate count."""
    deduplicated = first_readings(_load_readings(spark, data_dir), count="n_rows")
    n_dropped = (col("n_rows") - 1).alias("n_dropped")
    return deduplicated.select(
        "area_id",
        "ts",
        "reading_id",
        to_deviation_mhz().alias("deviation_mhz"),
        n_dropped,
    )


def frequency_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the area mean, so that models get a series without nulls."""
    imputed = impute_mean(
        first_readings(_load_readings(spark, data_dir)), AREA, "frequency_hz"
    )
    return imputed.select("area_id", "ts", "frequency_hz", "was_missing")


def frequency_clip_band(
    spark: SparkSession, data_dir: str, band_hz: float = BAND_HZ
) -> DataFrame:
    """Clip each reading to the band around nominal and flag out-of-band values."""
    clipped = clip_to_band(band=band_hz)
    return first_readings(_load_readings(spark, data_dir)).select(
        "area_id",
        "ts",
        clipped.alias("clipped_hz"),
        (clipped != col("frequency_hz")).alias("out_of_band"),
    )


def frequency_head(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """Return the earliest ``n`` readings per area, for a preview plot."""
    return head(first_readings(_load_readings(spark, data_dir)), AREA, n).select(
        "area_id", "position", "ts", "frequency_hz"
    )


def frequency_plot_envelope(
    spark: SparkSession, data_dir: str, columns: int = 1200
) -> DataFrame:
    """Downsample each area and month to the minimum and maximum deviation per pixel column of a chart.

    The envelope preserves every spike and gap that a plot of all readings would show, at a fixed size per chart.
    """
    month = clock.first_of_month("ts")
    elapsed_micros = clock.micros_between(clock.utc_midnight(month), "ts")
    pixel = call_function(
        "div",
        elapsed_micros * columns,
        clock.slots_in_month(month, clock.SECOND) * 1_000_000,
    )
    return (
        first_readings(_load_readings(spark, data_dir))
        .groupBy("area_id", month.alias("month"), pixel.cast("int").alias("pixel"))
        .agg(
            count("frequency_hz").alias("n_values"),
            F.min(to_deviation_mhz()).alias("min_mhz"),
            F.max(to_deviation_mhz()).alias("max_mhz"),
        )
    )


def frequency_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each area's ten-second series. A reading with a null value does not count as a gap."""
    return find_gaps(_load_readings(spark, data_dir), AREA, READING_STEP)


def frequency_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, missing value count and mean deviation after imputation, per area and day.

    Imputation is applied to the daily totals, so the readings are aggregated only once.
    """
    daily_totals = (
        first_readings(_load_readings(spark, data_dir))
        .groupBy("area_id", clock.utc_date("ts").alias("reading_date"))
        .agg(
            count("*").alias("n_readings"),
            count("frequency_hz").alias("n"),
            F.sum(to_deviation_mhz()).alias("total"),
        )
    )
    area_window = Window.partitionBy("area_id")
    area_mean = try_divide(
        F.sum("total").over(area_window), F.sum("n").over(area_window)
    )
    n_missing = col("n_readings") - col("n")
    imputed_mean = (coalesce("total", lit(0.0)) + n_missing * area_mean) / col(
        "n_readings"
    )
    return daily_totals.select(
        "area_id",
        "reading_date",
        "n_readings",
        n_missing.alias("n_missing"),
        imputed_mean.alias("mean_deviation_mhz"),
    )


def frequency_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of ten-second slots that have a value, for every month from an area's first to its last."""
    filled_slot = when(
        col("frequency_hz").isNotNull(), clock.slot_index("ts", READING_STEP)
    )
    monthly_counts = (
        first_readings(_load_readings(spark, data_dir))
        .groupBy("area_id", clock.first_of_month("ts").alias("month"))
        .agg(count_distinct(filled_slot).alias("filled"))
    )
    month_index = year("month") * 12 + F.month("month")
    gap_months = coalesce(
        lead(month_index).over(Window.partitionBy("area_id").orderBy("month"))
        - month_index
        - 1,
        lit(0),
    )
    monthly_counts = monthly_counts.withColumn("empty_after", gap_months)
    monthly_counts = monthly_counts.withColumn(
        "later", explode(sequence(lit(0), "empty_after"))
    )

    month = add_months("month", "later")
    start, end = clock.month_bounds(month)
    n_expected = clock.slots_in_month(month, READING_STEP)
    n_filled = when(col("later") == 0, col("filled")).otherwise(0)
    return monthly_counts.select(
        "area_id",
        start.alias("month_start"),
        end.alias("month_end"),
        n_expected.alias("expected_slots"),
        n_filled.alias("filled_slots"),
        (n_filled / n_expected).alias("coverage"),
    )


def frequency_excursions(
    spark: SparkSession, data_dir: str, band_hz: float = BAND_HZ
) -> DataFrame:
    """Find contiguous episodes in which frequency stayed above or below the band, with the peak value of each."""
    readings = usable_readings(_load_readings(spark, data_dir)).select(
        "area_id", "ts", "frequency_hz", band_side(band=band_hz).alias("side")
    )
    is_contiguous = clock.micros_between("previous_ts", "ts") <= clock.to_micros(
        READING_STEP
    )
    same_episode = (col("side") == col("previous_side")) & is_contiguous
    numbered = SeriesOrder.measure(readings, AREA, ["ts"]).with_run_number(
        readings, ["ts", "side"], same_episode, "episode"
    )
    peak = when(col("side") == "low", F.min("frequency_hz")).otherwise(
        F.max("frequency_hz")
    )
    return (
        numbered.filter(col("side").isNotNull())
        .groupBy("area_id", "episode", "side")
        .agg(*_run_extent(), peak.alias("peak_hz"))
        .select("area_id", "start_ts", "end_ts", "side", "n_readings", "peak_hz")
    )


def frequency_stuck_runs(
    spark: SparkSession, data_dir: str, min_readings: int = 6
) -> DataFrame:
    """Find runs of identical values. These indicate a stuck meter, as grid frequency is never constant for long."""
    readings = usable_readings(_load_readings(spark, data_dir)).select(
        "area_id", "ts", "frequency_hz"
    )
    same_value = col("frequency_hz") == col("previous_frequency_hz")
    numbered = SeriesOrder.measure(readings, AREA, ["ts"]).with_run_number(
        readings, ["frequency_hz"], same_value, "run"
    )
    runs = numbered.groupBy("area_id", "run").agg(
        *_run_extent(), F.min("frequency_hz").alias("frequency_hz")
    )
    return runs.filter(col("n_readings") >= min_readings).drop("run")


def frequency_odd_values(
    spark: SparkSession, data_dir: str, sensitivity: Sensitivity = METER_SENSITIVITY
) -> DataFrame:
    """Detect spikes and level shifts in each area's frequency, including those that stay inside the band.

    Windows cover adjacent readings in time order, across gaps, days and months. Sizes and spreads are in mHz.
    """
    episodes = find_anomaly_episodes(
        _load_deviations(spark, data_dir), AREA, "deviation_mhz", sensitivity
    )
    return episodes.withColumnsRenamed({"n_rows": "n_readings", "size": "size_mhz"})


def frequency_despike(
    spark: SparkSession, data_dir: str, sensitivity: Sensitivity = METER_SENSITIVITY
) -> DataFrame:
    """Return each reading's deviation, with spikes and dropouts replaced by the rolling median."""
    return remove_spikes(
        _load_deviations(spark, data_dir), AREA, "deviation_mhz", sensitivity
    )


def frequency_level_segments(
    spark: SparkSession, data_dir: str, sensitivity: Sensitivity = METER_SENSITIVITY
) -> DataFrame:
    """Segment each area's series at level shifts, to show when and for how long a meter had an offset."""
    segments = level_segments(
        _load_deviations(spark, data_dir), AREA, "deviation_mhz", sensitivity
    )
    return segments.withColumnsRenamed(
        {"n_rows": "n_readings", "mean": "mean_mhz", "step": "step_mhz"}
    )


def frequency_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate frequency quantiles per area from a sketch, which avoids sorting the readings."""
    return approximate_quantiles(
        usable_readings(_load_readings(spark, data_dir)),
        AREA,
        "frequency_hz",
        percents,
        rank_error,
    )


def frequency_minute_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 500
) -> DataFrame:
    """Compute the autocorrelation of per-minute mean deviation to reveal trading cycles. Gaps are not filled."""
    minute_means = (
        usable_readings(_load_readings(spark, data_dir))
        .groupBy("area_id", clock.slot_index("ts", clock.MINUTE).alias("minute"))
        .agg(avg(to_deviation_mhz()).alias("deviation_mhz"))
    )
    lags = autocorrelation(
        materialize(minute_means), AREA, col("minute"), col("deviation_mhz"), max_lag
    )
    # A stuck meter's per-minute means differ only by rounding error, which should not count as signal.
    has_variance = col("sum_of_squares") >= 1e-9
    return lags.filter(col("n_pairs") > 0).select(
        "area_id",
        col("lag").alias("lag_minutes"),
        "n_pairs",
        when(has_variance, col("autocorrelation")).alias("autocorrelation"),
    )


def frequency_cycles(
    spark: SparkSession, data_dir: str, longest_minutes: int = 120
) -> DataFrame:
    """Detect trading cycles per area, testing every whole-minute period that divides ``longest_minutes``."""
    deviations = _load_deviations(spark, data_dir)
    return find_cycles(
        deviations, AREA, "deviation_mhz", clock.MINUTE, longest_minutes * clock.MINUTE
    )


def frequency_month_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: str = "2022-09",
    last_month: str = "2023-02",
) -> DataFrame:
    """Write all readings partitioned by year and month, then read back a range of months.

    Writes the table ``readings``.
    """
    deduplicated = with_month(first_readings(_load_readings(spark, data_dir)))
    readings = deduplicated.select(
        "area_id", "ts", *MONTH_PARTITION_COLUMNS, "reading_id", "frequency_hz"
    )
    stored = store(
        readings,
        f"{output_folder(spark, output_dir)}/readings",
        MONTH_PARTITION_COLUMNS,
    )
    return scan_months(stored, first_month, last_month)


def frequency_archive_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export deviations in mHz as one zipped CSV per area and month, and return the lines read back from them.

    Writes the directory ``archives`` and the table ``archive_list``.
    """
    folder = output_folder(spark, output_dir)
    archive_keys = ["area_id", "month"]
    readings = first_readings(_load_readings(spark, data_dir)).select(
        "area_id",
        clock.first_of_month("ts").alias("month"),
        "ts",
        to_deviation_mhz().alias("mhz"),
    )
    numbered = SeriesOrder.measure(readings, archive_keys, ["ts"]).with_position(
        readings, "seq"
    )
    lines = numbered.withColumns(
        {
            "path": frequency_files.month_path(col("month"), ".csv.zip"),
            "line": frequency_files.indexed_line(
                "seq", clock.utc_wall_time("ts"), format_fixed("mhz", 1)
            ),
        }
    )
    manifest = write_files(
        lines, f"{folder}/archives", archive_keys, frequency_files.INDEXED_HEADER
    )
    exported_lines = read_back_archives(
        store(manifest, f"{folder}/archive_list"), f"{folder}/archives"
    )
    return exported_lines.select(
        "area_id", substring_index("path", "/", -1).alias("archive_name"), "seq", "line"
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "frequency_readings")


def _load_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_readings(_load_readings(spark, data_dir)).select(
        "area_id", "ts", to_deviation_mhz().alias("deviation_mhz")
    )


def _run_extent() -> list[Column]:
    return [
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_readings"),
    ]
