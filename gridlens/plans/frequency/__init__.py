"""Grid frequency jobs for the meter feed, monthly files and forecasts."""

from gridlens.plans.frequency.bulk import frequency_bulk_load
from gridlens.plans.frequency.feed import (
    frequency_archive_export,
    frequency_clip_band,
    frequency_cycles,
    frequency_daily_quality,
    frequency_dedup_first,
    frequency_despike,
    frequency_excursions,
    frequency_gap_report,
    frequency_head,
    frequency_impute_mean,
    frequency_level_segments,
    frequency_minute_autocorrelation,
    frequency_month_coverage,
    frequency_month_scan,
    frequency_odd_values,
    frequency_plot_envelope,
    frequency_quantiles_approx,
    frequency_stuck_runs,
)
from gridlens.plans.frequency.files import (
    archive_times_to_utc,
    frequency_clean_months,
    frequency_file_audit,
    frequency_profile_files,
    frequency_raw_to_profile,
    frequency_restore_archives,
)
from gridlens.plans.frequency.forecast import frequency_forecast
from gridlens.plans.frequency.incremental import frequency_incremental_load
from gridlens.plans.frequency.live import (
    frequency_clean_stream,
    frequency_feed_health_stream,
    frequency_gap_stream,
    frequency_window_stream,
)
from gridlens.plans.frequency.summaries import (
    frequency_range_lookup,
    frequency_range_summaries,
)

__all__ = [
    "archive_times_to_utc",
    "frequency_archive_export",
    "frequency_bulk_load",
    "frequency_clean_months",
    "frequency_clean_stream",
    "frequency_clip_band",
    "frequency_cycles",
    "frequency_daily_quality",
    "frequency_dedup_first",
    "frequency_despike",
    "frequency_excursions",
    "frequency_feed_health_stream",
    "frequency_file_audit",
    "frequency_forecast",
    "frequency_gap_report",
    "frequency_gap_stream",
    "frequency_head",
    "frequency_impute_mean",
    "frequency_incremental_load",
    "frequency_level_segments",
    "frequency_minute_autocorrelation",
    "frequency_month_coverage",
    "frequency_month_scan",
    "frequency_odd_values",
    "frequency_plot_envelope",
    "frequency_profile_files",
    "frequency_quantiles_approx",
    "frequency_range_lookup",
    "frequency_range_summaries",
    "frequency_raw_to_profile",
    "frequency_restore_archives",
    "frequency_stuck_runs",
    "frequency_window_stream",
]
