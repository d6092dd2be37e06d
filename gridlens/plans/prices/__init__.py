"""Spot price jobs: ingestion, profiling, feature preparation, forecasting and evaluation."""

from gridlens.plans.prices.from_files import price_forecast_from_files
from gridlens.plans.prices.history import forecast_monthly_accuracy, forecast_rescore
from gridlens.plans.prices.ingest import price_ingest_files, price_upsert
from gridlens.plans.prices.inputs import (
    price_calendar_covariates,
    price_scaler_fit,
    price_split_scale,
    price_training_windows,
)
from gridlens.plans.prices.live import forecast_accuracy_stream
from gridlens.plans.prices.profiles import (
    price_autocorrelation,
    price_cycles,
    price_decomposition,
    price_describe,
    price_regular_grid,
    price_seasonality,
    price_series_extent,
)
from gridlens.plans.prices.ridge import (
    price_autoregression_fit,
    price_backtest,
    price_recursive_forecast,
)

__all__ = [
    "forecast_accuracy_stream",
    "forecast_monthly_accuracy",
    "forecast_rescore",
    "price_autocorrelation",
    "price_autoregression_fit",
    "price_backtest",
    "price_calendar_covariates",
    "price_cycles",
    "price_decomposition",
    "price_describe",
    "price_forecast_from_files",
    "price_ingest_files",
    "price_recursive_forecast",
    "price_regular_grid",
    "price_scaler_fit",
    "price_seasonality",
    "price_series_extent",
    "price_split_scale",
    "price_training_windows",
    "price_upsert",
]
