"""Jobs on the hourly market table: lag features and boosted price models."""

from gridlens.plans.market.day_ahead import market_day_ahead_forecast
from gridlens.plans.market.live import market_features_stream

__all__ = [
    "market_day_ahead_forecast",
    "market_features_stream",
]
