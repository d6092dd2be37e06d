"""Forecasting models that are fitted and applied by Spark jobs, and stored as table rows."""
