"""Forecast reports: store and business-wide models, forecasts, bands and scores."""
