"""Naive reference forecasts and their error scores."""
