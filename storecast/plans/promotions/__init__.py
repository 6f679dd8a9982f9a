"""Promotion reports: sales matched to promotion periods, per store and platform."""
