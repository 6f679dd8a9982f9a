"""Ingest jobs: raw extracts into typed tables, a quarantine and the store dimension."""
