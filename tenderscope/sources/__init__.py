"""Scans and sinks: landed register rows, API pages, staged Parquet, CSV and JSON exports."""
