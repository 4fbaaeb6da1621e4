"""Bulk-load and summarise the CSV and JSON output folders of single-machine installations."""
