"""Readers for the export service, landed JSON, daily CSV files and the archive tables."""
