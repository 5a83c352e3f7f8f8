"""Batch jobs that move data: ingestion, the daily load, backfill, cleaning and exports."""
