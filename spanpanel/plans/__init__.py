"""Batch jobs for ingestion, cleaning, building the daily panel and refreshing their outputs."""
