"""Readers of the landed raw tables, typed ingestion and the table store."""
