"""Whole jobs.  Each public job takes ``(spark, data_dir, ...)`` where
``data_dir`` holds the landed raw tables, and returns a DataFrame."""
