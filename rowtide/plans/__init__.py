"""Predefined jobs that run on a data directory from the school's sales database.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``out``, which defaults to a temporary directory that lasts for the lifetime of the application.
Deployment-specific dates, thresholds and table names are defined here, never in the operators.
"""
