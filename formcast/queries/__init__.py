"""Predefined queries. Each takes a SparkSession and the raw data directory and returns a DataFrame.

Queries use the project's default settings and write any outputs to a new directory under
``spark.checkpoint.dir``. For custom paths and settings, use the jobs in ``formcast.plans``.
"""
