"""Forecast basketball players' points, rebounds and assists with Apache Spark."""

__version__ = "0.1.0"
