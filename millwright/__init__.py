"""Governed analytics for industrial sensor time series, on Apache Spark."""

__version__ = "0.2.0"
