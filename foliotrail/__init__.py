"""Capture, curate and report on the daily statements of share portfolios with Apache Spark."""

__version__ = "0.1.0"
