"""Hourly demand analytics and forecasting for bike-share networks, on Apache Spark."""

__version__ = "0.1.0"
