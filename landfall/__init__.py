"""Warehouse loads and analytics for border arrivals and climate history, on Apache Spark."""

__version__ = "0.1.0"
