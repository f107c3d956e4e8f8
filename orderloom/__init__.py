"""Retail order ingestion, data quality and inventory analytics on Apache Spark."""

__version__ = "0.1.0"
