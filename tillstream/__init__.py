"""Ingestion and analytics for a restaurant chain's order streams, built on Spark."""

__version__ = "0.1.0"
