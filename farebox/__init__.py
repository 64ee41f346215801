"""Taxi-trip analytics on Apache Spark: cleaning, summaries, fare models and streaming jobs."""

__version__ = "0.1.0"
