"""Sentiment analytics for product reviews on Apache Spark."""

__version__ = "0.1.0"
