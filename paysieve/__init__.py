"""Fraud analytics for person-to-person payments on Apache Spark."""

__version__ = "0.1.0"
