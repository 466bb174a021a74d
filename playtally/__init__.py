"""Churn, gameplay and economy analytics for puzzle-game telemetry, on Apache Spark."""

__version__ = "0.1.0"
