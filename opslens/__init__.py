"""Service-log and event-stream analytics on Apache Spark."""

__version__ = "0.1.0"
