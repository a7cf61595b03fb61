"""Ambulance-dispatch analytics on Apache Spark: from broker messages to response-time marts."""

__version__ = "0.1.0"
