"""Analyse and predict engagement with text posts on Apache Spark."""

__version__ = "0.1.0"
