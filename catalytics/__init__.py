"""Spark jobs for music catalogue ingestion, analytics and hit prediction."""

__version__ = "0.1.0"
