"""Streaming ingestion, aggregation and scoring jobs that incrementally update stored tables.

Late data is always accepted, so the streams use no watermark. Results do not depend on arrival
order, batch boundaries or restarts.
"""
