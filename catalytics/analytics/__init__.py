"""Catalogue analytics: summaries, business questions, dashboard views and approximate aggregates.

Genre cardinality is low and does not grow with the catalogue, so genre-level DataFrames are ranked
with unpartitioned windows. Tracks and artists are unbounded and never move to a single partition.
"""
