"""Structured Streaming versions of the batch jobs, for continuously arriving records.

``tables`` defines the streaming queries, which accept any streaming DataFrame. ``jobs`` runs each query over a
stored table using ``backfill``.
"""
