"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive months late and must still be processed, so no job sets a watermark. State uses the
most granular key possible (booking or event, never facility) and is always an aggregation, so that
partial aggregation combines duplicates before the shuffle.
"""
