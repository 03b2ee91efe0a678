"""Streaming jobs that update tables incrementally from feed rows, valuations and change records.

Every job's result depends only on which rows have arrived, never on their order or batching.
Rows may arrive months late, so there are no watermarks and late data is never dropped.
"""
