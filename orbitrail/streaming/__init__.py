"""Structured Streaming jobs.

Each ``start_*`` function takes a source, its sinks and a :class:`~.batches.Progress`, and returns
the running query. The named queries in the same modules replay captured data through these jobs.
"""
