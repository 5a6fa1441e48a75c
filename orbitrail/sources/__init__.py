"""Data sources and sinks: captures, topics, the archive and keyed tables."""
