"""Structured Streaming jobs over file sources: continuous capture, windowed change
counts, sessions, live projections and aggregates, and consumer-side dedup.

Stateful aggregations keep their state in the query checkpoint and emit changed
rows in update mode; ``tidelog.streaming.sinks`` writes each micro-batch to its own
batch folder (replaced on retry), so a restart neither loses nor repeats output.
"""
