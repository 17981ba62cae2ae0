"""tidelog: change-data capture on Spark.

Captures changed rows from tables and change feeds, wraps them in a common change
event, keeps them in an append-only, deduplicated event log with resumable offsets,
delivers them at least once to topic or file sinks, and derives projections,
histories, schema versions and pipeline metrics from that log.

Every operator is a DataFrame -> DataFrame function; I/O happens only in
``tidelog.sources`` (reading tables and state) and ``tidelog.plans`` /
``tidelog.streaming`` (jobs that write state).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
