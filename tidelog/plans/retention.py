"""Keeping long-running state small: old events archived, sinks compacted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.operators import log as logops
from tidelog.plans.common import seeded_state, write_reports
from tidelog.plans.sinks import due_events, sink_conditions
from tidelog.sources.tables import TableFolder
from tidelog.streaming.jobs import delta_totals, latest_changes, read_live_projection, window_totals
from tidelog.streaming.sinks import compact


def log_retention(spark: SparkSession, tables: str, cutoff: str = "2024-03-24T00:00:00Z", state_root: str | None = None) -> DataFrame:
    """Moves events logged before ``cutoff`` to an archive, but for those that a sink still waits for, the
    last change of each row, and events that name no row.

    Relays, sinks and projections give the same results as before, and archived events are
    still skipped when they are captured again. A run that stops half-way has moved nothing.
    Returns every event of the log with the reason why it stays, or NULL if it moved.
    """
    t = TableFolder(spark, tables)
    state = seeded_state(spark, t, state_root, "log_retention")
    reports = []

    def decide(log: DataFrame) -> DataFrame:
        acks = state.acks()
        conditions, problems = sink_conditions(t.read("capture_config"), log)
        reports.extend(problems)
        waiting = logops.pending(log, acks).select("id")
        if conditions:
            waiting = waiting.union(due_events(log, acks, conditions).select("id"))
        return logops.kept_for(log, waiting, cutoff)

    moved = state.archive_events(decide)
    write_reports(spark, state.root, reports)
    return moved


def compact_mirror(spark: SparkSession, sink: str) -> DataFrame:
    """Writes a live mirror's batch folders as one table, deletes included, and returns the mirror as read."""
    compact(spark, sink, latest_changes)
    return read_live_projection(spark, sink)


def compact_aggregate(spark: SparkSession, root: str) -> bool:
    """Writes the signed changes of a live aggregate as one row per group; false if there was nothing new."""
    return compact(spark, f"{root}/deltas", delta_totals)


def compact_window_counts(spark: SparkSession, sink: str) -> bool:
    """Writes the window counts of all batches as one row per window; false if there was nothing new."""
    return compact(spark, sink, window_totals)
