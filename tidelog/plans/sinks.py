"""Bringing every configured sink up to date, each with its own progress and failures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tidelog.operators import delivery
from tidelog.operators.log import KAFKA_DESTINATION
from tidelog.operators.transform import InvalidPredicate, check_predicates
from tidelog.plans.common import seeded_state, write_reports
from tidelog.plans.relay import send
from tidelog.sources.batches import new_batch, read_attempt, write_batch
from tidelog.sources.tables import TableFolder

DUE = StructType([StructField("log_id", LongType()), StructField("event_id", StringType()), StructField("key", BinaryType()),
                  StructField("value", BinaryType())])


def sink_conditions(config: DataFrame, log: DataFrame) -> tuple[dict[str, Column], list[tuple[str, str, str]]]:
    """For each sink of an enabled entry, the condition under which it gets a log row; and the entries whose
    filters are no valid predicates over the log, which route nothing. The configuration is a small table."""
    routes: dict[str, list[Column]] = {}
    reports = []
    for entry in config.where("enabled").orderBy("connector_id").collect():
        try:
            filters = check_predicates(log, [f for f in entry.filters or [] if f is not None])
        except InvalidPredicate as e:
            reports.append((entry.connector_id, "bad_filter", str(e)))
            continue
        own = (F.col("connector") == entry.connector) & (F.col("table_name") == entry.table_name)
        for sink in entry.sinks or []:
            if sink:
                routes.setdefault(sink, []).append(reduce(Column.__and__, filters, own))
    return {sink: reduce(Column.__or__, conditions) for sink, conditions in routes.items()}, reports


def due_events(log: DataFrame, acks: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """One row for each log row and ``destination`` that should have it and has not acknowledged it, from
    one scan of the log for all sinks."""
    named = F.array_compact(F.array(F.lit(None).cast("string"), *(F.when(condition, F.lit(sink)) for sink, condition in conditions.items())))
    routed = log.withColumn("destination", F.explode(named)).where(~(F.col("published") & (F.col("destination") == KAFKA_DESTINATION)))
    both = ["event_id", "destination"]
    return routed.join(acks.select(both).join(routed.select(both), both, "left_semi"), both, "left_anti")


def sink_catch_up(spark: SparkSession, tables: str, now=None, state_root: str | None = None, kafka: dict | None = None) -> DataFrame:
    """Sends every configured sink the logged events it should have and has not acknowledged.

    A sink ``kafka:name`` is the topic of that name, ``file:name`` a folder of that name. Each sink's
    acks are recorded after its own send. A sink that fails is reported, the others go on, and the
    next run sends it the same events again. Returns the events that were due, by destination.
    """
    t = TableFolder(spark, tables)
    state = seeded_state(spark, t, state_root, "sink_catch_up")
    log = state.log()
    conditions, reports = sink_conditions(t.read("capture_config"), log)
    due = due_events(log, state.acks(), conditions)
    plan = due.select(F.col("id").alias("log_id"), "event_id", F.encode("event_id", "UTF-8").alias("key"),
                      delivery.message_value(due).alias("value"), "destination")
    path = write_batch(plan, f"{state.root}/sink_plans", new_batch(), partition_by=["destination"])
    staged = read_attempt(spark, path, DUE, [StructField("destination", StringType())])
    for sink in conditions:
        part, batch = staged.where(F.col("destination") == sink), new_batch()
        if part.isEmpty():
            continue
        kind, name = sink.split(":", 1) if ":" in sink else ("file", sink)
        try:
            records = part.orderBy("log_id").select("log_id", F.lit(name).alias("topic"), "key", "value")
            send(records, f"{state.root}/sinks/{kind}/{name}", batch, kafka if kind == "kafka" else None)
            stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
            state.append_acks(part.select("event_id", "destination", stamp.alias("published_at")), batch_id=batch)
        except Exception as e:  # one failing sink does not stop the others
            reports.append((sink, "send_failed", str(e)))
    write_reports(spark, state.root, reports)
    return staged.select("log_id", "destination", "key", "value")
