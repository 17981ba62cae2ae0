"""Offsets, strict records and numbering do not depend on the driver's clock, trailing text or batch size."""

import time

import pytest
from pyspark.sql import functions as F

from tidelog.operators.delivery import dead_letter
from tidelog.sources import state as store


@pytest.fixture
def berlin(monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_text_after_the_record_is_not_json(spark):
    # A made-up event, then the same with text after it.
    event = ('{"event_id":"e","source":{"connector":"c","database":"d","schema":"s","table":"t","ts":"2024-03-01T00:00:00Z"},'
             '"operation":"INSERT","schema_version":1,"timestamp":"2024-03-01T00:00:00Z"}')
    values = [event, f" {event}\n", f"{event} junk", event + event, f"{event},{event}", f"{event}] junk", f'{event},"x"]']
    rows = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    got = {r.offset: r.reason for r in dead_letter(rows).collect()}
    assert got == {0: None, 1: None, **{i: "not_json" for i in range(2, 7)}}


def test_a_batch_over_many_tasks_is_numbered_in_arrival_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_TASK", 50)
    base = F.timestamp_seconds(F.lit(1709251200))
    events = spark.range(400).select(
        F.format_string("e%05d", "id").alias("event_id"), *[F.lit("x").alias(c) for c in (
            "connector", "database_name", "schema_name", "table_name", "operation", "before_data", "after_data", "row_key")],
        F.lit(1).alias("schema_version"), base.alias("source_timestamp"), base.alias("ingest_timestamp"))
    log = store.CaptureState(spark, f"{scratch}/numbered")
    log.append_events(events.where("event_id < 'e00300'"))
    log.append_events(events)
    rows = [r.event_id for r in log.log().orderBy("id").collect()]
    assert rows == sorted(rows) and len(rows) == 400
    assert log.log().select("id").distinct().count() == 400
