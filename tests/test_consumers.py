"""The topic consumed into tables, and sinks brought up to date, against plain Python. Records and images are made up for the tests."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.test_delivery import _reason_in_python
from tidelog.functions.images import canonical_image
from tidelog.plans import sinks, streams
from tidelog.plans.common import REPORT_SCHEMA
from tidelog.sources.batches import read_batches

RECORD = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def _current(records):
    """The same tables, row by row."""
    first, rows, rejects = {}, {}, 0
    for r in records:
        event_id, reason = _reason_in_python(r.value)
        event = None if reason else json.loads(bytes(r.value))
        keys = [] if reason else [(event.get(i) or {}).get("id") for i in ("after", "before")]
        key = next((k for k in keys if type(k) is int), None)
        if key is None:
            rejects += 1
        elif event_id not in first or (r.timestamp, r.partition, r.offset) < first[event_id][0]:
            first[event_id] = ((r.timestamp, r.partition, r.offset), key, event)
    time = lambda t: dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    for event_id, (_, key, e) in first.items():
        order = (time(e["source"]["ts"]), time(e["timestamp"]), event_id)
        row = (e["source"]["table"], key)
        if row not in rows or order > rows[row][0]:
            rows[row] = (order, e)
    return {row: (order[2], e["after"]) for row, (order, e) in rows.items() if e["operation"] != "DELETE" and e.get("after")}, rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_to_tables(spark, data_root, scratch, folder):
    source = spark.read.parquet(os.path.join(data_root, folder, "topic_messages.parquet"))
    want, rejects = _current(source.collect())
    target = f"{scratch}/tables/topic_messages.parquet"
    for part in (2, 0, 1):  # arrives in another order, with a stop after each part
        source.where(F.pmod(F.xxhash64("offset", "partition"), F.lit(3)) == part).coalesce(2).write.mode("append").parquet(target)
        got = streams.topic_to_tables(spark, f"{scratch}/tables", state_root=f"{scratch}/s", max_files=1)
    assert {(r.table_name, r.row_key): (r.last_event_id, json.loads(r.image)) for r in got.collect()} == want
    assert read_batches(spark, f"{scratch}/s/dead_letters", streams.TOPIC_EVENTS).count() == rejects


def test_a_very_busy_row_and_resent_events(spark, scratch):
    rng, records = random.Random(1), []
    for n in range(600):
        key = 1 if n % 3 else rng.randrange(2, 9)
        event = {"event_id": f"e{n // 2 if n % 7 == 0 else n}", "source": {"connector": "c", "database": "d", "schema": "s", "table": "t",
                                                                         "ts": f"2024-03-01T00:00:{rng.randrange(60):02d}+01:00"},
                 "operation": rng.choice(["UPSERT", "DELETE"]), "after": {"id": key, "n": n}, "schema_version": 1, "timestamp": "2024-03-01T09:00:00Z"}
        records.append(("x", n % 4, n, None, json.dumps(event).encode(), dt.datetime(2024, 3, 2, 0, rng.randrange(60))))
    table = spark.createDataFrame(records, RECORD)
    table.write.parquet(f"{scratch}/tables/topic_messages.parquet")
    got = streams.topic_to_tables(spark, f"{scratch}/tables", state_root=f"{scratch}/s").collect()
    assert {(r.table_name, r.row_key): (r.last_event_id, json.loads(r.image)) for r in got} == _current(table.collect())[0]


def test_each_sink_catches_up_on_its_own(spark, data_root, scratch, monkeypatch):
    folder, root = os.path.join(data_root, "sf0.001"), f"{scratch}/s"
    send = sinks.send

    def file_fails(records, sink, *args):
        if "/file/" in sink:
            raise RuntimeError("made up for the test: the folder is read-only")
        send(records, sink, *args)

    monkeypatch.setattr(sinks, "send", file_fails)
    first = sinks.sink_catch_up(spark, folder, state_root=root)
    monkeypatch.undo()
    log = {r.id: r for r in spark.read.parquet(f"{folder}/cdc_log.parquet").collect()}
    acked = {(r.event_id, r.destination) for r in spark.read.parquet(f"{folder}/delivery_acks.parquet").collect()}
    want = set()
    for r in log.values():
        if (r.connector, r.table_name) in (("postgres", "shop_orders"), ("pgoutput", "account_profiles"), ("postgres", "account_profiles")):
            for sink in ("kafka:cdc-events", "file:archive") if r.table_name == "shop_orders" else ("kafka:cdc-events",):
                if (r.event_id, sink) not in acked and not (sink == "kafka:cdc-events" and r.published):
                    want.add((r.id, sink))
    assert {(r.log_id, r.destination) for r in first.collect()} == want and len({s for _, s in want}) == 2
    problems = {r.problem for r in spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/reports").collect()}
    assert problems == {"send_failed", "bad_filter"}
    second = sinks.sink_catch_up(spark, folder, state_root=root)
    assert {(r.log_id, r.destination) for r in second.collect()} == {w for w in want if w[1] == "file:archive"}
    assert sinks.sink_catch_up(spark, folder, state_root=root).isEmpty()


def test_images_compare_as_json_values(spark):
    images = ['{"a":1e2,"b":["1.0",1.50,"x\\"2.0"]}', '{"b":["1.0",1.5,"x\\"2.0"],"a":100}', '{"a":100.0,"b":["1",1.5,"x\\"2.0"]}']
    got = [r[0] for r in spark.createDataFrame([(i,) for i in images], "i string").select(canonical_image("i")).collect()]
    assert got[0] == got[1] != got[2]
