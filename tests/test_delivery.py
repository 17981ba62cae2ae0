"""Messages, routing, dead letters and relay failure handling."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidelog.operators import delivery
from tidelog.operators.capture import log_to_events, events_to_log
from tidelog.plans import reports
from tidelog.sources.state import CaptureState


def test_messages_round_trip_to_log_columns(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "odd", "cdc_log.parquet"))
    msgs = {r["event_id"]: r for r in delivery.events_to_messages(log).collect()}
    for r in log.limit(300).collect():
        m = msgs[r["event_id"]]
        assert m["key"].decode() == r["event_id"]
        v = json.loads(m["value"].decode())
        assert v["source"]["table"] == r["table_name"] and v["operation"] == r["operation"]
        assert ("before" in v) == (r["before_data"] is not None)
        if r["after_data"] is not None:
            assert v["after"] == json.loads(r["after_data"])
        assert v["schema_version"] == 1 and v["timestamp"].endswith("Z")


def test_log_events_log_round_trip(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "cdc_log.parquet"))
    back = events_to_log(log_to_events(log))
    cols = [c for c in back.columns if c not in ("published", "published_at", "created_at")]
    assert back.select(*cols).exceptAll(log.select(*cols)).count() == 0
    assert back.where(F.col("published") | F.col("published_at").isNotNull()).count() == 0


# Raw topic records made up for the test: broken encodings and malformed events.
GOOD = {"event_id": "e1", "source": {"connector": "postgres", "database": "d", "schema": "s", "table": "t",
                                     "ts": "2024-03-01T00:00:00Z"},
        "operation": "UPSERT", "after": {"id": 1}, "schema_version": 1, "timestamp": "2024-03-01T00:00:01.5Z"}


def _v(**change):
    e = json.loads(json.dumps(GOOD))
    for k, val in change.items():
        if val is ...:
            e.pop(k)
        else:
            e[k] = val
    return json.dumps(e).encode()


@pytest.mark.parametrize("value,reason", [
    (json.dumps(GOOD).encode(), None),
    (None, "null_value"),
    (b"\xff\xfe{}", "not_utf8"),
    (b'{"event_id": "e1"', "not_json"),
    (b"[1, 2]", "not_json"),
    (_v(event_id=...), "missing_field"),
    (_v(event_id=5), "missing_field"),
    (_v(schema_version="1"), "missing_field"),
    (_v(source={"connector": "p"}), "missing_field"),
    (_v(operation="MERGE"), "bad_operation"),
    (_v(source={**GOOD["source"], "ts": "yesterday"}), "bad_timestamp"),
    (_v(timestamp="2024-03-01 00:00:00"), "bad_timestamp"),
])
def test_dead_letter_reasons(spark, value, reason):
    df = spark.createDataFrame([(0, 1, value)], "partition int, offset bigint, value binary")
    r = delivery.dead_letter(df).first()
    assert r["reason"] == reason and r["valid"] == (reason is None)
    assert r["event_id"] == ("e1" if reason is None else None) and r["raw"] == value


def test_keyed_messages_laws(spark, data_root):
    out = reports.keyed_messages(spark, os.path.join(data_root, "sf0.001"))
    rows = out.collect()
    part_of_key, pos = {}, {}
    for r in rows:
        assert part_of_key.setdefault(r["key"], r["partition"]) == r["partition"] and 0 <= r["partition"] < 12
        pos.setdefault(r["partition"], []).append(r["position"])
    for p in pos.values():
        assert sorted(p) == list(range(1, len(p) + 1))


def _reason_in_python(value):
    """The record checks written directly in Python, as an independent oracle."""
    import datetime as dt
    import re

    if value is None:
        return None, "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"

    def is_str(x):
        return isinstance(x, str)

    src = obj.get("source")
    ok = (is_str(obj.get("event_id")) and isinstance(src, dict)
          and all(is_str(src.get(k)) for k in ("connector", "database", "schema", "table", "ts"))
          and is_str(obj.get("operation"))
          and isinstance(obj.get("schema_version"), int) and not isinstance(obj.get("schema_version"), bool)
          and is_str(obj.get("timestamp")))
    if not ok:
        return None, "missing_field"
    if obj["operation"] not in ("INSERT", "UPDATE", "DELETE", "UPSERT"):
        return None, "bad_operation"
    pat = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")

    def ts_ok(t):
        if not pat.match(t):
            return False
        try:
            dt.datetime.fromisoformat(re.sub(r"(\.\d{6})\d+", r"\1", t).replace("Z", "+00:00"))
            return True
        except ValueError:
            return False

    if not (ts_ok(src["ts"]) and ts_ok(obj["timestamp"])):
        return None, "bad_timestamp"
    return obj["event_id"], None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dead_letter_matches_python_rules(spark, data_root, folder):
    path = os.path.join(data_root, folder, "topic_messages.parquet")
    records = spark.read.parquet(path)
    got = {(r["partition"], r["offset"]): (r["event_id"], r["reason"]) for r in delivery.dead_letter(records).collect()}
    for r in records.collect():
        assert got[(r["partition"], r["offset"])] == _reason_in_python(r["value"]), (r["partition"], r["offset"])


def test_a_malformed_image_fails_the_send(spark, scratch):
    """The images are made up for the test."""
    from tidelog.sources.state import LOG_SCHEMA

    def values(*images):
        now = dt.datetime(2024, 3, 1)
        rows = [(i, f"e{i}", "c", "d", "s", "t", "UPSERT", None, image, 1, now, now, False, None, now) for i, image in enumerate(images)]
        return [json.loads(r.value).get("after", "left out") for r in delivery.events_to_messages(spark.createDataFrame(rows, LOG_SCHEMA)).collect()]

    assert values('{"b":[1,null]}', " ", None, "{}", "null") == [{"b": [1, None]}, "left out", "left out", {}, None]
    for bad in ('{"a":1} junk', '{"a":1},{"b":2}', '{"a":'):
        with pytest.raises(Exception, match="MALFORMED_RECORD|not one JSON value"):
            values('{"a":1}', bad)
