"""Delivery: change events encoded as topic messages, routing and validation."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.images import MESSAGE_JSON_OPTIONS, row_key
from tidelog.functions.time import parse_offset
from tidelog.operators.ordered import ordered_position

TOPIC = "cdc-events"
OPERATIONS = ("INSERT", "UPDATE", "DELETE", "UPSERT")


def _listed(text: Column, mark: str) -> Column:
    """The text as the first item of a JSON list that ends in ``mark``. The parser ignores what
    follows a value; the mark is the second item only if the text is exactly one value."""
    return F.concat(F.lit("["), text, F.lit(f',"{mark}"]'))


def embedded_image(image: str) -> Column:
    """An image column as a JSON value, NULL if it is blank. Text that is not exactly one JSON value fails the query."""
    mark = secrets.token_hex(16)
    text = F.nullif(F.trim(image), F.lit(""))
    listed = F.parse_json(_listed(text, mark))
    whole = F.try_variant_get(listed, "$[1]", "string") == mark
    broken = F.raise_error(F.concat(F.lit("image is not one JSON value: "), F.left(text, F.lit(200)))).cast("variant")
    return F.when(text.isNotNull(), F.when(whole, F.variant_get(listed, "$[0]", "variant")).otherwise(broken))


def message_value(log: DataFrame) -> Column:
    """The event JSON of a log row: images embedded as JSON values (absent ones
    omitted, inner NULLs kept), times RFC 3339 UTC with microseconds. A malformed
    image fails the whole batch rather than being sent cut short."""
    event = F.struct(
        F.col("event_id"),
        F.struct(F.col("connector").alias("connector"), F.col("database_name").alias("database"),
                 F.col("schema_name").alias("schema"), F.col("table_name").alias("table"),
                 F.col("source_timestamp").alias("ts")).alias("source"),
        F.col("operation"),
        embedded_image("before_data").alias("before"),
        embedded_image("after_data").alias("after"),
        F.col("schema_version"),
        F.col("ingest_timestamp").alias("timestamp"),
    )
    return F.encode(F.to_json(event, MESSAGE_JSON_OPTIONS), "UTF-8")


def events_to_messages(log: DataFrame) -> DataFrame:
    """One message per log row: key is the event id (UTF-8), value the event JSON."""
    return log.select("event_id", F.encode("event_id", "UTF-8").alias("key"), message_value(log).alias("value"))


def topic_records(log: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Records for a topic sink: (topic, key, value), keyed by event id."""
    return log.select(F.lit(topic).alias("topic"), F.encode("event_id", "UTF-8").alias("key"),
                      message_value(log).alias("value"))


def keyed_messages(log: DataFrame, partitions: int = 12) -> DataFrame:
    """Messages keyed by source row (``table:key``) so each row's changes share a
    partition; ``position`` numbers them from 1 per partition in change order."""
    keyed = log.select(
        "event_id", "source_timestamp", "id",
        F.encode(F.concat(F.col("table_name"), F.lit(":"), F.coalesce(row_key().cast("string"), F.lit(""))),
                 "UTF-8").alias("key"))
    keyed = keyed.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    placed = ordered_position(keyed, ["partition"], ["source_timestamp", "id"], out="position")
    return placed.select("event_id", "key", "partition", "position")


def route_events(log: DataFrame, config: DataFrame) -> DataFrame:
    """One copy of each log row per destination of the enabled routes whose connector
    and table match it exactly; a destination reached twice counts once."""
    routes = (config.where(F.col("enabled"))
              .select("connector", "table_name", F.explode("sinks").alias("destination"))
              .where(F.col("destination").isNotNull()).distinct())
    # Routes are distinct per (connector, table, destination), so each log row
    # meets each destination once: no distinct over the (large) output is needed.
    return (log.select("id", "event_id", "connector", "table_name")
            .join(routes, ["connector", "table_name"])
            .select("id", "event_id", "destination"))


# --- validation of raw topic records -------------------------------------------------

_JSON_WS = " \t\n\r"


def _is_integer_type(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")


# Fields every change event must carry: (path, required JSON kind).
REQUIRED_FIELDS = [
    ("$.event_id", "string"),
    ("$.source", "object"),
    ("$.source.connector", "string"),
    ("$.source.database", "string"),
    ("$.source.schema", "string"),
    ("$.source.table", "string"),
    ("$.source.ts", "string"),
    ("$.operation", "string"),
    ("$.schema_version", "integer"),
    ("$.timestamp", "string"),
]


def with_record_checks(records: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``_reason`` and ``_event_id`` to raw records: reason is NULL when the value
    is a valid change event, else the first failing check of null_value, not_utf8,
    not_json, missing_field, bad_operation, bad_timestamp.

    The value is parsed once into a VARIANT in its own projection step, and each
    field's type is read once, so the checks never parse a record twice."""
    raw = F.col(value)
    text = raw.cast("string")
    mark = secrets.token_hex(16)
    listed = F.try_parse_json(_listed(F.col("_text"), mark))
    whole = F.try_variant_get("_list", "$[1]", "string") == mark
    step = records.withColumn("_text", text).withColumn("_list", listed)
    step = step.withColumn("_v", F.when(whole, F.try_variant_get("_list", "$[0]", "variant"))).drop("_list")
    kinds = [F.schema_of_variant(F.try_variant_get(F.col("_v"), path, "variant")).alias(f"_k{i}")
             for i, (path, _) in enumerate(REQUIRED_FIELDS)]
    step = step.withColumn("_kinds", F.struct(F.schema_of_variant("_v").alias("_root"), *kinds))
    step = step.withColumn("_fields", F.struct(
        F.try_variant_get(F.col("_v"), "$.operation", "string").alias("op"),
        F.try_variant_get(F.col("_v"), "$.source.ts", "string").alias("ts"),
        F.try_variant_get(F.col("_v"), "$.timestamp", "string").alias("timestamp"),
        F.try_variant_get(F.col("_v"), "$.event_id", "string").alias("event_id")))
    ok = F.lit(True)
    for i, (_, kind) in enumerate(REQUIRED_FIELDS):
        t = F.col(f"_kinds._k{i}")
        if kind == "string":
            ok = ok & (t == "STRING")
        elif kind == "object":
            ok = ok & t.startswith("OBJECT")
        else:
            ok = ok & _is_integer_type(t)
    is_obj = F.ltrim(F.col("_text"), F.lit(_JSON_WS)).startswith("{") & F.col("_kinds._root").startswith("OBJECT")
    ts_ok = (parse_offset(F.col("_fields.ts")).isNotNull() & parse_offset(F.col("_fields.timestamp")).isNotNull())
    reason = (F.when(raw.isNull(), F.lit("null_value"))
              .when(~F.is_valid_utf8("_text"), F.lit("not_utf8"))
              .when(F.col("_v").isNull() | ~F.coalesce(is_obj, F.lit(False)), F.lit("not_json"))
              .when(~F.coalesce(ok, F.lit(False)), F.lit("missing_field"))
              .when(~F.col("_fields.op").isin(*OPERATIONS), F.lit("bad_operation"))
              .when(~ts_ok, F.lit("bad_timestamp")))
    out = step.withColumn("_reason", reason)
    out = out.withColumn("_event_id", F.when(F.col("_reason").isNull(), F.col("_fields.event_id")))
    return out.drop("_text", "_v", "_kinds", "_fields")


def dead_letter(records: DataFrame) -> DataFrame:
    """Every raw record classified: valid change events, and rejects that keep the raw
    bytes and the first failing check as reason. The record key plays no part."""
    checked = with_record_checks(records)
    return checked.select("partition", "offset", F.col("_reason").isNull().alias("valid"),
                          F.col("_reason").alias("reason"), F.col("_event_id").alias("event_id"),
                          F.col("value").alias("raw"))


def topic_events(records: DataFrame) -> DataFrame:
    """Every raw record with what a consumer needs of it: ``reason`` if it is to be set aside (the
    failed check, or no_row_key), else the event's id, table, row key (the integer id of its after
    image, else of its before image), operation, after image and times."""
    checked = with_record_checks(records)
    event = F.try_parse_json(F.when(F.col("_reason").isNull(), F.col("value").cast("string")))
    parsed = checked.withColumn("_event", event)

    def field(path: str, kind: str = "string") -> Column:
        return F.try_variant_get("_event", path, kind)

    def key(image: str) -> Column:
        whole = _is_integer_type(F.schema_of_variant(field(f"$.{image}.id", "variant")))
        return F.when(whole, field(f"$.{image}.id", "bigint"))

    after = F.to_json(field("$.after", "variant"))
    out = parsed.withColumn("row_key", F.coalesce(key("after"), key("before")))
    return out.select(
        "partition", "offset", "timestamp", "value",
        F.coalesce("_reason", F.when(F.col("row_key").isNull(), F.lit("no_row_key"))).alias("reason"),
        F.col("_event_id").alias("event_id"), field("$.source.table").alias("table_name"), "row_key", field("$.operation").alias("operation"),
        F.when(after != "null", after).alias("image"), parse_offset(field("$.source.ts")).alias("source_timestamp"),
        parse_offset(field("$.timestamp")).alias("captured_at"))


def current_rows(events: DataFrame) -> DataFrame:
    """The current row of every source row, from consumed events in any order and with repeats.

    Of records that share an event id the first in the topic counts; of a row's events the last in
    change order (source time, capture time, event id) decides. Both are aggregations that combine
    before they shuffle, so neither a busy row nor an event sent very often fills a task.
    """
    event = F.struct("table_name", "row_key", "source_timestamp", "captured_at", "operation", "image")
    once = events.groupBy("event_id").agg(F.min_by(event, F.struct("timestamp", "partition", "offset")).alias("e")).select("event_id", "e.*")
    last = once.groupBy("table_name", "row_key").agg(
        F.max_by(F.struct("operation", "image", "source_timestamp", "event_id"), F.struct("source_timestamp", "captured_at", "event_id")).alias("e"))
    return last.where((F.col("e.operation") != "DELETE") & F.col("e.image").isNotNull()).select(
        "table_name", "row_key", "e.image", F.col("e.source_timestamp").alias("last_source_timestamp"), F.col("e.event_id").alias("last_event_id"))
