"""Read-only jobs over the event log, acks, offsets and source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators import capture, changes, delivery, enrichment, log as logops, observe, offsets, projection, schema, transform
from tidelog.sources.tables import TableFolder

ORDERS = capture.SourceMeta(table="shop_orders")


def _t(spark: SparkSession, tables: str) -> TableFolder:
    return TableFolder(spark, tables)


def table_scan(spark: SparkSession, tables: str, table: str = "shop_orders") -> DataFrame:
    """Every row and column of a source table, with the schema it has at read time."""
    return _t(spark, tables).read(table)


def incremental_filter(spark: SparkSession, tables: str, offset: str = "2024-03-15T00:00:00Z") -> DataFrame:
    """shop_orders rows changed strictly after the offset."""
    df = _t(spark, tables).read("shop_orders")
    return capture.incremental_filter(df, "updated_at", offset).select("id", "updated_at")


def poll_page(spark: SparkSession, tables: str, offset: str = "2024-03-15T00:00:00Z", page_size: int = 100) -> DataFrame:
    """The oldest page after the offset, ties at its last time included."""
    df = _t(spark, tables).read("shop_orders").select("id", "updated_at")
    return capture.poll_page(df, "updated_at", offset, page_size)


def row_images(spark: SparkSession, tables: str) -> DataFrame:
    """shop_orders rows as JSON images."""
    return capture.row_images(_t(spark, tables).read("shop_orders"))


def assign_event_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Deterministic event ids of the current shop_orders row versions."""
    df = _t(spark, tables).read("shop_orders").where(F.col("updated_at").isNotNull())
    ids = capture.change_id(ORDERS, F.col("id").cast("string"), F.col("updated_at"), F.lit(capture.UPSERT))
    return df.select("id", "updated_at", ids.alias("event_id"))


def change_envelope(spark: SparkSession, tables: str, now=None) -> DataFrame:
    """Nested change events of the current shop_orders row versions."""
    df = _t(spark, tables).read("shop_orders").where(F.col("updated_at").isNotNull())
    return capture.change_envelope(df, ORDERS, now)


def uncapturable_rows(spark: SparkSession, tables: str, now: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """shop_orders rows that watermark polling cannot capture correctly."""
    return capture.uncapturable_rows(_t(spark, tables).read("shop_orders"), now)


def normalize_images(spark: SparkSession, tables: str) -> DataFrame:
    """Log images with absent ones (empty, ``null``) as NULL."""
    log = _t(spark, tables).read("cdc_log")
    return logops.normalize_images(log).select("id", "before_data", "after_data")


def log_to_events(spark: SparkSession, tables: str) -> DataFrame:
    """Nested change events rebuilt from the log."""
    return capture.log_to_events(_t(spark, tables).read("cdc_log"))


def events_to_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Topic messages of every logged event, keyed by event id."""
    return delivery.events_to_messages(_t(spark, tables).read("cdc_log"))


def keyed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages keyed by source row with their place in the partition."""
    return delivery.keyed_messages(_t(spark, tables).read("cdc_log"))


def filter_events(spark: SparkSession, tables: str,
                  predicates=("table_name = 'account_profiles'", "operation = 'UPDATE'")) -> DataFrame:
    """Logged events satisfying every predicate."""
    return transform.filter_events(_t(spark, tables).read("cdc_log"), list(predicates)).select("id", "event_id")


def classify_changes(spark: SparkSession, tables: str, table: str = "account_profiles") -> DataFrame:
    """account_profiles versions as INSERT / UPDATE / DELETE with before images."""
    log = _t(spark, tables).read("cdc_log").where(F.col("table_name") == table)
    return changes.classify_changes(log)


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Changes between consecutive exports of order_snapshots."""
    return changes.snapshot_diff(_t(spark, tables).read("order_snapshots"))


def transaction_assembly(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded feed changes grouped into whole transactions."""
    return changes.transaction_assembly(_t(spark, tables).read("wal_changes"))




def replay_range(spark: SparkSession, tables: str, start: str = "2024-03-10T00:00:00Z",
                 end: str = "2024-03-12T00:00:00Z", table_names=("shop_orders", "account_profiles")) -> DataFrame:
    """Logged events of a time range with their original ids, numbered in change order."""
    from tidelog.plans.replay import replay_events
    return replay_events(_t(spark, tables).read("cdc_log"), start, end, list(table_names))




def materialize_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Order count, sum and average amount by status over live rows of the log."""
    return projection.materialize_aggregate(_t(spark, tables).read("cdc_log"))




# The first shop_orders payload shape, with the type each field is read as.
ORDER_SHAPE_V1 = {"id": "bigint", "customer_id": "bigint", "status": "string", "amount": "decimal(12,2)",
                  "note": "string", "updated_at": "timestamp"}


def reconstruct_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every shop_orders event of the log read in the first payload shape."""
    log = _t(spark, tables).read("cdc_log").where(F.col("table_name") == "shop_orders")
    out = schema.reconstruct_history(log, ORDER_SHAPE_V1, key_alias={"id": "order_id"}, time_fields=("updated_at",))
    return out.select("event_id", "order_id", "customer_id", "status", "amount", "note", "updated_at")


def transform_events(spark: SparkSession, tables: str) -> DataFrame:
    """account_profiles events with email replaced by its domain and display_name renamed."""
    log = _t(spark, tables).read("cdc_log").where(F.col("table_name") == "account_profiles")
    steps = dict(drop=["email"], rename={"display_name": "name"}, derive={"email_domain": transform.email_domain})
    return log.select("id", "event_id", "operation",
                      transform.transform_image(F.col("before_data"), **steps).alias("before_data"),
                      transform.transform_image(F.col("after_data"), **steps).alias("after_data"))






def audit_trail(spark: SparkSession, tables: str) -> DataFrame:
    """Every changed field of every account_profiles update."""
    log = _t(spark, tables).read("cdc_log").where(F.col("table_name") == "account_profiles")
    return transform.audit_trail(log)


def capture_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per table and hour: events by operation, backlog, capture and publish lag."""
    return observe.capture_metrics(_t(spark, tables).read("cdc_log"))


def duplicate_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Row versions captured more than once under different ids."""
    return observe.duplicate_captures(_t(spark, tables).read("cdc_log"))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Events that arrived after later changes of their table."""
    return observe.late_arrivals(_t(spark, tables).read("cdc_log"))


def ack_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Delivery marks reconciled with the log."""
    t = _t(spark, tables)
    return observe.ack_reconciliation(t.read("cdc_log"), t.read("delivery_acks"))


def backlog_age(spark: SparkSession, tables: str) -> DataFrame:
    """Size and age of the unpublished backlog per connector and table."""
    return observe.backlog_age(_t(spark, tables).read("cdc_log"))


def delivery_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Per destination: time from log insert to latest mark."""
    t = _t(spark, tables)
    return observe.delivery_latency(t.read("cdc_log"), t.read("delivery_acks"))


def hot_rows_topk(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The source rows with the most logged events."""
    return observe.hot_rows_topk(_t(spark, tables).read("cdc_log"), k)






def source_projection_diff(spark: SparkSession, tables: str) -> DataFrame:
    """account_profiles reconciled with its mirror rebuilt from the log."""
    t = _t(spark, tables)
    return projection.source_projection_diff(t.read("account_profiles"), t.read("cdc_log"), "account_profiles")


def column_change_stats(spark: SparkSession, tables: str) -> DataFrame:
    """How often each payload field changes between consecutive versions."""
    return schema.column_change_stats(_t(spark, tables).read("cdc_log"))


def field_type_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Payload fields whose JSON value type changes."""
    return schema.field_type_drift(_t(spark, tables).read("cdc_log"))


def capture_gaps(spark: SparkSession, tables: str, threshold_s: float = 900.0) -> DataFrame:
    """Stretches of more than 15 minutes without captured events, per table."""
    return observe.capture_gaps(_t(spark, tables).read("cdc_log"), threshold_s)


def log_sequence(spark: SparkSession, tables: str, start: int = 0) -> DataFrame:
    """Every logged event numbered in arrival order after ``start``."""
    log = _t(spark, tables).read("cdc_log").select("event_id", "ingest_timestamp", "source_timestamp")
    return logops.log_sequence(log, start=start).select("event_id", "seq")


def pending_events(spark: SparkSession, tables: str, limit: int = 50) -> DataFrame:
    """The oldest pending events in relay order."""
    t = _t(spark, tables)
    return logops.pending_events(t.read("cdc_log"), t.read("delivery_acks"), limit)


def mark_published(spark: SparkSession, tables: str) -> DataFrame:
    """The log with delivery marks applied."""
    t = _t(spark, tables)
    return logops.mark_published(t.read("cdc_log"), t.read("delivery_acks")).select(
        "id", "event_id", "published", "published_at")


def high_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """Next resume offset per captured table."""
    return offsets.high_watermark(_t(spark, tables).read("cdc_log"))


def offset_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Resume point of each configured table."""
    t = _t(spark, tables)
    return offsets.offset_lookup(t.read("capture_config"), t.read("offset_commits"))




def offset_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Stored offset commits checked for format and rewinds."""
    return offsets.offset_validation(_t(spark, tables).read("offset_commits"))


def approx_distinct_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct changed rows per table and day."""
    return observe.approx_distinct_keys(_t(spark, tables).read("cdc_log"))


def approx_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate capture-lag percentiles per table."""
    return observe.approx_lag_quantiles(_t(spark, tables).read("cdc_log"))


def approx_hot_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows holding at least one percent of all logged events."""
    return observe.approx_hot_rows(_t(spark, tables).read("cdc_log"))


def change_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Every order change of the log with the customer's account as it was at that time."""
    found = enrichment.order_accounts(_t(spark, tables).read("cdc_log"))
    return found.select("id", "order_id", "customer_id", "source_timestamp", "account_event_id", "email", "tier")
