"""Streaming jobs over a folder of tables: each streams its input table, runs until
the available input is processed, and returns the job's current result.

Calling a job again with the same ``state_root`` resumes from its checkpoint: files
already processed are not read again, and state (windows, sessions, seen ids,
live rows) carries over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidelog.operators.capture import SourceMeta, check_watermark
from tidelog.operators.delivery import current_rows
from tidelog.operators.log import KAFKA_DESTINATION
from tidelog.plans.capture import EVENT_COLUMNS, capture_entries
from tidelog.plans.common import write_reports
from tidelog.plans.relay import PLAN_SCHEMA
from tidelog.sources.batches import read_batches, write_batch
from tidelog.sources.state import CaptureState, work_dir
from tidelog.sources.tables import TableFolder
from tidelog.streaming import jobs


def _root(spark: SparkSession, state_root: str | None, name: str) -> str:
    return state_root or work_dir(spark, name)


def _stream(spark: SparkSession, tables: str, name: str, max_files: int | None) -> DataFrame:
    return TableFolder(spark, tables).stream(name, max_files_per_trigger=max_files)


def continuous_capture(spark: SparkSession, tables: str, now=None, table: str = "shop_orders",
                       connector_id: str = "postgres:shop_orders", state_root: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Captures shop_orders as a stream of files into the event log; returns every
    event the log received over all batches and restarts."""
    root = _root(spark, state_root, "continuous_capture")
    state = CaptureState(spark, f"{root}/state")
    jobs.continuous_capture(_stream(spark, tables, table, max_files), state, SourceMeta(table=table),
                            f"{root}/checkpoint", connector_id, now)
    return state.log().select(*EVENT_COLUMNS)


def windowed_change_counts(spark: SparkSession, tables: str, state_root: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Changes per table and operation in five-minute windows of change time."""
    root = _root(spark, state_root, "windowed_change_counts")
    jobs.windowed_change_counts(_stream(spark, tables, "cdc_log", max_files), f"{root}/out", f"{root}/checkpoint")
    return jobs.read_windowed_change_counts(spark, f"{root}/out")


def sliding_change_rate(spark: SparkSession, tables: str, state_root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Changes and distinct changed rows per table in one-hour windows sliding every
    fifteen minutes."""
    root = _root(spark, state_root, "sliding_change_rate")
    jobs.sliding_change_rate(_stream(spark, tables, "cdc_log", max_files), f"{root}/out", f"{root}/checkpoint")
    return jobs.read_sliding_change_rate(spark, f"{root}/out")


def key_change_sessions(spark: SparkSession, tables: str, state_root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Bursts of each row's changes separated by at least thirty quiet minutes."""
    root = _root(spark, state_root, "key_change_sessions")
    jobs.key_change_sessions(_stream(spark, tables, "cdc_log", max_files), f"{root}/out", f"{root}/checkpoint")
    return jobs.read_key_change_sessions(spark, f"{root}/out")


def live_projection(spark: SparkSession, tables: str, state_root: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """A mirror of every source table kept current from the log as a stream."""
    root = _root(spark, state_root, "live_projection")
    jobs.live_projection(_stream(spark, tables, "cdc_log", max_files), f"{root}/mirror", f"{root}/checkpoint")
    return jobs.read_live_projection(spark, f"{root}/mirror")


def live_aggregate(spark: SparkSession, tables: str, table: str = "shop_orders", state_root: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Order count, sum and average amount by status kept current over the log."""
    root = _root(spark, state_root, "live_aggregate")
    log = _stream(spark, tables, "cdc_log", max_files).where(F.col("table_name") == table)
    jobs.live_aggregate(log, root, f"{root}/checkpoint")
    return jobs.read_live_aggregate(spark, root)


def consumer_dedup(spark: SparkSession, tables: str, state_root: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """The change topic consumed as a stream with redelivered events dropped."""
    root = _root(spark, state_root, "consumer_dedup")
    jobs.consumer_dedup(_stream(spark, tables, "topic_messages", max_files), f"{root}/out", f"{root}/checkpoint")
    return jobs.read_consumer_dedup(spark, f"{root}/out")


TOPIC_EVENTS = StructType([StructField(name, kind) for name, kind in [
    ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType()), ("value", BinaryType()), ("reason", StringType()),
    ("event_id", StringType()), ("table_name", StringType()), ("row_key", LongType()), ("operation", StringType()), ("image", StringType()),
    ("source_timestamp", TimestampType()), ("captured_at", TimestampType())]])


def topic_to_tables(spark: SparkSession, tables: str, state_root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Consumes the change topic into a current copy of every source table. Bad records are written to
    ``dead_letters`` with their raw bytes and the reason, repeated events count once, and each run
    writes the tables' current rows, by table, as a new version under ``tables``. Returns these."""
    root = _root(spark, state_root, "topic_to_tables")
    jobs.consume_topic(_stream(spark, tables, "topic_messages", max_files), f"{root}/events", f"{root}/checkpoint")
    consumed = read_batches(spark, f"{root}/events", TOPIC_EVENTS, [StructField("rejected", BooleanType())])
    if consumed is None:
        consumed = spark.createDataFrame([], TOPIC_EVENTS).withColumn("rejected", F.lit(False))
    rejects = consumed.where("rejected").select("partition", "offset", "timestamp", F.col("value").alias("raw"), "reason")
    write_batch(rejects, f"{root}/dead_letters", 0)
    current = current_rows(consumed.where("not rejected"))
    path = write_batch(current, f"{root}/tables", 0, partition_by=["table_name"])
    return spark.read.schema(current.schema).parquet(path).select(current.columns)


def streaming_pipeline(spark: SparkSession, tables: str, table: str = "shop_orders",
                       connector_id: str = "postgres:shop_orders", state_root: str | None = None,
                       now=None, kafka: dict | None = None) -> DataFrame:
    """The whole flow as streams: the source table's files are captured into the
    event log, and the log's new batches are relayed to the change topic with acks.
    Run it again on the same ``state_root`` to continue after a stop. Returns every
    record the relay has sent."""
    root = _root(spark, state_root, "streaming_pipeline")
    state = CaptureState(spark, f"{root}/state")
    jobs.continuous_capture(_stream(spark, tables, table, None), state, SourceMeta(table=table),
                            f"{root}/capture_checkpoint", connector_id, now)
    relay = CaptureState(spark, f"{root}/relay")
    jobs.stream_relay(jobs.log_stream(state), relay, f"{root}/topic", f"{root}/relay_checkpoint", now, kafka)
    sent = read_batches(spark, f"{root}/topic", PLAN_SCHEMA)
    return sent.select("log_id", "topic", "key", "value") if sent is not None else spark.createDataFrame(
        [], "log_id bigint, topic string, key binary, value binary")


def _captures(spark: SparkSession, tables: TableFolder, state: CaptureState, root: str, now, max_files: int | None,
              trigger: dict) -> tuple[dict, list]:
    """How to start the capture stream of every usable configured table, and what is wrong with the other entries."""
    entries, reports = capture_entries(spark, tables)
    starts = {}
    for entry in entries:
        table, connector_id = entry["table_name"], entry["connector_id"]

        def start(entry=entry, table=table, connector_id=connector_id):
            source = tables.stream(table, max_files_per_trigger=max_files)
            check_watermark(source, entry["watermark_column"])
            meta = SourceMeta(table=table, key=entry["key_column"], watermark=entry["watermark_column"])
            return jobs.continuous_capture(source, state, meta, f"{root}/capture/{table}", connector_id, now, **trigger)

        if table not in starts:  # a table configured twice is captured once
            starts[table] = start
    return starts, reports


def live_capture_and_relay(spark: SparkSession, tables: str, state_root: str | None = None, max_files: int | None = None,
                           now=None, kafka: dict | None = None) -> DataFrame:
    """Captures every configured polled table into one event log, each as a stream of its own, and
    relays the log to the change topic. Entries that cannot be captured are reported and skipped; a
    table that fails is reported, and the others and the relay go on. Run it again on the same
    ``state_root`` to continue after a stop. Returns every event delivered so far, once."""
    root = _root(spark, state_root, "live_capture_and_relay")
    state = CaptureState(spark, f"{root}/state")
    starts, reports = _captures(spark, TableFolder(spark, tables), state, root, now, max_files, {"wait": False})
    failed = jobs.supervise(starts)
    write_reports(spark, root, reports + [(table, "capture_failed", error) for table, error in failed.items()])
    jobs.stream_relay(jobs.log_stream(state), state, f"{root}/topic", f"{root}/relay", now, kafka)
    delivered = state.acks().where(F.col("destination") == KAFKA_DESTINATION).select("event_id")
    return state.log().join(delivered, "event_id", "left_semi").select(
        "table_name", "row_key", "event_id", "operation", "source_timestamp", "after_data")


def start_live_pipeline(spark: SparkSession, tables: str, state_root: str, interval: str = "10 seconds",
                        kafka: dict | None = None) -> dict:
    """Starts the streams of ``live_capture_and_relay`` to run on ``interval`` triggers until they are
    stopped; returns the running queries by table, and the relay's under ``relay``."""
    state = CaptureState(spark, f"{state_root}/state")
    trigger = {"available_now": False, "processing_time": interval}
    starts, reports = _captures(spark, TableFolder(spark, tables), state, state_root, None, None, trigger)
    write_reports(spark, state_root, reports)
    running = {table: start() for table, start in starts.items()}
    running["relay"] = jobs.stream_relay(jobs.log_stream(state), state, f"{state_root}/topic", f"{state_root}/relay", kafka=kafka, **trigger)
    return running


def classify_changes_stream(spark: SparkSession, tables: str, table: str = "account_profiles",
                            state_root: str | None = None, max_files: int | None = None) -> DataFrame:
    """account_profiles versions from the log classified into INSERT / UPDATE /
    DELETE as a stream, with before images; equals the batch classification when
    each row's versions arrive in change order."""
    from tidelog.streaming.sinks import read_batches as read_sink

    root = _root(spark, state_root, "classify_changes_stream")
    log = _stream(spark, tables, "cdc_log", max_files).where(F.col("table_name") == table)
    jobs.classify_changes(log, f"{root}/out", f"{root}/checkpoint")
    out = read_sink(spark, f"{root}/out")
    cols = ["id", "row_key", "operation", "before_data", "after_data", "out_of_order"]
    if out is None:
        return spark.createDataFrame([], "id bigint, row_key bigint, operation string, before_data string, "
                                         "after_data string, out_of_order boolean")
    return out.select(*cols)


def start_pipeline(spark: SparkSession, tables: str, state_root: str, table: str = "shop_orders",
                   connector_id: str = "postgres:shop_orders", interval: str = "10 seconds",
                   kafka: dict | None = None):
    """Starts the capture and relay streams of ``streaming_pipeline`` to run
    continuously on ``interval`` triggers; returns the two running queries."""
    state = CaptureState(spark, f"{state_root}/state")
    trigger = {"available_now": False, "processing_time": interval}
    capture_q = jobs.continuous_capture(_stream(spark, tables, table, None), state, SourceMeta(table=table),
                                        f"{state_root}/capture_checkpoint", connector_id, **trigger)
    relay = CaptureState(spark, f"{state_root}/relay")
    relay_q = jobs.stream_relay(jobs.log_stream(state), relay, f"{state_root}/topic",
                                f"{state_root}/relay_checkpoint", kafka=kafka, **trigger)
    return capture_q, relay_q


def feed_ingest_stream(spark: SparkSession, tables: str, feed: str = "wal_changes", state_root: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """The decoded replication feed ingested into the event log as a stream of
    files; returns every event the log received."""
    root = _root(spark, state_root, "feed_ingest_stream")
    state = CaptureState(spark, f"{root}/state")
    jobs.feed_ingest(_stream(spark, tables, feed, max_files), state, f"{root}/checkpoint")
    return state.log().select(*EVENT_COLUMNS)
