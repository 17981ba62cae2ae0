"""Capture operators: from source rows to change events and log rows.

A capture reads the rows of a table whose watermark column is newer than the stored
offset, turns each into a JSON row image, wraps it in the change envelope and
flattens it to an event-log row. All steps are column expressions, so a capture is
one scan-filter-project plan with the watermark predicate pushed into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tidelog.functions.ids import event_id
from tidelog.functions.images import normalize_image, row_image

UPSERT = "UPSERT"


@dataclass(frozen=True)
class SourceMeta:
    """Where changes come from: fixed metadata of every event of one table."""

    table: str
    connector: str = "postgres"
    database: str = "source_db"
    schema: str = "public"
    # One key column, several (a composite key, written as a JSON array), or None
    # for a keyless table (the row image is the key, so identical rows merge).
    key: str | tuple | None = "id"
    watermark: str = "updated_at"
    # "deterministic": ids fixed by the change, so a repeat capture is dropped on
    # append; "random": a fresh UUID per capture (a repeat becomes a new event).
    id_mode: str = "deterministic"


def check_watermark(df: DataFrame, column: str) -> None:
    """Fail early unless ``column`` is a timestamp column of ``df``."""
    if column not in df.columns:
        raise ValueError(f"watermark column {column!r} is not a column of the source")
    dtype = df.schema[column].dataType
    if not isinstance(dtype, (TimestampType, TimestampNTZType)):
        raise ValueError(f"watermark column {column!r} is {dtype.simpleString()}, not a timestamp")


def incremental_filter(df: DataFrame, watermark: str, offset) -> DataFrame:
    """Rows changed strictly after ``offset`` (none is ``from the start``). A NULL
    watermark never qualifies; the predicate reaches the Parquet or JDBC scan."""
    wm = F.col(watermark)
    if offset is None:
        return df.where(wm.isNotNull())
    return df.where(wm > F.lit(offset).cast("timestamp"))


def page_boundary(df: DataFrame, watermark: str, page_size: int):
    """The watermark of the ``page_size``-th row in watermark order, or the greatest
    when fewer rows remain; None for no rows. A distributed top-k: each task keeps
    at most ``page_size`` values."""
    top = df.where(F.col(watermark).isNotNull()).select(watermark).orderBy(watermark).limit(page_size)
    last = top.agg(F.unix_micros(F.max(watermark).cast("timestamp"))).first()[0]
    return None if last is None else F.timestamp_micros(F.lit(last))


def poll_page(df: DataFrame, watermark: str, offset, page_size: int = 100) -> DataFrame:
    """The oldest page of rows after ``offset``, extended through every row tied with
    the page's last watermark, so a tie at the boundary is never split."""
    rows = incremental_filter(df, watermark, offset)
    bound = page_boundary(rows, watermark, page_size)
    if bound is None:
        return rows.where(F.lit(False))
    return rows.where(F.col(watermark) <= bound)


def row_images(df: DataFrame, key: str = "id", out: str = "image") -> DataFrame:
    """``key`` and a JSON image of the whole row: one key per column, NULLs kept,
    times as RFC 3339 UTC with microseconds, decimals as numbers."""
    return df.select(F.col(key), row_image(df).alias(out))


def key_text(meta: SourceMeta, df: DataFrame) -> Column:
    """The row key as text: the key column in decimal or as written, a JSON array for
    a composite key, or a hash of the whole row image for a keyless table."""
    if meta.key is None:
        return F.sha2(row_image(df), 256)
    if isinstance(meta.key, str):
        return F.col(meta.key).cast("string")
    return F.to_json(F.array(*[F.col(k).cast("string") for k in meta.key]))


def key_present(meta: SourceMeta) -> Column:
    """Rows whose key is complete (NULL key parts would make ids collide)."""
    if meta.key is None:
        return F.lit(True)
    cols = [meta.key] if isinstance(meta.key, str) else list(meta.key)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def change_id(meta: SourceMeta, key: Column, ts: Column, operation: Column) -> Column:
    """Event id of a polled change: fixed by source, row key, change time (to the
    microsecond) and operation, so capturing the same row version again gives the
    same id. In ``random`` mode every capture gets a fresh UUID instead."""
    if meta.id_mode == "random":
        return F.uuid()
    return event_id(F.lit(meta.connector), F.lit(meta.database), F.lit(meta.schema),
                    F.lit(meta.table), key, F.unix_micros(ts), operation)


def change_envelope(df: DataFrame, meta: SourceMeta, now=None, source_ts: Column | None = None,
                    carry: tuple = ()) -> DataFrame:
    """Each row wrapped in the nested change event: event_id, source metadata,
    ``UPSERT``, no before image, the row image as after image, schema version 1 and
    the capture time; plus ``row_key`` (the key as decimal text) and any ``carry``
    columns (expressions over the source row, kept out of the image)."""
    ts = source_ts if source_ts is not None else F.col(meta.watermark).cast("timestamp")
    key = key_text(meta, df)
    op = F.lit(UPSERT)
    captured = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.select(
        change_id(meta, key, ts, op).alias("event_id"),
        F.struct(F.lit(meta.connector).alias("connector"), F.lit(meta.database).alias("database"),
                 F.lit(meta.schema).alias("schema"), F.lit(meta.table).alias("table"),
                 ts.alias("ts")).alias("source"),
        op.alias("operation"),
        F.lit(None).cast("string").alias("before"),
        row_image(df).alias("after"),
        F.lit(1).alias("schema_version"),
        captured.alias("timestamp"),
        key.alias("row_key"),
        *carry,
    )


def envelope_columns() -> list[Column]:
    """Flat log columns of a nested event (without the log's bookkeeping)."""
    return [
        F.col("event_id"),
        F.col("source.connector").alias("connector"),
        F.col("source.database").alias("database_name"),
        F.col("source.schema").alias("schema_name"),
        F.col("source.table").alias("table_name"),
        F.col("operation"),
        normalize_image("before").alias("before_data"),
        normalize_image("after").alias("after_data"),
        F.col("schema_version"),
        F.col("source.ts").alias("source_timestamp"),
        F.col("timestamp").alias("ingest_timestamp"),
    ]


def captured_events(df: DataFrame, meta: SourceMeta, now=None, source_ts: Column | None = None,
                    carry: tuple = ()) -> DataFrame:
    """Source rows as flat change events ready to append to the log (log columns
    without bookkeeping, plus ``row_key`` and any ``carry`` columns)."""
    env = change_envelope(df, meta, now, source_ts, carry)
    return env.select(*envelope_columns(), F.col("row_key"), *[F.col(n) for n in env.columns[8:]])


def events_to_log(events: DataFrame, now=None) -> DataFrame:
    """Flattens nested change events to log rows with the log's defaults: not
    published, no publish time, created now. Empty or ``null`` images become NULL."""
    created = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return events.select(*envelope_columns(), F.lit(False).alias("published"),
                         F.lit(None).cast("timestamp").alias("published_at"),
                         created.alias("created_at"))


def log_to_events(log: DataFrame) -> DataFrame:
    """Rebuilds nested change events from log rows, dropping the bookkeeping columns
    (id, published, published_at, created_at); the inverse of ``events_to_log``."""
    return log.select(
        F.col("event_id"),
        F.struct(F.col("connector").alias("connector"), F.col("database_name").alias("database"),
                 F.col("schema_name").alias("schema"), F.col("table_name").alias("table"),
                 F.col("source_timestamp").alias("ts")).alias("source"),
        F.col("operation"),
        F.col("before_data").alias("before"),
        F.col("after_data").alias("after"),
        F.col("schema_version"),
        F.col("ingest_timestamp").alias("timestamp"),
    )


def uncapturable_rows(df: DataFrame, now, watermark: str = "updated_at", created: str = "created_at",
                      key: str = "id") -> DataFrame:
    """Rows that polling on the watermark cannot capture correctly, with the first
    reason that applies: ``null_watermark`` (never captured), ``future`` (would push
    the offset past later changes) or ``before_created``."""
    wm = F.col(watermark)
    reason = (F.when(wm.isNull(), F.lit("null_watermark"))
              .when(wm > F.lit(now).cast("timestamp"), F.lit("future"))
              .when(wm < F.col(created), F.lit("before_created")))
    return (df.select(F.col(key).alias("id"), reason.alias("reason"), wm.alias("updated_at"))
            .where(F.col("reason").isNotNull()))
