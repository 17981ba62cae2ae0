"""Capture state: the event log, delivery acks and offset commits.

Parquet tables cannot be updated in place, so all three are append-only folders
under one state root, written one batch at a time:

* ``log/batch_id=N/``      change events with their arrival sequence ``id``, by change date
* ``acks/batch_id=N/``     delivery marks (event_id, destination, published_at)
* ``offsets/batch_id=N/``  offset commits (commit_seq, connector_id, last_offset, updated_at)
* ``sequence/batch_id=N/`` the id range each log batch used
* ``log_compacted/``       the log and its archive after old events were archived, in place
                         of the batches they came from (``tidelog.sources.generations``)

Each write of a batch is a new attempt folder (``tidelog.sources.batches``) and
readers take the latest committed attempt of every batch, so a retried batch never
duplicates rows and nothing written earlier is ever removed. The published flag of the log is derived from the acks on
read, never rewritten. An existing log, acks table or offsets table (for example an
export of a database-backed outbox) can seed the state; it is read, never written.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidelog.functions.images import row_key
from tidelog.sources.batches import batch_ids, read_attempt, read_batches, write_batch, new_batch
from tidelog.sources.generations import current_generation, write_generation


# Rows of a batch that one task numbers and writes.
ROWS_PER_TASK = 100_000


def event_date(ts: str):
    """UTC calendar date of an instant: the partition of appended log rows."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), F.current_timezone()))

LOG_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("event_id", StringType()),
    StructField("connector", StringType()),
    StructField("database_name", StringType()),
    StructField("schema_name", StringType()),
    StructField("table_name", StringType()),
    StructField("operation", StringType()),
    StructField("before_data", StringType()),
    StructField("after_data", StringType()),
    StructField("schema_version", IntegerType()),
    StructField("source_timestamp", TimestampType()),
    StructField("ingest_timestamp", TimestampType()),
    StructField("published", BooleanType()),
    StructField("published_at", TimestampType()),
    StructField("created_at", TimestampType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# Stored log rows carry the row key beside the log columns.
STORED_LOG_COLUMNS = LOG_COLUMNS + ["row_key"]
STORED_LOG_SCHEMA = StructType(list(LOG_SCHEMA.fields) + [StructField("row_key", StringType())])

# Rows of a log whose old events were archived: the batch they came from and why they stayed.
ARCHIVED_LOG_SCHEMA = StructType([*STORED_LOG_SCHEMA.fields, StructField("from_batch", LongType()), StructField("kept_for", StringType())])
ARCHIVE_PARTITIONS = [StructField("archived", BooleanType()), StructField("event_date", DateType())]

_EXTRA_TYPES = {"row_key": StringType(), "event_date": DateType(), "batch_id": LongType()}

ACK_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("destination", StringType()),
    StructField("published_at", TimestampType()),
])

SEQUENCE_SCHEMA = StructType([
    StructField("first_id", LongType()),
    StructField("last_id", LongType()),
    StructField("n_rows", LongType()),
])

WATERMARK_SCHEMA = StructType([
    StructField("destination", StringType()),
    StructField("last_id", LongType()),
    StructField("unfinished", ArrayType(LongType())),
])

OFFSET_SCHEMA = StructType([
    StructField("commit_seq", LongType()),
    StructField("connector_id", StringType()),
    StructField("last_offset", StringType()),
    StructField("updated_at", TimestampType()),
])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    A cluster session must name one: job state and checkpoints must survive the loss
    of any executor. Only a local-mode session without one gets a scratch folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: tidelog needs a shared folder for state")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidelog/{name}-{uuid.uuid4().hex[:12]}"


class CaptureState:
    """Append-only state of one pipeline: event log, acks and offsets."""

    def __init__(self, spark: SparkSession, root: str, seed_log=None, seed_acks=None, seed_offsets=None):
        """Seeds are DataFrames, or functions returning one, read on first use."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._seeds = {"log": seed_log, "acks": seed_acks, "offsets": seed_offsets}
        self._seed_last_id: int | None = None

    def _seed(self, kind: str) -> DataFrame | None:
        s = self._seeds[kind]
        if callable(s):
            s = self._seeds[kind] = s()
        return s

    @property
    def seed_log(self) -> DataFrame | None:
        return self._seed("log")

    @property
    def seed_acks(self) -> DataFrame | None:
        return self._seed("acks")

    @property
    def seed_offsets(self) -> DataFrame | None:
        return self._seed("offsets")

    # -- paths ---------------------------------------------------------------
    def _folder(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def next_batch_id(self, kind: str = "log") -> int:
        ids = batch_ids(self.spark, self._folder(kind))
        return (ids[-1] + 1) if ids else 0

    def _read_written(self, kind: str, schema: StructType, partitions=(), keep=None) -> DataFrame | None:
        """Rows of the committed batches of ``kind`` (latest attempt of each, only
        batches for which ``keep`` holds when given), read with a fixed schema, plus
        ``batch_id`` and any ``partitions`` columns from the paths."""
        parts = [StructField(n, _EXTRA_TYPES[n]) for n in partitions]
        df = read_batches(self.spark, self._folder(kind), schema, parts, keep=keep or (lambda b: True))
        if df is None:
            return None
        return df.select(*[f.name for f in schema.fields], *partitions, "batch_id")

    # -- event log -----------------------------------------------------------
    def log(self, after_id: int | None = None, also: Collection[int] = (), among: Collection[int] | None = None) -> DataFrame:
        """Every logged event (seed and appended), with ``row_key`` as text, the UTC
        ``event_date`` of its change time (the partition of appended rows, so time
        filters prune folders) and the ``batch_id`` that wrote it (-1 for the seed).
        ``published`` is the stored flag; ``tidelog.operators.log.mark_published``
        merges in the acks.

        With ``after_id`` only events with a greater id are returned, and those of the
        batches ``also``; only these batches and those whose id range (from the sequence
        manifest) reaches past it are read at all. With ``among`` batches that it does not
        list are not read, such as those written since it was made. Archived events are not
        part of the log (``archive``)."""
        parts = []
        compacted = current_generation(self.spark, self._folder("log"))
        replaced = compacted.replaced if compacted else frozenset()
        if compacted:
            kept = self._compacted_log([compacted.current], archived=False)
            if after_id is not None:
                kept = kept.where((F.col("id") > after_id) | F.col("batch_id").isin(list(also)))
            parts.append(kept)
        elif self.seed_log is not None:
            seed = self.seed_log.select(*LOG_COLUMNS)
            if after_id is not None:
                seed = seed.where(F.col("id") > after_id)
            parts.append(seed.withColumn("row_key", row_key().cast("string"))
                         .withColumn("event_date", event_date("source_timestamp"))
                         .withColumn("batch_id", F.lit(-1)))
        wanted = None if among is None else set(among)
        if after_id is not None:
            ranges = read_batches(self.spark, self._folder("sequence"), SEQUENCE_SCHEMA)
            wanted = set() if ranges is None else {
                r["batch_id"] for r in ranges.where(F.col("last_id") > after_id).select("batch_id").collect()} | set(also)
        written = self._read_written("log", STORED_LOG_SCHEMA, ["event_date"],
                                     keep=lambda b: b not in replaced and (wanted is None or b in wanted))
        if written is not None:
            if after_id is not None:
                written = written.where((F.col("id") > after_id) | F.col("batch_id").isin(list(also)))
            parts.append(written)
        if not parts:
            return (self.spark.createDataFrame([], LOG_SCHEMA)
                    .withColumn("row_key", F.lit(None).cast("string"))
                    .withColumn("event_date", F.lit(None).cast("date"))
                    .withColumn("batch_id", F.lit(None).cast("long")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _compacted_log(self, tables: Collection[str], archived: bool) -> DataFrame:
        rows = [read_attempt(self.spark, table, ARCHIVED_LOG_SCHEMA, ARCHIVE_PARTITIONS) for table in tables]
        return (reduce(DataFrame.unionByName, rows).where(F.col("archived") == archived)
                .select(*STORED_LOG_COLUMNS, "event_date", F.col("from_batch").alias("batch_id")))

    def archive(self) -> DataFrame | None:
        """The events moved out of the log, with the log's columns; None if there was no such move."""
        compacted = current_generation(self.spark, self._folder("log"))
        return compacted and self._compacted_log(list(compacted.tables.values()), archived=True)

    def archive_events(self, kept_for: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Moves events from the log to the archive, and returns (id, table_name, kept_for) of all it looked at.

        ``kept_for`` gets the log and adds a column of that name: why an event stays, or NULL for one
        that moves. Both parts are written before readers switch to them, in one step; events
        appended in the meantime stay in the log.
        """
        folder, columns = self._folder("log"), ARCHIVED_LOG_SCHEMA.fieldNames()
        previous, written = current_generation(self.spark, folder), batch_ids(self.spark, folder)
        rows = kept_for(self.log(among=written)).withColumnRenamed("batch_id", "from_batch")
        parts = rows.select(*columns, F.col("kept_for").isNull().alias("archived"), "event_date").repartitionByRange("archived", "event_date", "id")
        made = write_generation(parts, folder, written, previous, partition_by=["archived", "event_date"])
        return read_attempt(self.spark, made.current, ARCHIVED_LOG_SCHEMA, ARCHIVE_PARTITIONS).select("id", "table_name", "kept_for")

    def _seed_sequence(self) -> int:
        """Greatest id of the seed log, computed once and kept beside the state."""
        if self.seed_log is None:
            return 0
        if self._seed_last_id is None:
            folder = f"{self.root}/seed_sequence"
            schema = StructType([StructField("last_id", LongType())])
            df = read_batches(self.spark, folder, schema)
            if df is None:
                write_batch(self.seed_log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last_id")), folder, 0)
                df = read_batches(self.spark, folder, schema)
            self._seed_last_id = int(df.first()["last_id"])
        return self._seed_last_id

    def last_sequence(self, excluding: int | None = None) -> int:
        """Greatest arrival sequence number used so far (0 for an empty log), from the
        per-batch sequence manifest: no scan of the log itself."""
        hi = self._seed_sequence()
        folder = self._folder("sequence")
        df = read_batches(self.spark, folder, SEQUENCE_SCHEMA, keep=lambda b: b != excluding)
        if df is not None:
            m = df.agg(F.max("last_id")).first()[0]
            hi = max(hi, int(m or 0))
        return hi

    def _reserve_sequence(self, batch_id: int, n: int) -> int:
        """Takes the next ``n`` ids for a batch before its rows are written, and returns the
        id before the first. A writer that dies leaves a gap, never ids that another batch
        uses again. A writer that finds its range taken by another one as well moves on."""
        folder = self._folder("sequence")
        while True:
            start = self.last_sequence(excluding=batch_id)
            if not n:
                return start
            taken = zip((start + 1, start + n, n), SEQUENCE_SCHEMA.fieldNames())
            write_batch(self.spark.range(1).select(*(F.lit(v).cast("long").alias(c) for v, c in taken)), folder, batch_id)
            others = read_batches(self.spark, folder, SEQUENCE_SCHEMA, keep=lambda b: b != batch_id)
            if others is None or others.where((F.col("first_id") <= start + n) & (F.col("last_id") > start)).isEmpty():
                return start

    def unfinished_batches(self, upto: int) -> list[int]:
        """Batches that have ids up to ``upto`` but no rows yet: still being written, or given up by a writer that died."""
        ranges = read_batches(self.spark, self._folder("sequence"), SEQUENCE_SCHEMA)
        if ranges is None:
            return []
        reserved = [r.batch_id for r in ranges.where(F.col("first_id") <= upto).select("batch_id").collect()]
        done = set(batch_ids(self.spark, self._folder("log")))
        return [b for b in reserved if b not in done]

    def append_events(self, events: DataFrame, now=None, batch_id: int | None = None,
                      time_pruned: bool = True, order=None, stats: tuple | None = None) -> DataFrame:
        """Append change events, skipping ids the log already holds (first write wins).

        ``events`` has the log columns except ``id``, ``published``, ``published_at``
        and ``created_at`` (extra columns are ignored). Repeats inside the batch are
        added once. New rows are numbered after the log's last sequence number in
        arrival order. With ``time_pruned`` the existing log is read only over the
        batch's range of change dates and times: exact whenever equal event ids imply
        equal change times, as they do for deterministic ids. ``order`` overrides
        the arrival order used for numbering (a feed numbers by its log position).
        ``stats`` is the batch's (least and greatest change time in epoch microseconds, rows) when
        already known, for example observed while staging it.

        Returns the rows this append added, read back from storage.
        """
        from tidelog.operators.log import ARRIVAL_ORDER, idempotent_new_rows

        if batch_id is None:
            batch_id = new_batch()
        # A retried batch must not see its own earlier attempt as existing rows.
        existing, archived = self.log(), self.archive()
        if archived is not None:
            existing = existing.unionByName(archived)
        existing = existing.where(F.col("batch_id") != batch_id)
        if stats is None:
            stats = events.agg(F.unix_micros(F.min("source_timestamp")), F.unix_micros(F.max("source_timestamp")), F.count(F.lit(1))).first()
        lo, hi, n = stats
        new = idempotent_new_rows(existing, events, time_pruned=time_pruned, time_range=(lo, hi))
        created = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
        new = (new.withColumn("published", F.lit(False))
               .withColumn("published_at", F.lit(None).cast("timestamp"))
               .withColumn("created_at", created))
        # Each task numbers one range of the arrival order, in an id range of its own that
        # would hold the whole batch: ids ascend in arrival order, with gaps between tasks.
        n, order = int(n or 0), list(order or ARRIVAL_ORDER)
        tasks = n // ROWS_PER_TASK + 1
        start = self._reserve_sequence(batch_id, n * tasks)
        place = F.monotonically_increasing_id()  # the task's number above the lowest 33 bits, the row's below
        numbered = (new.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                    .withColumn("id", F.lit(start + 1) + F.shiftright(place, 33) * n + place.bitwiseAND(F.lit((1 << 33) - 1))))
        target = write_batch(numbered.select(*STORED_LOG_COLUMNS).withColumn("event_date", event_date("source_timestamp")),
                             self._folder("log"), batch_id, partition_by=["event_date"])
        return read_attempt(self.spark, target, STORED_LOG_SCHEMA, [StructField("event_date", DateType())])

    # -- acks ----------------------------------------------------------------
    def acks(self) -> DataFrame:
        """Every delivery mark (seed and appended) with the ``batch_id`` that wrote it
        (-1 for the seed)."""
        parts = []
        if self.seed_acks is not None:
            parts.append(self.seed_acks.select(*[f.name for f in ACK_SCHEMA.fields]).withColumn("batch_id", F.lit(-1)))
        written = self._read_written("acks", ACK_SCHEMA)
        if written is not None:
            parts.append(written)
        if not parts:
            return self.spark.createDataFrame([], ACK_SCHEMA).withColumn("batch_id", F.lit(None).cast("long"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append_acks(self, acks: DataFrame, batch_id: int | None = None) -> None:
        """Records delivery marks by appending them as batch ``batch_id`` (the next one
        by default), replacing an earlier attempt of the same batch; the log is never
        rewritten."""
        if batch_id is None:
            batch_id = self.next_batch_id("acks")
        write_batch(acks.select(*[f.name for f in ACK_SCHEMA.fields]), self._folder("acks"), batch_id)

    # -- relay progress ------------------------------------------------------
    def relay_position(self, destination: str) -> tuple[int | None, list[int]]:
        """How far ``destination`` is served: every event up to this log id is delivered (None before
        the first complete relay run), except those of the batches listed, which had no rows then."""
        df = read_batches(self.spark, self._folder("relay_watermark"), WATERMARK_SCHEMA)
        last = None if df is None else (df.where(F.col("destination") == destination)
                                        .agg(F.max(F.struct("last_id", "batch_id", "unfinished"))).first()[0])
        return (None, []) if last is None else (int(last.last_id), list(last.unfinished or []))

    def relay_watermark(self, destination: str) -> int | None:
        """The log id of ``relay_position``."""
        return self.relay_position(destination)[0]

    def commit_relay_position(self, destination: str, last_id: int, unfinished: Collection[int] = ()) -> None:
        """Records that every event up to ``last_id`` is delivered, except those of batches still to be written."""
        row = self.spark.createDataFrame([(destination, int(last_id), list(unfinished))], WATERMARK_SCHEMA)
        write_batch(row, self._folder("relay_watermark"), new_batch())

    # -- offsets -------------------------------------------------------------
    def offsets(self) -> DataFrame:
        parts = []
        if self.seed_offsets is not None:
            parts.append(self.seed_offsets.select(*[f.name for f in OFFSET_SCHEMA.fields]))
        written = self._read_written("offsets", OFFSET_SCHEMA)
        if written is not None:
            parts.append(written.drop("batch_id"))
        if not parts:
            return self.spark.createDataFrame([], OFFSET_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def commit_offsets(self, offsets: DataFrame, now=None, batch_id: int | None = None, place: str | None = None) -> None:
        """Append one commit per row of ``offsets`` (connector_id, last_offset).

        Commit numbers continue after the greatest stored one; the last commit of a
        connector is its current offset, even when it is older (a deliberate rewind).
        Several commits of one connector need a column ``place`` that numbers them from 1.
        """
        from pyspark.sql import Window

        if batch_id is None:
            batch_id = new_batch()
        hi = self.offsets().agg(F.max("commit_seq")).first()[0] or 0
        stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
        # Without places, offsets are one row per connector: a small, bounded frame.
        number = F.col(place).cast("bigint") if place else F.row_number().over(Window.orderBy("connector_id"))
        rows = (offsets.where(F.col("last_offset").isNotNull())
                .withColumn("commit_seq", F.lit(int(hi)) + number)
                .withColumn("updated_at", stamp))
        write_batch(rows.select(*[f.name for f in OFFSET_SCHEMA.fields]), self._folder("offsets"), batch_id)
