"""Streaming jobs over tables split into several files, with restarts: the final
result equals the batch computation."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_of_spark, same_rows
from tidelog.operators import delivery, projection
from tidelog.plans import streams


def _split(spark, src, folder, parts, order_col):
    """Writes ``src`` as ``parts`` files in order of ``order_col`` (a stream of files)."""
    df = spark.read.parquet(src)
    w = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        w.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{p}")
    return df


def _stage(spark, src_dir, tables_dir, name, part):
    """Makes the first ``part`` files visible to the stream."""
    import shutil

    dst = f"{tables_dir}/{name}.parquet"
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(f"{src_dir}/part{part}"):
        if f.endswith(".parquet"):
            shutil.copy(f"{src_dir}/part{part}/{f}", f"{dst}/p{part}-{f}")


def test_live_projection_and_counts_survive_restarts(spark, data_root, scratch):
    src = os.path.join(data_root, "odd", "cdc_log.parquet")
    # Arrival order reversed against change order, so late rows come last.
    log = _split(spark, src, f"{scratch}/parts", 3, F.desc("source_timestamp"))
    tables = f"{scratch}/tables"
    roots = {n: f"{scratch}/{n}" for n in ("live", "counts", "agg", "sessions")}
    for part in (1, 2, 3):
        _stage(spark, f"{scratch}/parts", tables, "cdc_log", part)
        live = streams.live_projection(spark, tables, state_root=roots["live"])
        counts = streams.windowed_change_counts(spark, tables, state_root=roots["counts"])
        agg = streams.live_aggregate(spark, tables, state_root=roots["agg"])
        sess = streams.key_change_sessions(spark, tables, state_root=roots["sessions"])
    _, want = rows_of_spark(projection.rebuild_projection(log))
    _, got = rows_of_spark(live)
    assert same_rows(want, got)
    _, want = rows_of_spark(projection.materialize_aggregate(log))
    _, got = rows_of_spark(agg)
    assert same_rows(want, got)
    total = counts.agg(F.sum("n_events")).first()[0]
    assert total == log.count()
    assert sess.agg(F.sum("n_changes")).first()[0] == log.count()


def test_continuous_capture_restart_neither_loses_nor_repeats(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001", "shop_orders.parquet")
    orders = _split(spark, src, f"{scratch}/parts", 3, "id")
    tables = f"{scratch}/tables"
    root = f"{scratch}/cc"
    for part in (1, 2, 3):
        _stage(spark, f"{scratch}/parts", tables, "shop_orders", part)
        out = streams.continuous_capture(spark, tables, state_root=root)
    # A file delivered twice adds nothing.
    _stage(spark, f"{scratch}/parts", tables, "shop_orders", 2)
    import shutil
    for f in os.listdir(f"{tables}/shop_orders.parquet"):
        if f.startswith("p2-"):
            shutil.copy(f"{tables}/shop_orders.parquet/{f}", f"{tables}/shop_orders.parquet/again-{f}")
    out = streams.continuous_capture(spark, tables, state_root=root)
    want = orders.where(F.col("updated_at").isNotNull()).count()
    assert out.count() == want == out.select("event_id").distinct().count()


def test_consumer_dedup_keeps_first_record(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    out = streams.consumer_dedup(spark, folder, state_root=f"{scratch}/cd")
    recs = spark.read.parquet(f"{folder}/topic_messages.parquet")
    checked = delivery.dead_letter(recs).where("valid").join(
        recs.select("partition", "offset", "timestamp"), ["partition", "offset"])
    firsts = checked.groupBy("event_id").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("f"),
                                             F.count(F.lit(1)).alias("copies"))
    want = firsts.select("event_id", "f.partition", "f.offset", "f.timestamp", "copies")
    _, w = rows_of_spark(want)
    _, g = rows_of_spark(out)
    assert same_rows(w, g)


def test_streaming_pipeline_delivers_each_event_once(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001", "shop_orders.parquet")
    orders = _split(spark, src, f"{scratch}/parts", 2, "id")
    tables = f"{scratch}/tables"
    root = f"{scratch}/pipe"
    for part in (1, 2):
        _stage(spark, f"{scratch}/parts", tables, "shop_orders", part)
        sent = streams.streaming_pipeline(spark, tables, state_root=root)
    keys = [r[0] for r in sent.select("key").collect()]
    assert len(keys) == len(set(keys)) == orders.where(F.col("updated_at").isNotNull()).count()


def test_streaming_classifier_equals_batch(spark, data_root, scratch):
    from tidelog.plans import reports

    folder = os.path.join(data_root, "odd")
    streamed = streams.classify_changes_stream(spark, folder, state_root=f"{scratch}/cls")
    assert streamed.where("out_of_order").isEmpty()
    _, a = rows_of_spark(streamed.drop("out_of_order"))
    _, b = rows_of_spark(reports.classify_changes(spark, folder))
    assert same_rows(b, a)


def test_a_late_version_leaves_the_classifier_state_alone(spark, scratch):
    rows = [(1, 10, "a"), (3, 30, "c"), (2, 20, "b"), (4, 40, "d")]  # the third arrives late
    tables = f"{scratch}/tables/cdc_log.parquet"
    for i, (n, minute, name) in enumerate(rows):
        one = spark.createDataFrame([(n, "t", "UPSERT", None, f'{{"id":7,"name":"{name}"}}')],
                                    "id long, table_name string, operation string, before_data string, after_data string")
        one.withColumn("source_timestamp", F.lit(f"2024-03-01 00:{minute}:00").cast("timestamp")).coalesce(1).write.mode("append").parquet(tables)
        got = streams.classify_changes_stream(spark, f"{scratch}/tables", "t", state_root=f"{scratch}/s")
    got = {r.id: (r.operation, r.before_data and r.before_data[-3], r.out_of_order) for r in got.collect()}
    assert got == {1: ("INSERT", None, False), 3: ("UPDATE", "a", False), 2: ("UPDATE", None, True), 4: ("UPDATE", "c", False)}


def test_sessions_of_several_runs_join_and_merge(spark, scratch):
    tables = f"{scratch}/tables/cdc_log.parquet"
    for minutes in ([0, 60, 60], [200], [30, 229]):  # made-up changes of one row; the last run joins the first two sessions
        rows = spark.createDataFrame([(m,) for m in minutes], "minute int").selectExpr(
            "'t' AS table_name", "'{\"id\":7}' AS after_data", "string(null) AS before_data",
            "timestamp'2024-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, minute) AS source_timestamp")
        rows.coalesce(1).write.mode("append").parquet(tables)
        got = streams.key_change_sessions(spark, f"{scratch}/tables", state_root=f"{scratch}/s")
    got = sorted((r.session_start.strftime("%H:%M"), r.session_end.strftime("%H:%M"), r.n_changes) for r in got.collect())
    assert got == [("00:00", "01:30", 4), ("03:20", "04:19", 2)]


def test_live_state_is_updated_for_many_rows_at_a_time(spark):
    import pandas as pd

    from tidelog.streaming.live_state import COLUMNS, delta_updater

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def deltas(*changes):
        out = list(delta_updater()((1,), iter([pd.DataFrame(changes, columns=COLUMNS)]), state))
        return sorted(tuple(r) for frame in out for r in frame.itertuples(index=False))

    state = State()
    assert deltas((1, 10, 1, True, "a", "1"), (1, 20, 2, True, "b", "2"), (2, 10, 3, True, "a", None)) == [("a", None, 1), ("b", "2", 1)]
    # One change is late, one replaces a row, one deletes a row that was never there.
    assert deltas((1, 15, 4, True, "c", "3"), (2, 30, 5, True, "b", "5"), (3, 5, 6, False, None, None)) == [("a", None, -1), ("b", "5", 1)]
    assert deltas((1, 20, 2, True, "b", "2")) == []
    assert deltas((1, 40, 7, False, None, None)) == [("b", "2", -1)]
