"""Batch folders: a retried batch is read once, from its latest complete attempt."""

import os

from tidelog.sources.batches import committed_batches, read_batches, write_batch


def test_retry_reads_latest_attempt_and_keeps_earlier_files(spark, scratch):
    folder = f"{scratch}/b"
    schema = spark.createDataFrame([], "v int").schema
    write_batch(spark.createDataFrame([(1,), (2,)], "v int"), folder, 0)
    write_batch(spark.createDataFrame([(9,)], "v int"), folder, 1)
    write_batch(spark.createDataFrame([(3,), (4,)], "v int"), folder, 1)
    # An attempt that never committed (no _SUCCESS) is ignored.
    os.makedirs(f"{folder}/batch_id=2/attempt=99999999999999999999-dead", exist_ok=True)
    got = sorted((r["batch_id"], r["v"]) for r in read_batches(spark, folder, schema).collect())
    assert got == [(0, 1), (0, 2), (1, 3), (1, 4)]
    assert sorted(committed_batches(spark, folder)) == [0, 1]
    assert len(os.listdir(f"{folder}/batch_id=1")) == 2
    assert read_batches(spark, folder, schema, keep=lambda b: b > 5) is None
