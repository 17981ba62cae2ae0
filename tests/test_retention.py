"""Old events archived and sinks compacted: what readers see stays the same. Changes are made up for the tests."""

import datetime as dt
import json
import os

import pytest

from tidelog.operators.projection import rebuild_projection
from tidelog.plans import retention, sinks
from tidelog.plans.common import seeded_state
from tidelog.sources import generations
from tidelog.sources.batches import write_batch
from tidelog.sources.tables import TableFolder

CUTOFF = dt.datetime(2024, 3, 24)


def _rows(df):
    return sorted(map(str, df.collect()))


def _reasons(log, waiting):
    """The same decision, row by row."""
    last, keys = {}, {}
    for r in log:
        images = [json.loads(i) for i in (r.after_data, r.before_data) if i]
        key = next((i["id"] for i in images if isinstance(i, dict) and i.get("id") is not None), None)
        keys[r.id] = key
        if key is not None:
            last[r.table_name, key] = max(last.get((r.table_name, key), (r.source_timestamp, r.id)), (r.source_timestamp, r.id))
    current = {i for _, i in last.values()}
    return {r.id: "recent" if r.created_at >= CUTOFF else "pending" if r.id in waiting else "current" if r.id in current
            else "no_key" if keys[r.id] is None else None for r in log}


def test_a_run_that_stops_before_the_switch_moves_nothing(spark, data_root, scratch, monkeypatch):
    path, root, write = os.path.join(data_root, "sf0.001"), f"{scratch}/s", generations.write_batch

    def stops(rows, folder, *args):
        if folder.endswith("_generations"):
            raise RuntimeError("made up for the test: stopped")
        return write(rows, folder, *args)

    monkeypatch.setattr(generations, "write_batch", stops)
    with pytest.raises(RuntimeError):
        retention.log_retention(spark, path, state_root=root)
    monkeypatch.undo()
    state = seeded_state(spark, TableFolder(spark, path), root, "retention")
    total = TableFolder(spark, path).read("cdc_log").count()
    assert state.archive() is None and state.log().count() == total
    assert retention.log_retention(spark, path, state_root=root).count() == total
