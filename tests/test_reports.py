"""Approximate reports against exact computations, and the remaining job laws."""

import json
import math
import os

from pyspark.sql import functions as F

from tidelog.functions.images import row_key
from tidelog.plans import reports


def _log(spark, data_root, folder="sf0.01"):
    return spark.read.parquet(os.path.join(data_root, folder, "cdc_log.parquet"))


def test_approx_distinct_keys_within_bounds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        got = {(r["table_name"], r["day"]): r["approx_keys"]
               for r in reports.approx_distinct_keys(spark, os.path.join(data_root, folder)).collect()}
        log = _log(spark, data_root, folder).select(
            "table_name", F.to_date("source_timestamp").alias("day"), row_key().alias("k"))
        exact = {(r[0], r[1]): r[2] for r in log.groupBy("table_name", "day").agg(F.count_distinct("k")).collect()}
        assert set(got) == set(exact)
        within5 = 0
        for key, n in exact.items():
            if n < 100:
                assert got[key] == n
            assert abs(got[key] - n) <= 0.15 * n
            within5 += abs(got[key] - n) <= 0.05 * n
        assert within5 >= 0.95 * len(exact)


def test_approx_lag_quantiles_rank_error(spark, data_root):
    log = _log(spark, data_root)
    got = {r["table_name"]: r for r in reports.approx_lag_quantiles(spark, os.path.join(data_root, "sf0.01")).collect()}
    lags = {}
    for r in log.select("table_name", "ingest_timestamp", "source_timestamp").collect():
        lags.setdefault(r[0], []).append((r[1] - r[2]).total_seconds())
    for t, values in lags.items():
        values.sort()
        n = len(values)
        assert got[t]["n"] == n
        for p, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got[t][col], abs_tol=1e-6)]
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (t, col)


def test_approx_hot_rows_bounds(spark, data_root):
    log = _log(spark, data_root)
    n = log.count()
    counts = {(r[0], r[1]): r[2] for r in log.groupBy("table_name", row_key().alias("k")).count().collect()}
    got = {(r["table_name"], r["row_key"]): r["approx_events"]
           for r in reports.approx_hot_rows(spark, os.path.join(data_root, "sf0.01")).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, a in got.items():
        assert abs(a - counts[key]) <= 0.001 * n


def test_field_type_drift_matches_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r["table_name"], r["field"], r["json_type"]): (r["n_values"], r["drifted"])
           for r in reports.field_type_drift(spark, folder).collect()}

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        return {str: "string", dict: "object", list: "array"}[type(v)]

    want = {}
    for r in _log(spark, data_root, "odd").where("after_data IS NOT NULL").select("table_name", "after_data").collect():
        for f, v in json.loads(r[1]).items():
            k = (r[0], f, kind(v))
            want[k] = want.get(k, 0) + 1
    kinds = {}
    for t, f, k in want:
        if k != "null":
            kinds.setdefault((t, f), set()).add(k)
    assert {k: v[0] for k, v in got.items()} == want
    for (t, f, k), (_, drifted) in got.items():
        assert drifted == (len(kinds.get((t, f), ())) > 1)


def test_change_envelope_matches_source(spark, data_root):
    folder = os.path.join(data_root, "odd")
    env = reports.change_envelope(spark, folder, now="2024-04-01 00:00:00").collect()
    src = {r["id"]: r for r in spark.read.parquet(os.path.join(folder, "shop_orders.parquet")).collect()}
    assert len(env) == sum(1 for r in src.values() if r["updated_at"] is not None)
    for e in env[:200]:
        s = src[int(e["row_key"])]
        assert e["source"]["ts"] == s["updated_at"] and e["source"]["table"] == "shop_orders"
        assert e["operation"] == "UPSERT" and e["before"] is None and e["schema_version"] == 1
        img = json.loads(e["after"])
        assert set(img) == set(s.asDict()) and img["status"] == s["status"] and img["note"] == s["note"]
