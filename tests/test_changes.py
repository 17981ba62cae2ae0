"""Change derivation, transforms, audit trails and payload statistics."""

import json
import os

from pyspark.sql import functions as F
from tidelog.plans import reports


def test_transform_events_steps(spark, data_root):
    out = reports.transform_events(spark, os.path.join(data_root, "odd"))
    log = spark.read.parquet(os.path.join(data_root, "odd", "cdc_log.parquet"))
    src = {r["id"]: r for r in log.where(F.col("table_name") == "account_profiles").collect()}
    for r in out.collect():
        for side in ("before_data", "after_data"):
            orig = src[r["id"]][side]
            if orig is None:
                assert r[side] is None
                continue
            o, t = json.loads(orig), json.loads(r[side])
            assert "email" not in t and "display_name" not in t
            if "display_name" in o:
                assert t["name"] == o["display_name"]
            e = o.get("email")
            want = e.rsplit("@", 1)[1].strip().lower() if isinstance(e, str) and "@" in e else None
            assert t["email_domain"] == want


def _canon(v):
    return json.dumps(v, sort_keys=True) if v is not None else "null"


def test_audit_trail_matches_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = {(r["id"], r["field"]): r for r in reports.audit_trail(spark, folder).collect()}
    log = spark.read.parquet(os.path.join(folder, "cdc_log.parquet"))
    want = set()
    for r in log.where("table_name = 'account_profiles' AND operation = 'UPDATE'").collect():
        if r["before_data"] is None or r["after_data"] is None:
            continue
        b, a = json.loads(r["before_data"]), json.loads(r["after_data"])
        if sorted(b) == ["id"]:
            continue
        for f in set(a) | set(b):
            if _canon(b.get(f)) != _canon(a.get(f)):
                want.add((r["id"], f))
    assert set(out) == want


def test_field_type_drift_flags_amount(spark, data_root):
    out = reports.field_type_drift(spark, os.path.join(data_root, "sf0.01")).collect()
    drift = {(r["table_name"], r["field"]) for r in out if r["drifted"]}
    assert ("shop_orders", "amount") in drift
    assert all(r["json_type"] in {"string", "number", "boolean", "null", "object", "array"} for r in out)


def test_column_change_stats_counts_pairs(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = {(r["table_name"], r["field"]): r for r in reports.column_change_stats(spark, folder).collect()}
    log = spark.read.parquet(os.path.join(folder, "cdc_log.parquet")).where("after_data IS NOT NULL").collect()
    seq = {}
    for r in sorted(log, key=lambda r: (r["source_timestamp"], r["id"])):
        a = json.loads(r["after_data"])
        b = r["before_data"] and json.loads(r["before_data"])
        key = (r["table_name"], a.get("id", (b or {}).get("id")))
        seq.setdefault(key, []).append(a)
    compared, changed = {}, {}
    for (t, _), imgs in seq.items():
        for x, y in zip(imgs, imgs[1:]):
            for f in set(x) | set(y):
                compared[(t, f)] = compared.get((t, f), 0) + 1
                if _canon(x.get(f)) != _canon(y.get(f)):
                    changed[(t, f)] = changed.get((t, f), 0) + 1
    for (t, f), r in out.items():
        assert r["n_compared"] == compared.get((t, f), 0), (t, f)
        assert r["n_changed"] == changed.get((t, f), 0), (t, f)
