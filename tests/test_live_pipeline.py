"""All configured tables captured as streams into one log and relayed, with stops and a table that fails."""

import os

import pytest
from pyspark.sql import functions as F

from tests.test_streams import _split, _stage
from tidelog.plans import streams
from tidelog.plans.common import REPORT_SCHEMA

TABLES = ("shop_orders", "account_profiles")


def test_a_failing_table_does_not_stop_the_others(spark, data_root, scratch):
    folder, tables, root = os.path.join(data_root, "sf0.001"), f"{scratch}/tables", f"{scratch}/state"
    os.makedirs(tables)
    for name in ("capture_config", "shop_orders"):
        os.symlink(f"{folder}/{name}.parquet", f"{tables}/{name}.parquet")
    _split(spark, f"{folder}/account_profiles.parquet", f"{scratch}/accounts", 2, "id")
    _stage(spark, f"{scratch}/accounts", tables, "account_profiles", 1)
    bad = f"{tables}/account_profiles.parquet/z.parquet"
    with open(bad, "wb") as f:
        f.write(b"made up for the test: not a Parquet file")
    out = streams.live_capture_and_relay(spark, tables, state_root=root)
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet").where("updated_at is not null").count()
    assert out.where("table_name = 'shop_orders'").count() == orders
    reports = spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/reports")
    assert reports.where(F.col("problem") == "capture_failed").count() == 1
