"""Small table folders built by the tests. The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession


def write_tables(folder: str, **tables: DataFrame) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


ORDERS_DDL = ("id bigint, customer_id bigint, status string, amount decimal(12,2), currency string, note string, "
              "tags array<string>, shipping struct<city:string,postal_code:string,country:string>, "
              "created_at timestamp, updated_at timestamp")


def orders(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, status, updated_at text or None); other columns get fixed values."""
    from decimal import Decimal

    data = [(i, 7, st, Decimal("12.50"), "EUR", None, ["a", "a"], ("X", None, "DE"), ts("2024-03-01 00:00:00"), ts(u))
            for i, st, u in rows]
    return spark.createDataFrame(data, ORDERS_DDL)


OFFSETS_DDL = "commit_seq bigint, connector_id string, last_offset string, updated_at timestamp"
