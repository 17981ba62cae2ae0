"""Changes together with what the log knew of a row at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.ids import event_id
from tidelog.functions.images import image_field, row_key
from tidelog.operators.capture import SourceMeta
from tidelog.operators.ordered import running_max_before
from tidelog.operators.projection import is_live


def as_of(asked: DataFrame, states: DataFrame) -> DataFrame:
    """Each row of ``asked`` (key, at, id, and more) with ``state``: that of the last row of ``states``
    (key, at, id, state) with its key up to and including its time, NULL if there is none. The
    greater id is the later of two states at one time.

    Both stand in one order for each key, and the last state is carried forward through it, also
    across ranges, so a key with very many rows is spread over many tasks.
    """
    known = states.where(F.col("key").isNotNull()).select("key", "at", F.lit(0).alias("_kind"), "id", F.struct("at", "id", "state").alias("_state"))
    rows = asked.withColumn("_kind", F.lit(1)).unionByName(known, allowMissingColumns=True)
    last = running_max_before(rows, ["key"], ["at", "_kind", "id"], "_state", "_last").where("_kind = 1")
    return last.withColumn("state", F.when(F.col("key").isNotNull(), F.col("_last.state"))).drop("_kind", "_state", "_last")


def order_accounts(log: DataFrame) -> DataFrame:
    """Every order change that has an image, with the customer's account as it was at that time.

    The account's columns are NULL if there was none, or if its last change until then deletes it
    or has no image. Account changes that arrived late count by their change time.
    """
    accounts = log.where(F.col("table_name") == "account_profiles").select(
        row_key().alias("key"), F.col("source_timestamp").alias("at"), "id",
        F.when(is_live(), F.struct(F.col("event_id").alias("account_event_id"), image_field("after_data", "email").alias("email"),
                                   image_field("after_data", "tier").alias("tier"))).alias("state"))
    customer = image_field("after_data", "customer_id").try_cast("bigint")
    orders = log.where((F.col("table_name") == "shop_orders") & F.col("after_data").isNotNull()).select(
        customer.alias("key"), F.col("source_timestamp").alias("at"), "id", image_field("after_data", "id").try_cast("bigint").alias("order_id"))
    return as_of(orders, accounts).select("id", "order_id", F.col("key").alias("customer_id"), F.col("at").alias("source_timestamp"), "state.*")


def delete_events(deletes: DataFrame, log: DataFrame, table: str = "shop_orders", now=None) -> DataFrame:
    """DELETE events of hard deletes that a trigger recorded (delete_seq, order_id, deleted_at).

    The before image is the row's last logged image until the delete, or one with only the id if
    the log has none. A row deleted twice gives two events; the same record always gives the same id.
    """
    meta = SourceMeta(table=table)
    images = log.where((F.col("table_name") == table) & F.col("after_data").isNotNull()).select(
        image_field("after_data", "id").try_cast("bigint").alias("key"), F.col("source_timestamp").alias("at"), "id", F.col("after_data").alias("state"))
    asked = deletes.select(F.col("order_id").alias("key"), F.col("deleted_at").alias("at"), F.col("delete_seq").alias("id"))
    key = F.col("key").cast("string")
    captured = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return as_of(asked, images).select(
        F.col("id").alias("delete_seq"),
        event_id(F.lit(meta.connector), F.lit(meta.database), F.lit(meta.schema), F.lit(table), key, F.lit("DELETE"), F.col("id")).alias("event_id"),
        F.lit(meta.connector).alias("connector"), F.lit(meta.database).alias("database_name"), F.lit(meta.schema).alias("schema_name"),
        F.lit(table).alias("table_name"), F.lit("DELETE").alias("operation"),
        F.coalesce("state", F.to_json(F.struct(F.col("key").alias("id")))).alias("before_data"), F.lit(None).cast("string").alias("after_data"),
        F.lit(1).alias("schema_version"), F.col("at").alias("source_timestamp"), captured.alias("ingest_timestamp"), key.alias("row_key"))
