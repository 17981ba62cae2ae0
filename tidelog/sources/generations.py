"""One table in place of many batch folders, switched in a single step.

A generation of a batch folder holds what its readers need of the batches it stands for. Its
rows are written first, beside the folder; then a small record names the batches they replace.
Until that record is complete readers see the old batches, and afterwards the new table, so a
run that stops half-way changes nothing. Batches written in the meantime are not named in it
and stay. Replaced folders are no longer read and may be removed by the storage's own rules.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidelog.sources.batches import committed_batches, new_batch, read_attempt, write_batch

RECORD = StructType([StructField("replaced", ArrayType(LongType())), StructField("history", ArrayType(LongType()))])


class Generation(NamedTuple):
    """The state of a compacted folder: the batches that its tables stand for, and these tables by
    number, oldest first. Readers take the last one; the others hold what earlier runs archived."""

    replaced: frozenset[int]
    tables: dict[int, str]

    @property
    def current(self) -> str:
        return self.tables[max(self.tables)]


def current_generation(spark: SparkSession, folder: str) -> Generation | None:
    """The latest generation of ``folder``, or None if it was never compacted."""
    records = committed_batches(spark, f"{folder}_generations")
    if not records:
        return None
    record = read_attempt(spark, records[max(records)], RECORD).first()
    written = committed_batches(spark, f"{folder}_compacted")
    return Generation(frozenset(record.replaced), {n: written[n] for n in record.history})


def write_generation(rows: DataFrame, folder: str, replaced: Iterable[int], previous: Generation | None = None,
                     partition_by=()) -> Generation:
    """Makes ``rows`` the table that stands for the batches ``replaced`` and those of ``previous``, from
    which it was made."""
    number = new_batch()
    path = write_batch(rows, f"{folder}_compacted", number, partition_by)
    before = previous or Generation(frozenset(), {})
    made = Generation(before.replaced | frozenset(replaced), before.tables | {number: path})
    record = rows.sparkSession.createDataFrame([(sorted(made.replaced), sorted(made.tables))], RECORD)
    write_batch(record, f"{folder}_generations", number)
    return made
