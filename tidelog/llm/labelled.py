"""A bounded, even sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, by: int) -> Column:
    """crc32 of the id's text modulo ``by``; splits rows into those to learn from and those held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % by, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(text, label) of up to ``per_class`` documents of each label 0 and 1.

    ``docs`` has id and text, ``labels`` id and label. The documents with the smallest
    hashed ids are taken, so a rerun takes the same ones; fewer are used where there are
    no more. Labels without a value, or whose document is missing, are left out.
    """
    order = F.xxhash64("id")
    taken = [labels.where(F.col("label") == k).dropDuplicates(["id"]).orderBy(order, "id").limit(per_class) for k in (0, 1)]
    return docs.join(taken[0].union(taken[1]), "id").select("id", "text", "label")


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Runs ``fit`` on the whole sample, in an order unrelated to the labels, in one task; the sample must be bounded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([fit(pa.Table.from_batches(rows))], pa.binary())], ["model"])

    one = sample.repartition(1).sortWithinPartitions(F.xxhash64("id", F.lit("order")), "id").select("text", F.col("label").cast("int").alias("label"))
    found = one.mapInArrow(run, "model binary").collect()
    return bytes(found[0].model) if found else b""
