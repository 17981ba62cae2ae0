"""Turns raw documents into token ids for training a language model.

Each stage takes (spark, docs, folder of tables) and works on all that the stage before it
kept; between stages the documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.decontamination import find_questions
from tidelog.llm.near_duplicates import near_duplicates
from tidelog.llm.pieces import encode_texts
from tidelog.llm.quality import train_quality, with_quality
from tidelog.llm.queries import GOOD_FROM, TOXIC_FROM, piece_model
from tidelog.llm.tables import written
from tidelog.llm.toxicity import train_toxicity, with_toxicity
from tidelog.sources.tables import TableFolder


def _labelled(spark: SparkSession, docs: DataFrame, sf_dir: str, column: str) -> tuple[DataFrame, DataFrame]:
    labels = TableFolder(spark, sf_dir).read("labels")
    return (docs.select(F.col("doc_id").alias("id"), "text"),
            labels.select(F.col("doc_id").alias("id"), F.col(column).alias("label")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that the toxicity model is sure of."""
    model = train_toxicity(*_labelled(spark, docs, sf_dir, "toxic"))
    return with_toxicity(docs, model, score_column="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents whose labelled neighbours are of poor quality."""
    model = train_quality(*_labelled(spark, docs, sf_dir, "quality"))
    return with_quality(docs, model, score_column="_quality").where(F.col("_quality") >= GOOD_FROM).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; rows without an id stay."""
    others = near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(written(others, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold part of a benchmark text."""
    found = find_questions(docs, TableFolder(spark, sf_dir).read("benchmark")).select("doc_id").distinct()
    return docs.join(written(found, "leaks"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with the end id last, and the text they decode to."""
    encoded = encode_texts(docs, piece_model())
    return encoded.select(F.col("id").alias("doc_id"), "token_ids", F.size("token_ids").alias("n_tokens"), F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = TableFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
