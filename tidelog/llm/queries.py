"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.alignment import align_tokens
from tidelog.llm.clusters import cluster_vectors
from tidelog.llm.decontamination import find_questions
from tidelog.llm.labelled import id_remainder
from tidelog.llm.language_model import score_texts, train_pairs
from tidelog.llm.main_text import extract_main_text
from tidelog.llm.near_duplicates import near_duplicates
from tidelog.llm.nearest import top_inner_products
from tidelog.llm.personal_data import KINDS, find_personal_data
from tidelog.llm.pieces import encode_texts
from tidelog.llm.quality import train_quality, with_quality
from tidelog.llm.sharding import shard_documents
from tidelog.llm.toxicity import train_toxicity, with_toxicity
from tidelog.llm.url_rules import judge_urls
from tidelog.sources.tables import TableFolder

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def piece_model() -> str:
    """The byte-pair model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, each with the one to keep."""
    return near_duplicates(TableFolder(spark, folder).read("documents"), width=2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(TableFolder(spark, folder).read("pages"), rules)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model of four fifths of them."""
    docs = TableFolder(spark, folder).read("documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 1
    scores = score_texts(docs, train_pairs(docs.where(~held_out)))
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = encode_texts(TableFolder(spark, folder).read("documents"), piece_model())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_inner_products(TableFolder(spark, folder).read("embeddings"), F.col("id") % 20 == 0)


def _labels(tables: TableFolder, column: str) -> DataFrame:
    return tables.read("labels").select(F.col("doc_id").alias("id"), F.col(column).alias("label"))


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labels."""
    tables = TableFolder(spark, folder)
    docs = tables.read("documents").select("doc_id", "text")
    labels = _labels(tables, "toxic").where(id_remainder(F.col("id"), 3) != 1)
    model = train_toxicity(docs.withColumnRenamed("doc_id", "id"), labels)
    return with_toxicity(docs, model, score_column="score").select(
        "doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds part of a benchmark text, with the text's id."""
    tables = TableFolder(spark, folder)
    return find_questions(tables.read("documents"), tables.read("benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(TableFolder(spark, folder).read("pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_documents(TableFolder(spark, folder).read("documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels."""
    tables = TableFolder(spark, folder)
    docs = tables.read("documents").select("doc_id", "text")
    labels = _labels(tables, "quality").where(id_remainder(F.col("id"), 5) != 0)
    model = train_quality(docs.withColumnRenamed("doc_id", "id"), labels)
    return with_quality(docs, model, score_column="score").select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, or words that give such data away."""
    found = find_personal_data(TableFolder(spark, folder).read("documents")).spans
    base = F.filter("spans", lambda s: s.kind < len(KINDS) - 1)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")

    return found.select(F.col("id").alias("doc_id"), *map(count, KINDS[:-1]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two vocabularies' tokens line up in every document, and how usual the links between their ids are."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    aligned = align_tokens(TableFolder(spark, folder).read("documents"), ranks, piece_model())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with the spread of its cluster and of all."""
    vectors, clusters = cluster_vectors(TableFolder(spark, folder).read("embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    known = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), digest.alias("centroid_sha256"))
    whole = clusters.agg(F.sum("inertia").alias("inertia"))  # both have at most a row for each centroid
    return vectors.join(F.broadcast(known.crossJoin(whole)), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
