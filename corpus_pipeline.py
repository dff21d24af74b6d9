"""Prepares a corpus for training: five stages from raw documents to tokens.

Each stage is a function of (spark, docs, folder). It gets the documents that
the stage before kept and returns a DataFrame, which is written and read again
for the next stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import queries as Q
from stockledger.llm.benchmark_matches import with_benchmark_matches
from stockledger.llm.class_language_models import fit_toxicity, with_toxicity
from stockledger.llm.near_duplicates import near_duplicates
from stockledger.llm.piece_tokens import with_piece_tokens
from stockledger.llm.pseudonyms import with_pseudonyms


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the class language models don't call toxic."""
    labels = Q.read_table(spark, folder, "labels").where(~Q.held_out(F.col("doc_id")))
    scored = with_toxicity(docs, fit_toxicity(docs, labels), score_col="_toxicity")
    return scored.where(F.col("_toxicity") < Q.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    copies = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    matched = with_benchmark_matches(docs, Q.read_table(spark, folder, "benchmark"), column="_matches")
    return matched.where(F.size("_matches") == 0).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data; the length follows the text."""
    hidden = with_pseudonyms(docs, Q.pseudonym_key(spark), column="_replaced")
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return with_piece_tokens(docs, Q.piece_model()).select("doc_id", "lang", "source", "token_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each result to shared storage."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs, base = Q.read_table(spark, folder, "documents"), f"{shared}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
