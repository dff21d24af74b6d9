"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``
and, where needed, ``benchmark.parquet`` and ``labels.parquet``. Results have one
row for each document unless stated otherwise.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .benchmark_matches import with_benchmark_matches
from .class_language_models import fit_toxicity, with_toxicity
from .histogram_shards import into_shards
from .licence_rules import with_licences
from .near_duplicates import near_duplicates
from .piece_languages import fit_languages, read_pieces, with_language
from .piece_tokens import with_piece_tokens
from .pseudonyms import with_pseudonyms
from .quality_outliers import judge_quality
from .repeated_phrases import remove_repeated_passages
from .secret_ownership import KINDS, find_secrets, spans_text

#: Texts scored at least this high are called toxic.
TOXIC_FROM = 0.3
#: Names the secret key for pseudonyms in the session's settings.
KEY_SETTING = "spark.stockledger.pseudonymKey"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key from the session's settings; without one, a random key that is kept for the session."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING).encode()[:64]


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed because a window of 50 words repeats an earlier document."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each passage of a document that matches a benchmark item."""
    docs = with_benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document, and how many look live or copied."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, repository=F.concat_ws("/", "source", "lang"))
    base = F.filter("findings", lambda x: x["kind"].isin(*KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda x: x["live"])).cast("bigint").alias("n_live"),
        F.size(F.filter("findings", lambda x: ~x["live"])).cast("bigint").alias("n_copied"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of each document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return with_licences(read_table(spark, folder, "documents")).select("doc_id", "licences")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    return judge_quality(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels outside the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return with_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced, and the places of those."""
    docs = with_pseudonyms(read_table(spark, folder, "documents"), pseudonym_key(spark))
    return docs.select("doc_id", "text", "replaced")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = with_piece_tokens(read_table(spark, folder, "documents"), piece_model())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return docs.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the texts outside the held-out quarter."""
    docs, held = read_table(spark, folder, "documents"), held_out(F.col("doc_id"))
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = with_language(docs, fit_languages(docs.where(~held), pieces), "lang_pred", "score")
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
