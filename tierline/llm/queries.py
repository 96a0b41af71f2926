"""The operators with production parameters, applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.llm import mixing, near_duplicates, neighbours, packing, personal, quality, recall, scoring, secrets, sharding

# Shares of all tokens by domain, and how far repetition may take their total.
TARGET_SHARES = {"good": 0.96, "poor": 0.03, "toxic": 0.01}
TARGET_GROWTH = 1.1


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence each piece of each document goes to."""
    return packing.pack(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of equal counts."""
    return sharding.shard_documents(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document."""
    return secrets.secret_digest(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document, and whether it is good enough to keep."""
    return quality.quality_verdicts(read(spark, folder, "documents"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document, so that domains reach their target shares."""
    labels = read(spark, folder, "labels")
    return mixing.mixing_rates(read(spark, folder, "documents"), labels, TARGET_SHARES, TARGET_GROWTH)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, by shingles of four words."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def edited_document_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Which share of edited texts that stayed close to their original the near-duplicate search finds."""
    return recall.near_duplicate_recall(read(spark, folder, "edited_documents"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicates of each embedding."""
    return neighbours.near_duplicate_vectors(read(spark, folder, "embeddings"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under models of the others."""
    return scoring.score_documents(read(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal.personal_data_digest(read(spark, folder, "documents"))
