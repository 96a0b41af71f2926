"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; `docs` is what the stage
before it kept, read back from Parquet, and `folder` holds the tables. All stages but the
last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.llm import mixing, near_duplicates, packing, quality, secrets
from tierline.llm.queries import TARGET_GROWTH, TARGET_SHARES, read
from tierline.session import new_work_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, by shingles of five words."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return secrets.redact_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that domains reach their target shares of tokens."""
    return mixing.mix(docs, read(spark, folder, "labels"), TARGET_SHARES, TARGET_GROWTH)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequence and the place in it of each piece of each document."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over the documents in `folder`."""
    docs, work = read(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
