"""From raw documents to token ids: quality filter, de-duplication, mixing and tokenising, in stages.

Each stage takes the documents that the previous one kept. Between stages they are written as Parquet, so a lost
executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import exact_copies, jobs, mixing, near_copies, quality, sentencepiece_codec
from visitflow.llm.storage import shared_folder
from visitflow.sources.catalog import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")), threshold=0.3)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs, shingle_words=4, bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, numbered by `mix_position` so that in its order sources follow one another in their target shares.

    Readers of several files do not keep their order, so the rows carry it. Numbers rise but have gaps.
    """
    return mixing.mix_sources(docs).withColumn("mix_position", F.monotonically_increasing_id())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with its place in the mixture."""
    return sentencepiece_codec.encode_documents(docs, jobs.piece_model()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality filter", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; returns the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
