"""Runnable jobs over a folder of corpus tables: each takes the session and the folder."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import (
    byte_pairs,
    exact_copies,
    fill_in_middle,
    language_model,
    mixing,
    near_copies,
    nearest_vectors,
    quality,
    repeated_passages,
    sentencepiece_codec,
    site_text,
    token_counts,
    whitening,
)
from visitflow.llm.storage import shared_folder
from visitflow.sources.catalog import table_path

#: The SentencePiece model in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
#: The byte-pair ranks in the same folder.
RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def piece_model() -> str:
    """Path of the default SentencePiece model."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def token_ids(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, with their number and whether they decode to the same text."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode_documents(docs, model_file or piece_model()).drop("text")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in a mixture of all sources."""
    docs = _table(spark, tables, "documents").select("doc_id", "source", "text")
    return mixing.schedule_documents(docs).drop("text")


def near_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-copy group of every document: shingles of four words, at most four differing bits."""
    return near_copies.near_copy_groups(_table(spark, tables, "documents"), shingle_words=4, bits=4)


def exact_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of identical texts of every document, and which one stays."""
    return exact_copies.exact_copy_groups(_table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is a good one, learned from four fifths of the labelled documents."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, _table(spark, tables, "labels"))
    scored = quality.score_quality(docs, model, threshold=0.3)
    return scored.select("doc_id", quality.held_out(scored.doc_id).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, without its site's template."""
    return site_text.extract_text(_table(spark, tables, "pages")).select("page_id", "url", "text", "n_chars")


def passages_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of 50 words or more that several documents share."""
    return repeated_passages.repeated_passages(_table(spark, tables, "documents"))


def neighbours_of_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, tables, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return language_model.score_documents(_table(spark, tables, "documents"))


def token_totals(spark: SparkSession, tables: str, table: str | None = None, rank_file: str | None = None) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer, loaded as one batch into `table`.

    Without `table`, a new one is made in the shared folder. Loading again into the same table changes nothing.
    """
    table = table or f"{shared_folder(spark)}/token-totals-{uuid4().hex}"
    counts = token_counts.count_tokens(_table(spark, tables, "documents"), rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    token_counts.commit(spark, table, "first load", token_counts.signed_changes(added=counts))
    return token_counts.totals(spark, table)


def fill_in_middle_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is rearranged to train filling in, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, tables, "documents").select("doc_id", "text"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def whitened_vectors(spark: SparkSession, tables: str, components: int = 32) -> DataFrame:
    """Every embedding, in 64ths from minus a million, along the leading components of all of them."""
    vectors = _table(spark, tables, "embeddings").where(whitening.finite(F.col("embedding")))
    # Beyond this size a double no longer tells whole numbers apart.
    bound = float(1 << 53)
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c.cast("double") * 64, F.lit(bound)), F.lit(-bound))) + 1_000_000)
    vectors = whitening.squared_deviations(whitening.usable_vectors(vectors.select("vec_id", whole.alias("vector"))))
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    return whitening.whiten(vectors, components).select(*columns)


def byte_pair_ids(spark: SparkSession, tables: str, rank_file: str | None = None) -> DataFrame:
    """The number of byte-pair tokens of every document, with digests of their ids and of the bytes they decode to."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    coded = byte_pairs.encode_documents(_table(spark, tables, "documents").select("doc_id", "text"), rank_file, decoded=True)
    ids = F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
    return coded.select("doc_id", "n_tokens", ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
