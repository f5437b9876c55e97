"""Exact duplicate documents by splitting on successive bytes.

Documents are compared like numbers in a most-significant-digit radix sort. The leading digit is the length in
bytes and the first bytes of the text; every later digit is a longer run of the bytes that follow. After each
digit only groups that still hold several documents go on, so nearly all unique documents leave after a few
dozen bytes. What remains is split by all its bytes, where every group has ended. Equality is thus decided by
the texts themselves, never by a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.storage import saved

#: Bytes of the text compared up to each digit but the last, which takes all the rest.
DIGIT_ENDS = (64,)


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _with_digit(rows: DataFrame, end: int) -> DataFrame:
    data = _text().cast("binary")
    return rows.withColumn("__digit", F.struct(F.length(data), F.substring(data, 1, end)))


def _shared_digits(rows: DataFrame) -> DataFrame:
    """Digits that several rows share: the groups that have to be split further."""
    return rows.groupBy("__digit").agg(F.count("*").alias("__rows")).where("__rows > 1").select("__digit")


def exact_copy_groups(docs: DataFrame, digit_ends: tuple[int, ...] = DIGIT_ENDS) -> DataFrame:
    """The group of identical texts of every row of `docs`.

    Columns: `doc_id`; `keep_id`, the largest `doc_id` among equal texts; `group_size`; `kept`, whether this is
    that row; `text_sha256`, for reference only. A null text equals an empty one. Rows that share both text and
    `doc_id` are marked alike; `keep_id` is null only if no row of the group has an id, and all its rows are
    then kept. Other columns of `docs` are ignored.
    """
    rows = docs.select("doc_id", _text().alias("text"), F.sha2(_text(), 256).alias("text_sha256"))
    found = []
    for end in digit_ends:
        split = _with_digit(rows, end)
        shared = saved(_shared_digits(split))
        alone = split.drop("text").join(shared, "__digit", "left_anti")
        found.append(alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256"))
        rows = saved(split.join(shared, "__digit", "left_semi").drop("__digit"))
    groups = rows.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    result = rows.join(groups, "text").select("doc_id", "keep_id", "group_size", "text_sha256")
    for part in found:
        result = result.unionByName(part)
    return result.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, digit_ends: tuple[int, ...] = DIGIT_ENDS) -> DataFrame:
    """`docs` with exactly one row for each text: the one with the largest `doc_id`.

    Rows that share both text and `doc_id`, or have no id, are equals; one of them stays.
    """
    rows, found = docs, []
    for end in digit_ends:
        split = _with_digit(rows, end)
        shared = saved(_shared_digits(split))
        found.append(split.join(shared, "__digit", "left_anti").select(*docs.columns))
        rows = split.join(shared, "__digit", "left_semi").select(*docs.columns)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    result = rows.groupBy(_text().alias("__text")).agg(F.max_by(row, F.struct("doc_id")).alias("__row")).select("__row.*")
    for part in found:
        result = result.unionByName(part)
    return result
