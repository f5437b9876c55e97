"""Passages that several documents share, by a sparse suffix array.

A suffix array over every word of a corpus is far larger than the corpus. This one keeps only suffixes that begin
at minimisers: of every `WINDOW` consecutive word sequences of `ANCHOR_WORDS` words, the one with the smallest hash.
The choice depends on the text alone, so a shared passage of `MIN_WORDS` words has the same suffix kept in every
document it occurs in.

1. Kept suffixes are sorted by their first words and compared with their neighbours. Those whose first words occur
   once in the corpus, which is most of them, go no further.
2. Matches are extended to the left and to the right: every stretch of `MIN_WORDS` words around matching first words is
   compared with the other stretches around the same words. Overlapping stretches that occur again form a passage.

First words and whole stretches are compared by a 64-bit hash each, so different texts pass for equal only if both
hashes agree. Neither step depends on how rows lie in files. Where the same words occur very often, each task settles
what it can see for itself and passes on only the first and last occurrence, so no group grows with the number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.words import hash_ngrams, hash_words, split_words, text_slices

#: Least length of a passage.
MIN_WORDS = 50
#: Words by whose hash suffixes are chosen and first compared.
ANCHOR_WORDS = 16
#: Sequences of that length in a passage of the least length.
WINDOW = MIN_WORDS - ANCHOR_WORDS + 1
#: Suffixes or stretches that a task compares at once, before it passes any on.
ROWS_AT_ONCE = 1_000_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def least_anchors(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every `ANCHOR_WORDS` words; the smallest one in every `MIN_WORDS` words; whether those are of one row."""
    grams = hash_ngrams(hashes, ANCHOR_WORDS)
    if len(grams) < WINDOW:
        return grams, np.zeros(0, np.uint64), np.zeros(0, bool)
    least = _smallest(grams, WINDOW)
    return grams, least, rows[: len(least)] == rows[MIN_WORDS - 1 :]


def kept_suffixes(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of each kept suffix, and the hash of its first words.

    Only windows within one row choose; equal smallest hashes in a window are all kept.
    """
    grams, least, whole = least_anchors(hashes, rows)
    if not whole.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # A sequence is kept if it equals the minimum of some whole window that holds it.
    most = np.iinfo(np.uint64).max
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), np.where(whole, least, 0), np.zeros(WINDOW - 1, np.uint64)])
    best = most - _smallest(most - padded, WINDOW)
    at = np.flatnonzero(grams == best[: len(grams)])
    return at, grams[at]


def _gathered(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Columns in pieces of at least `ROWS_AT_ONCE` rows, but for the last."""
    held, rows = [], 0
    for columns in parts:
        held.append(columns)
        rows += len(columns[0])
        if rows >= ROWS_AT_ONCE:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]
            held, rows = [], 0
    if rows:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First words of kept suffixes by document, and whether they are known to occur again.

    Of equal ones in a task, only the first has `share` 0 and is compared with other tasks'.
    """

    def kept() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in text_slices(batch.column(1)):
                words = split_words(part)
                at, keys = kept_suffixes(hash_words(part, words), words.row)
                yield keys, ids[part.first_row + words.row[at]]

    for keys, doc in _gathered(kept()):
        order = np.lexsort((doc, keys))
        keys, doc = keys[order], doc[order]
        first = np.r_[True, keys[1:] != keys[:-1]]
        again = ~first | np.r_[~first[1:], False]
        new = first | np.r_[True, doc[1:] != doc[:-1]]
        share = np.where(first, 0, np.arange(len(keys)))
        columns = [pa.array(keys[new].view(np.int64)), pa.array(doc[new]), pa.array(share[new].astype(np.int32)), pa.array(again[new])]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "share", "again"])


def _ends(anchors: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first and of the last row with the same stretch, for every row."""
    order = np.argsort(codes, kind="stable")
    a, c = anchors[order], codes[order]
    starts = np.flatnonzero(np.r_[True, (c[1:] != c[:-1]) | (a[1:] != a[:-1])])
    sizes = np.diff(np.r_[starts, len(codes)])
    low, high = np.empty(len(codes), np.int64), np.empty(len(codes), np.int64)
    low[order], high[order] = np.repeat(order[starts], sizes), np.repeat(order[starts + sizes - 1], sizes)
    return low, high


def _stretches(within: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The stretches around first words that occur again, with the hash of each.

    Of equal stretches in a task, the first document's and the last one go on to be compared with other tasks'. For
    the others it is settled that an earlier place has them: their spans come with `end_word`.
    """

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            ids, anchors = batch.column(0).to_numpy(), batch.column(2)
            for part in text_slices(batch.column(1)):
                words = split_words(part)
                hashes = hash_words(part, words)
                _, least, whole = least_anchors(hashes, words.row)
                matching = anchors.slice(part.first_row, len(part.offsets) - 1).flatten().to_numpy().view(np.uint64)
                at = np.flatnonzero(whole & np.isin(least, matching))
                place = at - np.searchsorted(words.row, words.row[at])
                yield least[at], hash_ngrams(hashes, MIN_WORDS)[at], ids[part.first_row + words.row[at]], place

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "code", "doc_id", "first_word", "end_word"]
        for columns in _gathered(around(batches)):
            order = np.lexsort((columns[3], columns[2]))
            anchors, codes, doc, at = (c[order] for c in columns)
            low, high = _ends(anchors, codes)
            here = np.arange(len(doc))
            open_ = (here == high) | ((here == low) if within else (doc == doc[low]))
            numbers = [anchors[open_].view(np.int64), codes[open_].view(np.int64), doc[open_], at[open_].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, numbers), pa.nulls(int(open_.sum()), pa.int32())], names)
            doc, at = doc[~open_], at[~open_]
            if len(doc):
                begins = np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + MIN_WORDS)]
                closes = np.r_[begins[1:], True]
                # Any hash does for these; different ones spread them.
                spread = np.arange(begins.sum())
                numbers = [spread, spread, doc[begins], at[begins].astype(np.int32), (at[closes] + MIN_WORDS).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, numbers)], names)

    return run


def _spans(docs: DataFrame, within: bool) -> DataFrame:
    """Spans of at least `MIN_WORDS` words that occur again, with `later` those that an earlier place has.

    Places are in order of `doc_id` and, if repeats `within` a document count, of words.
    """
    kept = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    suffixes = kept.mapInArrow(_suffixes, "anchor bigint, doc_id bigint, share int, again boolean")
    neighbours = F.count(F.lit(1)).over(Window.partitionBy("anchor", "share"))
    matching = suffixes.withColumn("neighbours", neighbours).where("again or neighbours > 1")
    matching = matching.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    around = kept.join(matching, "doc_id").select("doc_id", "text", "anchors")
    stretches = around.mapInArrow(_stretches(within), "anchor bigint, code bigint, doc_id bigint, first_word int, end_word int")
    # Stretches around the same words stay together, which keeps the shuffled rows alike and small.
    equal = Window.partitionBy("anchor", "code", F.col("end_word").isNull())
    place = F.struct("doc_id", "first_word") if within else F.struct("doc_id")
    compared = stretches.repartition("anchor").withColumns({"low": F.min(place).over(equal), "high": F.max(place).over(equal)})
    settled = F.col("end_word").isNotNull()
    return compared.where(settled | (F.col("low") != F.col("high"))).select(
        "doc_id",
        "first_word",
        F.coalesce("end_word", F.col("first_word") + MIN_WORDS).alias("end_word"),
        (settled | (place != F.col("low"))).alias("later"),
    )


def _joined(spans: DataFrame) -> DataFrame:
    """Overlapping spans of a document as one."""
    # A document has a few spans for every `MIN_WORDS` of its words.
    earlier = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    begins = F.col("first_word") > F.coalesce(F.max("end_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    joined = spans.withColumn("__begins", begins.cast("int")).withColumn("__passage", F.sum("__begins").over(earlier))
    ends = [F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), (~F.max("later")).alias("kept")]
    return joined.groupBy("doc_id", "__passage").agg(*ends).drop("__passage")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least `MIN_WORDS` words that also occur in another document.

    One row per passage: `doc_id`, `first_word` (from 0), `end_word` (the first word after it), `n_words`, and `kept`,
    whether no document with a smaller id has any `MIN_WORDS` words of it. Overlapping passages of a document are
    joined. Words are runs without ASCII white space and are compared as they are. Rows without an id are ignored, and
    rows with the same id are one document.
    """
    return _joined(_spans(docs, within=False)).select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "kept")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with one occurrence of each passage of at least `MIN_WORDS` words left in `text`.

    The occurrence in the document with the smallest `doc_id` stays, and within a document the first one. The others
    are cut out with the white space after them. Ids are unique; rows without one stay as they are.
    """
    later = _joined(_spans(docs, within=True).where("later"))
    cuts = later.groupBy(F.col("doc_id").alias("__id")).agg(F.sort_array(F.collect_list(F.array("first_word", "end_word"))).alias("__cuts"))

    @F.arrow_udf("string")
    def without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        left = []
        for text, spans in zip(texts, cuts, strict=True):
            if not spans.is_valid or not text.is_valid:
                left.append(text.as_py())
                continue
            data = text.as_py().encode()
            starts = [*split_words(next(text_slices(pa.array([text.as_py()], pa.string())))).start, len(data)]
            parts, at = [], 0
            for first, end in spans.as_py():
                parts.append(data[at : starts[first]])
                at = starts[min(end, len(starts) - 1)]
            left.append(b"".join([*parts, data[at:]]).decode())
        return pa.array(left, pa.string())

    joined = docs.join(cuts, F.col("doc_id").cast("bigint") == F.col("__id"), "left")
    text = F.when(F.col("__cuts").isNull(), F.col("text").cast("string")).otherwise(without(F.col("text").cast("string"), F.col("__cuts")))
    return joined.withColumn("text", text).select(*docs.columns)
