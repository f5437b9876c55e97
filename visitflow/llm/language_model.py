"""Scoring text with an n-gram language model of the corpus itself, by stupid backoff.

A word's score after the words before it is the share of that context's occurrences that go on with this word. If
the n-gram never occurs, the context is shortened by a word and the score multiplied by a constant.

The corpus is dealt into groups of documents of bounded size. Each group asks for the counts of its distinct
n-grams; the requests are partitioned by ranges of n-gram hashes, where all groups' counts of an n-gram meet and are summed,
and the totals go back to the groups that asked. There each n-gram of each document is joined to its total and the
scores are summed by document. However common an n-gram is, a group asks for it once.

A document is scored by the rest of the corpus: its own occurrences are taken off every count.
"""

from __future__ import annotations

import zlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.words import hash_ngrams, hash_words, split_words, text_slices

#: Words in the longest n-gram.
ORDER = 3
BACKOFF = 0.4
#: Characters of text in a group of documents; a longer document is a group of its own size.
GROUP_CHARS = 12_000_000


def text_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All words of a text column: the row of each, its place in that row, and for every n up to `order` the hash of
    the n-gram that ends there (zero where the text has begun too recently)."""
    rows, places, grams = [], [], [[] for _ in range(order)]
    for part in text_slices(texts):
        words = split_words(part)
        hashes = hash_words(part, words)
        place = np.arange(len(words.row)) - np.searchsorted(words.row, words.row)
        rows.append(words.row + part.first_row)
        places.append(place)
        grams[0].append(hashes)
        for n in range(2, order + 1):
            ending = np.zeros(len(hashes), np.uint64)
            ending[n - 1 :] = hash_ngrams(hashes, n)[: max(0, len(hashes) - n + 1)]
            ending[place < n - 1] = 0
            grams[n - 1].append(ending)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(none + rows), np.concatenate(none + places), [np.concatenate([np.zeros(0, np.uint64), *g]) for g in grams]


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, most of them small, compressed with bytes of equal rank side by side."""
    return zlib.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data.as_py()), np.uint8).reshape(8, -1).T).view("<u8")[:, 0]


def ngram_keys(grams: list[np.ndarray]) -> np.ndarray:
    """The n-grams of every length by the upper 56 bits of their hashes, which tell them apart and take a byte less to send."""
    return np.concatenate(grams) >> np.uint64(8)


def _told_apart(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, how often each occurs, and for every key its place among them."""
    order = np.argsort(keys)
    inorder = keys[order]
    first = np.flatnonzero(np.r_[True, inorder[1:] != inorder[:-1]]) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[first, len(keys)])
    place = np.empty(len(keys), np.int64)
    place[order] = np.repeat(np.arange(len(first)), counts)
    return inorder[first], counts, place


def _own_counts(rows: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How often each n-gram, given by a number below 2^32, occurs in its own row."""
    _, counts, place = _told_apart((rows.astype(np.int64) << 32) | grams)
    return counts[place]


def backoff_scores(rows: np.ndarray, places: np.ndarray, grams: list[np.ndarray], totals: list[np.ndarray], corpus_words: int, documents: int) -> np.ndarray:
    """Sum of the log scores of each row's words; `totals` has the corpus count of every n-gram in `grams`, which are numbered.

    A word that occurs nowhere else counts as one occurrence in the rest of the corpus.
    """
    rest = [t - _own_counts(rows, g) for t, g in zip(totals, grams, strict=True)]
    others = np.maximum(1, corpus_words - np.bincount(rows, minlength=documents)[rows])
    scores = np.log(BACKOFF) * np.minimum(len(grams) - 1, places) + np.log(np.maximum(rest[0], 1) / others)
    for n in range(2, len(grams) + 1):
        context = np.r_[0, rest[n - 2][:-1]] if len(rows) else rest[n - 2]
        found = (places >= n - 1) & (rest[n - 1] > 0)
        share = np.log(rest[n - 1][found] / np.maximum(context[found], rest[n - 1][found]))
        scores[found] = share + np.log(BACKOFF) * (np.minimum(len(grams) - 1, places[found]) - (n - 1))
    return np.bincount(rows, scores, minlength=documents).astype(float)


def score_documents(docs: DataFrame, order: int = ORDER, group_chars: int = GROUP_CHARS) -> DataFrame:
    """How well the rest of the corpus predicts each document.

    Columns: `doc_id`; `n_words`; `log_score`, the sum of the natural logarithms of its words' scores; `score`, their
    mean, null for a text without words. Words are runs without ASCII white space. A null text counts as empty. Rows
    with a null or repeated id are scored each by itself. Other columns are ignored.
    """
    chars = docs.agg(F.sum(F.length(F.col("text").cast("string")))).first()[0] or 0
    groups = ceil((chars + 1) / group_chars)
    part = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(groups)).cast("int")
    dealt = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), part.alias("part"))

    def told_apart(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-grams by hash, their counts, every n-gram's place among them, and where each share begins.

        A share is a range of hashes, so the steps between its hashes are small.
        """
        found, counts, place = _told_apart(ngram_keys(grams))
        counts[found == 0] = 0
        share = ((found >> np.uint64(24)) * np.uint64(groups)) >> np.uint64(32)
        return found, counts, place, np.searchsorted(share, np.arange(groups + 1, dtype=np.uint64))

    def request(group: pa.Table) -> pa.Table:
        rows, _, grams = text_ngrams(group["text"].combine_chunks(), order)
        found, counts, _, bounds = told_apart(grams)
        # The first share has a row from every group, which also brings the group's number of words.
        shares = np.flatnonzero((np.diff(bounds) > 0) | (np.arange(groups) == 0))
        spans = [slice(bounds[i], bounds[i + 1]) for i in shares]
        return pa.table(
            {
                "part": np.full(len(shares), group["part"][0].as_py(), np.int32),
                "share": shares.astype(np.int32),
                "hashes": pa.array([_packed(np.diff(found[s], prepend=np.uint64(0))) for s in spans], pa.binary()),
                "counts": pa.array([_packed(counts[s]) for s in spans], pa.binary()),
                "words": np.where(shares == 0, len(rows), 0),
            }
        )

    def answer(requests: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in requests["hashes"]]
        counts = np.concatenate([_unpacked(x) for x in requests["counts"]]).astype(np.int64)
        _, at = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(at, counts).astype(np.int64)[at]
        parts = np.split(totals, np.cumsum([len(h) for h in hashes])[:-1])
        words = np.full(len(requests), requests["words"].to_numpy().sum())
        packed = pa.array([_packed(p) for p in parts], pa.binary())
        return pa.table({"part": requests["part"], "share": requests["share"], "totals": packed, "words": words})

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks()
        rows, places, grams = text_ngrams(texts, order)
        place = np.split(told_apart(grams)[2], order)
        answers = answers.sort_by("share")
        found = np.concatenate([_unpacked(x) for x in answers["totals"]]).astype(np.int64)
        sums = backoff_scores(rows, places, place, [found[p] for p in place], int(answers["words"].to_numpy().sum()), len(texts))
        return pa.table({"doc_id": group["doc_id"], "n_words": np.bincount(rows, minlength=len(texts)), "log_score": sums})

    requests = dealt.groupBy("part").applyInArrow(request, "part int, share int, hashes binary, counts binary, words bigint")
    answers = requests.groupBy("share").applyInArrow(answer, "part int, share int, totals binary, words bigint")
    scored = dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, "doc_id bigint, n_words bigint, log_score double")
    return scored.withColumn("score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
