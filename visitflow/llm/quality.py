"""A text quality classifier: a linear support vector machine on naive Bayes features.

A text's features are the byte n-grams it contains, hashed to a fixed number of slots. Each present n-gram has
the value of its class log-count ratio: the logarithm of how much more often it occurs in good labelled texts
than in bad ones. A linear model with hinge loss is then fitted by dual coordinate descent, and a logistic
curve, fitted on labelled texts that the model has not seen, turns its margin into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.words import text_slices

SLOT_BITS = 18
NGRAM_BYTES = 3
#: Labelled texts that the model is fitted on, at most; those with the smallest hash of their id.
SAMPLE_ROWS = 6000


def text_slots(data: np.ndarray) -> np.ndarray:
    """The slots of all byte n-grams of one text, repeats included."""
    grams = data[: max(0, len(data) - NGRAM_BYTES + 1)].astype(np.uint32)
    for i in range(1, NGRAM_BYTES):
        grams = (grams << np.uint32(8)) | data[i : i + len(grams)]
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)


@dataclass
class QualityModel:
    """Weight per slot, with the log-count ratios multiplied in, and the curve from margin to probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """The distance of each text to the decision plane; zero for a text without features."""
        present = np.zeros(1 << SLOT_BITS, dtype=bool)
        out = np.zeros(len(texts))
        for part in text_slices(texts):
            for i, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:], strict=True), part.first_row):
                slots = text_slots(part.data[a:b])
                if len(slots):
                    present[slots] = True
                    found = np.flatnonzero(present)
                    out[i] = self.weights[found].sum() / np.sqrt(len(found))
                    present[found] = False
        return out

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """For each text, how likely it is a good one, from 0 to 1."""
        return _curve(self.slope * self.margins(texts) + self.offset)


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def log_count_ratios(features: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per slot, the logarithm of its share of the good texts' features over its share of the bad ones'."""
    counts = [np.ones(1 << SLOT_BITS), np.ones(1 << SLOT_BITS)]
    for found, label in zip(features, good, strict=True):
        counts[int(label)][found] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(features: list[np.ndarray], scales: np.ndarray, good: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights of the hinge-loss linear model over `scales` at each text's slots, by dual coordinate descent.

    Every step takes one text and moves its dual variable, held between 0 and `cost`, to its best value while all
    others stand still. Both classes weigh the same in total.
    """
    values = [scales[f] / np.sqrt(max(1, len(f))) for f in features]
    norms = np.array([max(v @ v, 1e-12) for v in values])
    sides = np.where(good, 1.0, -1.0)
    most = cost * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    weights, dual = np.zeros(1 << SLOT_BITS), np.zeros(len(features))
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(features)):
            gap = sides[i] * (weights[features[i]] @ values[i]) - 1
            moved = min(max(dual[i] - gap / norms[i], 0.0), most[i])
            if moved != dual[i]:
                weights[features[i]] += (moved - dual[i]) * sides[i] * values[i]
                dual[i] = moved
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best gives the labels from margins, by Newton's method."""
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, at = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(50):
        p = _curve(x @ at)
        slope = x.T @ (aim - p) - 1e-3 * at
        at = at + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def fit_model(texts: pa.Array, good: np.ndarray) -> QualityModel:
    """The model fitted on labelled texts; every fifth one only shapes the curve.

    With one class only, every text gets a probability near that class.
    """
    if not len(texts):
        return QualityModel(np.zeros(1 << SLOT_BITS), 0.0, 0.0)
    features = [np.zeros(0, np.int64)] * len(texts)
    for part in text_slices(texts):
        for i, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:], strict=True), part.first_row):
            features[i] = np.unique(text_slots(part.data[a:b]))
    learn = np.arange(len(features)) % 5 != 0
    chosen = [f for f, use in zip(features, learn, strict=True) if use]
    scales = log_count_ratios(chosen, good[learn])
    model = QualityModel(fit_hinge(chosen, scales, good[learn]) * scales, 1.0, 0.0)
    model.slope, model.offset = fit_curve(model.margins(texts)[~learn], good[~learn])
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learned from: the CRC-32 of its id as text is divisible by five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model fitted on at most `sample_rows` labelled documents that are not held out.

    `labels` has `doc_id` and `quality` (1 good, 0 bad; other values are ignored). Labels without a document and
    the other way round play no part.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    # At most `sample_rows` rows, so the documents are never shuffled to find their texts.
    sample = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = texts.orderBy(F.xxhash64("doc_id"), "text", "quality").limit(sample_rows).toArrow()
    return fit_model(rows["text"].combine_chunks(), rows["quality"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """`docs` with `score`, the probability that the text is good, and `predicted`, 1 where it reaches `threshold`.

    Only the text decides; a null or empty one gets the score of a text without features. Columns of `docs` with
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.probabilities(texts))

    scored = docs.withColumn("score", probability(F.col("text").cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` whose text the classifier takes for good."""
    scored = score_quality(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text"), learn_quality(docs, labels), threshold)
    return scored.where("predicted = 1").select("row.*")
