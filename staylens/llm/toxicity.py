"""Toxicity scores from confirmed toxic examples and unlabelled text.

Labels say which documents are toxic; everything else is unlabelled, a
mixture with a known share of toxic text (the class prior). The classifier
minimises the positive-unlabelled risk: the toxic examples, weighted by the
prior, plus the unlabelled text as if it were clean, less the toxic share that
hides in it. That last difference estimates a risk and so can't be negative;
where it is, the step raises it instead (the non-negative correction).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.arrays import in_slices, offsets_of, runs_of
from staylens.sources.tables import read_table

BUCKETS = 1 << 20

# Documents the classifier is fitted on, at most, unless the caller says otherwise: toxic examples, and unlabelled texts.
TOXIC_ROWS = 4_000
UNLABELLED_ROWS = 8_000

# Words the classifier may weigh: those whose frequencies differ most clearly between the two samples.
# A difference counts from so many standard errors on, which chance alone hardly reaches.
FEATURES = 1_000
CLEAR = 5.0

# Letters are kind 1, with all bytes of other alphabets; anything else separates words.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)], np.uint8)


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) for each word of ``texts``; a word is a run of letters, without regard to ASCII case."""
    words, rows = runs_of(pc.ascii_lower(texts), LETTERS)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    buckets = np.fromiter(map(xxhash.xxh32_intdigest, distinct, repeat(0)), np.int64, len(distinct)) % BUCKETS
    return rows, buckets[coded.indices.to_numpy()]


@dataclass(frozen=True)
class Model:
    """Weights of a few buckets, by which the presence of a word moves the log-odds of being toxic."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        table = np.zeros(BUCKETS, np.float64)
        table[self.buckets] = self.weights
        rows, buckets = word_buckets(texts)
        weighed = table[buckets] != 0
        present = np.unique(rows[weighed] * BUCKETS + buckets[weighed])
        odds = self.bias + np.bincount(present // BUCKETS, table[present % BUCKETS], minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def fit(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with the non-negative positive-unlabelled risk.

    ``rows`` and ``features`` name the features present in each example;
    ``toxic`` marks the examples confirmed as toxic, the others are
    unlabelled.
    """
    size = int(features.max(initial=-1)) + 1
    weights, moment, spread = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    weights[-1] = np.log(prior / (1 - prior))
    share = np.where(toxic, prior / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    for step in range(1, steps + 1):
        odds = weights[-1] + np.bincount(rows, weights[features], minlength=len(toxic))
        chance = 1 / (1 + np.exp(-odds))
        as_clean = np.where(toxic, -share, share)
        if (as_clean * np.logaddexp(0, odds)).sum() >= 0:
            slope = as_clean * chance - np.where(toxic, share * (1 - chance), 0)
        else:
            slope = -as_clean * chance
        gradient = np.append(np.bincount(features, slope[rows], minlength=size), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        moment, spread = 0.9 * moment + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> Model:
    """Fit the classifier on at most ``toxic_rows`` toxic examples by ``labels`` (doc_id, toxic) and ``unlabelled_rows`` texts of ``docs``.

    The class prior is the toxic share among the labels. Only rows outside
    the held-out fifth count. Without any toxic example nothing is toxic.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    if not 0 < prior < 1:
        return Model(np.zeros(0, np.int64), np.zeros(0), 500.0 if prior else -500.0)

    def drawn(rows: DataFrame, most: int, toxic: bool) -> DataFrame:
        return rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select(F.col("doc_id").alias("drawn_id"), F.lit(toxic).alias("is_toxic"))

    sample = drawn(known.where("toxic = 1"), toxic_rows, True).union(drawn(docs.where(~held_out(F.col("doc_id"))), unlabelled_rows, False))

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        return in_slices(distinct_buckets, texts, pa.list_(pa.int32()))

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("drawn_id"))
    examples = chosen.select("is_toxic", present("text").alias("buckets")).toArrow()
    toxic = examples["is_toxic"].to_numpy().astype(bool)
    buckets = examples["buckets"].combine_chunks()
    rows, flat = np.repeat(np.arange(len(toxic)), np.diff(offsets_of(buckets))), buckets.flatten().to_numpy()
    return fit_model(rows, flat, toxic, prior)


def distinct_buckets(texts: pa.Array) -> pa.Array:
    rows, buckets = word_buckets(texts)
    present = np.unique(rows * BUCKETS + buckets)
    ends = np.searchsorted(present // BUCKETS, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(present % BUCKETS, pa.int32()))


def fit_model(rows: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, prior: float) -> Model:
    """Choose the telling buckets of the examples and fit their weights."""
    hits = np.bincount(buckets[toxic[rows]], minlength=BUCKETS)
    others = np.bincount(buckets[~toxic[rows]], minlength=BUCKETS)
    p, u = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    share = (hits + others + 1) / (p + u)
    clear = (hits / p - others / u) / np.sqrt(share * (1 - np.minimum(share, 0.999)) * (1 / p + 1 / u))
    kept = np.argsort(-np.abs(clear), kind="stable")[:FEATURES]
    kept = np.sort(kept[np.abs(clear[kept]) > CLEAR])
    number = np.full(BUCKETS, -1)
    number[kept] = np.arange(len(kept))
    used = number[buckets] >= 0
    weights, bias = fit(rows[used], number[buckets[used]], toxic, prior)
    return Model(kept[: len(weights)], weights, bias)


def toxicity(text: Column, model: Model) -> Column:
    """Score from 0 to 1 of a text column; NULL and empty texts get the score of a text without known words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return in_slices(model.scores, texts, pa.float64())

    return score(text)


def without_toxic(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> DataFrame:
    """Rows of ``docs`` that score below one half, with their columns unchanged."""
    return docs.where(toxicity(F.col("text"), train(docs, labels, toxic_rows, unlabelled_rows)) < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document, and whether its label was held out of the fit."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
