"""Choosing documents that resemble a target set, by importance resampling.

Two generative models over hashed n-grams are counted, one on the target
texts and one on all text. The log of their ratio, summed over a document's
n-grams, is its importance weight. Long documents weigh as much as a passage
of theirs of average content, so that length neither favours nor condemns.
Adding Gumbel noise to every weight and taking the k largest sums draws k
documents without replacement, each in proportion to its weight.

Unless the caller chooses k, it is the number of documents that are about as
likely under the target model or likelier, so it follows the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.arrays import in_slices, runs_of, sliced
from staylens.sources.tables import read_table
from staylens.workspace import materialize

BUCKETS = 1 << 16

# Labelled documents that the target model is counted on, at most, unless the caller says otherwise. The other model is counted on all text.
TARGET_ROWS = 20_000

# Occurrences by which a bucket must outweigh chance before its ratio moves away from one.
PRIOR_COUNT = 50.0

# N-grams of the passage that stands for a longer document, and the least log weight of a text that resembles the target.
PASSAGE = 100
RESEMBLES = -5.0

# Kinds of bytes: white space, letters and digits (with all bytes of other alphabets), and other characters.
KINDS = np.array([0 if b in b" \t\n\v\f\r" else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every token and every pair of neighbouring tokens.

    A token is a run of letters and digits or a run of other characters. A
    token that follows an equal one forms the same pair whatever it says, so
    that repetition as such is counted.
    """
    runs, rows = runs_of(texts, KINDS)
    coded = runs.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    tokens = np.fromiter(map(xxhash.xxh32_intdigest, distinct, repeat(0)), np.uint64, len(distinct))[coded.indices.to_numpy()]
    pairs = np.where(tokens[1:] == tokens[:-1], np.uint64(1), (tokens[:-1] * np.uint64(0x9E3779B1) + tokens[1:]) >> np.uint64(7))
    inside = rows[1:] == rows[:-1]
    return np.concatenate([rows, rows[1:][inside]]), (np.concatenate([tokens, pairs[inside]]) % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(docs: DataFrame, target: DataFrame, target_rows: int = TARGET_ROWS) -> np.ndarray:
    """Log ratio of the two models for each bucket; ``target`` (doc_id) names the target documents in ``docs``, of which ``target_rows`` count at most.

    Buckets with little evidence stay near 0. So do all of them when there
    is no target document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for part, chosen in zip(sliced(pc.fill_null(batch.column(0), "")), pieces_like(batch), strict=True):
                rows, buckets = ngrams(part)
                totals[0] += np.bincount(buckets, minlength=BUCKETS)
                totals[1] += np.bincount(buckets[chosen[rows]], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_pydict({"bucket": seen, "everywhere": totals[0][seen], "in_target": totals[1][seen]})

    def pieces_like(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        start, flags = 0, batch.column(1).to_numpy(zero_copy_only=False)
        for part in sliced(pc.fill_null(batch.column(0), "")):
            yield flags[start : start + len(part)]
            start += len(part)

    named = F.broadcast(target.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows).select(F.col("doc_id").alias("target_id")).distinct())
    marked = docs.select("doc_id", "text").join(named, F.col("doc_id") == F.col("target_id"), "left").select("text", F.col("target_id").isNotNull())
    counted = marked.mapInArrow(count, "bucket long, everywhere long, in_target long").groupBy("bucket").agg(F.sum("everywhere"), F.sum("in_target"))
    everywhere, in_target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, total, chosen in counted.collect():
        everywhere[bucket], in_target[bucket] = total, chosen
    expected = everywhere * (in_target.sum() / max(everywhere.sum(), 1))
    return np.log((in_target + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log importance weight of a text column; 0 for NULL and empty texts."""

    def weigh(texts: pa.Array) -> pa.Array:
        rows, buckets = ngrams(texts)
        size = np.bincount(rows, minlength=len(texts))
        return pa.array(np.bincount(rows, ratios[buckets], minlength=len(texts)) * (PASSAGE / np.maximum(size, PASSAGE)))

    @F.arrow_udf("double")
    def weights(texts: pa.Array) -> pa.Array:
        return in_slices(weigh, pc.fill_null(texts, ""), pa.float64())

    return weights(text)


def gumbel(seed: int) -> Column:
    """Gumbel noise from a hash of doc_id, the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of ``column``, found by counting in ever narrower bins; infinity for k = 0, the least value where there are fewer."""
    low, high, total = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0 or not total:
        return float("inf")
    if k >= total:
        return low
    while low < high:
        place = F.floor((F.col(column) - low) / (high - low) * 1000)
        bins = rows.where(F.col(column).between(low, high)).groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for found in sorted(bins.collect(), key=lambda row: -row["bin"]):
            if k <= found["n"]:
                low, high = found["low"], found["high"]
                break
            k -= found["n"]
    return low


def resample(docs: DataFrame, target: DataFrame, k: int | None = None, seed: int = 0, target_rows: int = TARGET_ROWS) -> tuple[DataFrame, np.ndarray, float]:
    """((doc_id, log_weight, score) of every row, the models' log ratios, and the least score that is drawn).

    Rows that tie with the last one drawn are drawn too, so repeated rows
    share their fate. With ``k`` at or above the number of rows all are drawn.
    """
    ratios = log_ratios(docs, target, target_rows)
    weighed = docs.select("doc_id", log_weight(F.col("text"), ratios).alias("log_weight"))
    scored = materialize(weighed.withColumn("score", F.col("log_weight") + gumbel(seed)))
    if k is None:
        k = scored.where(F.col("log_weight") >= RESEMBLES).count()
    return scored, ratios, kth_largest(scored, "score", k)


def resampled(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0, target_rows: int = TARGET_ROWS) -> DataFrame:
    """The rows of ``docs`` that are drawn, with their columns unchanged; ``labels`` (doc_id, quality) names good texts by a 1."""
    _, ratios, least = resample(docs, labels.where("quality = 1"), k, seed, target_rows)
    return docs.where(log_weight(F.col("text"), ratios) + gumbel(seed) >= least)


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document against texts labelled as good, and whether the draw keeps it."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored, _, least = resample(docs, labels.where("quality = 1"))
    return scored.withColumn("kept", F.col("score") >= least)
