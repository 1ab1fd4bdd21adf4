"""Ranked full-text search of many queries over all documents, by the best position algorithm.

Documents are dealt into shards, and every shard ranks its own documents for
every query. It keeps a list of documents per term, the highest impact first,
and reads the lists of a query's terms side by side. A document that turns up
is scored at once from all its terms, which also marks its place in the other
lists. No document that is still unseen can score more than the sum of the
impacts at each list's first place that is not marked. Once that sum is below
the k-th best score, the rest of the lists is not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.arrays import runs_of, sliced
from staylens.sources.tables import read_table
from staylens.workspace import run_dir

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM_BYTES = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)], np.uint8)
# Bits of the filter that drops terms no query asks for. It has this size for any number of queries.
FILTER_BITS = 1 << 20
SHARD_DOCS = 8192
BLOCK_QUERIES = 1000


def term_table(texts: pa.Array, wanted: np.ndarray | None) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Number of terms of each text, and its distinct terms (those that may be ``wanted``) with their counts."""
    runs, rows = runs_of(pc.ascii_lower(texts), TERM_BYTES)
    terms = runs.dictionary_encode()
    codes, words = terms.indices.to_numpy().astype(np.int64), terms.dictionary
    if wanted is None:
        real = np.ones(len(words), bool)
    else:
        real = wanted[np.fromiter((zlib.crc32(word) for word in words.to_pylist()), np.int64, len(words)) % FILTER_BITS]
    asked = real[codes]
    keys, counts = np.unique(rows[asked] * max(len(words), 1) + codes[asked], return_counts=True)
    ends = np.searchsorted(keys, np.arange(len(texts) + 1) * max(len(words), 1)).astype(np.int32)
    found = words.take(pa.array(keys % max(len(words), 1))).cast(pa.string())
    return np.bincount(rows, minlength=len(texts)), pa.ListArray.from_arrays(ends, found), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))


def with_terms(rows: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """(``key``, size, terms, counts) of every row of ``rows`` (``key``, text) that has a term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in sliced(pc.fill_null(batch.column(1), "")):
                sizes, terms, counts = term_table(texts, wanted)
                found = pa.record_batch([batch.column(0).slice(start, len(texts)), pa.array(sizes, pa.int64()), terms, counts], [key, "size", "terms", "counts"])
                start += len(texts)
                yield found.filter(pc.greater(found["size"], 0))

    return rows.select(F.col(key).cast("long"), "text").mapInArrow(count, f"{key} long, size long, terms array<string>, counts array<long>")


def term_filter(queries: DataFrame) -> np.ndarray:
    """A bit for every checksum that a term of ``queries`` has."""
    wanted = np.zeros(FILTER_BITS, bool)
    bits = queries.select(F.explode(F.transform("terms", lambda term: F.crc32(term) % FILTER_BITS)).alias("bit")).distinct()
    wanted[bits.toArrow()["bit"].to_numpy()] = True
    return wanted


class Shard:
    """Documents of one shard, by document and as one list per term with the highest impact first."""

    def __init__(self, docs: pa.Table):
        self.ids = docs["doc_id"].combine_chunks()
        terms = docs["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        self.codes = {term: code for code, term in enumerate(encoded.dictionary.to_pylist())}
        self.ends = np.append(0, np.cumsum(pc.list_value_length(terms).to_numpy()))
        self.term = encoded.indices.to_numpy()
        self.row = np.repeat(np.arange(len(docs)), np.diff(self.ends))
        counts = docs["counts"].combine_chunks().flatten().to_numpy()
        self.impact = 1_000_000_000 * counts // (1000 * counts + 8 * docs["length"].to_numpy()[self.row])
        order = np.lexsort((self.row, -self.impact, self.term))
        self.listed_row, self.listed_impact = self.row[order], self.impact[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.starts = np.append(0, np.cumsum(np.bincount(self.term, minlength=len(self.codes))))

    def best(self, terms: list[str], weights: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best documents, equal scores by doc_id."""
        known = [(self.codes[term], weight) for term, weight in zip(terms, weights, strict=True) if weight > 0 and term in self.codes]
        if not known:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        codes, weights = np.array(known).T
        worth = np.zeros(len(self.codes), np.int64)
        worth[codes] = weights
        first, last = self.starts[codes].copy(), self.starts[codes + 1]
        marked, scores = np.zeros(len(self.place) + 1, bool), np.zeros(len(self.ids), np.int64)
        seen, read, step = np.zeros(len(self.ids), bool), self.starts[codes].copy(), 16
        while True:
            turned_up = np.unique(np.concatenate([self.listed_row[a : min(a + step, z)] for a, z in zip(read, last, strict=True)]))
            read, step = np.minimum(read + step, last), 2 * step
            new = turned_up[~seen[turned_up]]
            seen[new] = True
            sizes = self.ends[new + 1] - self.ends[new]
            own = np.arange(sizes.sum()) + np.repeat(self.ends[new] - np.append(0, np.cumsum(sizes)[:-1]), sizes)
            own = own[worth[self.term[own]] > 0]
            np.add.at(scores, self.row[own], worth[self.term[own]] * self.impact[own])
            marked[self.place[own]] = True
            for i, end in enumerate(last):
                while first[i] < end and marked[first[i]]:
                    ahead = marked[first[i] : min(first[i] + 1024, end)]
                    first[i] += len(ahead) if ahead.all() else int(ahead.argmin())
            open_lists = first < last
            if not open_lists.any():
                break
            unseen = int((weights[open_lists] * self.listed_impact[first[open_lists]]).sum())
            if seen.sum() >= k and unseen < np.partition(scores[seen], -k)[-k]:
                break
        rows = np.flatnonzero(scores)
        if len(rows) > k:
            rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
        ids = pc.fill_null(self.ids.take(pa.array(rows)), np.iinfo(np.int64).max).to_numpy()
        rows = rows[np.lexsort((ids, -scores[rows]))][:k]
        return rows, scores[rows]


def search(docs: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of ``docs`` for each of ``queries``."""
    found = []
    if len(docs):
        shard = Shard(docs)
        for query, item_id, terms, weights in zip(*(queries[name].to_pylist() for name in ("query", "item_id", "terms", "weights")), strict=True):
            rows, scores = shard.best(terms, weights, k)
            found.append(pa.table({"query": pa.array([query] * len(rows), pa.int64()), "item_id": pa.array([item_id] * len(rows), pa.int64()), "doc_id": shard.ids.take(pa.array(rows)), "score": scores}))
    empty = pa.schema([(name, pa.int64()) for name in ("query", "item_id", "doc_id", "score")]).empty_table()
    return pa.concat_tables([empty, *found])


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best of ``docs`` (doc_id, text) for every row of ``items`` (item_id, text).

    Terms ignore the case of ASCII letters. Each distinct term of an item
    adds its weight, which falls with the number of documents that hold it,
    times an impact that rises with its count and falls with the document's
    length. Only scores above 0 count; equal ones go by doc_id, NULL last.
    NULL texts have no terms. Repeated rows are ranked one by one, and other
    columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "lexical_search")
    with_terms(items, "item_id").withColumn("query", F.monotonically_increasing_id()).write.parquet(f"{folder}/items")
    queries = spark.read.parquet(f"{folder}/items")
    with_terms(docs, "doc_id", term_filter(queries)).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/docs")
    counted = spark.read.parquet(f"{folder}/docs")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()

    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    asked = queries.select("query", "item_id", F.explode("terms").alias("term")).join(held, "term").groupBy("query", "item_id")
    weighted = asked.agg(F.collect_list("term").alias("terms"), F.collect_list(weight).alias("weights"))

    shards, blocks = -(-n_docs // shard_docs), -(-queries.count() // BLOCK_QUERIES)
    every: Callable[[int], Column] = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    own: Callable[[str, int], Column] = lambda key, n: F.pmod(F.xxhash64(key), F.lit(max(n, 1))).cast("int")
    length = F.expr(f"10 + (90 * size * {n_docs}) div {n_terms}")
    left = counted.select("doc_id", "terms", "counts", length.alias("length"), own("row", shards).alias("shard"), every(blocks).alias("block"))
    right = weighted.select("*", own("query", blocks).alias("block"), every(shards).alias("shard"))
    best = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(partial(search, k=k), "query long, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
