"""Near-duplicate documents by SimHash, with links found by meeting in the middle.

Two fingerprints that differ in at most r bits have a common point that is
at most half of r flipped bits away from each. So every fingerprint lists
the points around it, the points are shuffled, and fingerprints that meet on
one are candidates. A point's fingerprints are all linked to the one nearest
to it, which joins the same groups as linking every pair would.

An odd distance can only lie between a fingerprint with an even and one with
an odd number of set bits. The even ones therefore take the larger half of the
radius, the odd ones the smaller.
"""

from __future__ import annotations

from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.arrays import in_slices, words_of
from staylens.operators.components import components
from staylens.sources.tables import read_table
from staylens.workspace import materialize

HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash (as a signed long) of a text column over its shingles of ``shingle_words`` words.

    ASCII letters count as lower case. A text with fewer words is one
    shingle; one without words, and NULL, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: fingerprints(part, shingle_words), texts, pa.int64())

    return simhash(text)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, bounds = words_of(pc.ascii_lower(texts))
    counts = np.diff(bounds)
    last = max(len(words) - shingle_words + 1, 0)
    shingles = pc.binary_join_element_wise(*(words.slice(k, last) for k in range(shingle_words)), " ")
    hashes = hashed(shingles)
    result = np.zeros((len(texts), 8), np.uint8)
    for row, (start, count) in enumerate(zip(bounds, counts, strict=False)):
        if count >= shingle_words:
            own = hashes[start : start + count - shingle_words + 1]
        elif count:
            own = hashed(pa.array([" ".join(words.slice(start, count).to_pylist())]))
        else:
            continue
        result[row] = np.packbits(2 * np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64) > len(own))
    return pa.array(result.view(np.int64).ravel())


def hashed(shingles: pa.Array) -> np.ndarray:
    """XXH64 of every shingle's UTF-8 bytes."""
    texts = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, texts, repeat(HASH_SEED)), np.uint64, len(texts))


def signed(mask: int) -> int:
    """The signed long with the same 64 bits."""
    return mask - (1 << 64) if mask >> 63 else mask


def flips(radius: int, bits: int) -> list[list[int]]:
    """Bit masks by which fingerprints with an odd and with an even number of set bits reach their points.

    Of an odd number of differing bits, more than half lie in the same half
    of the fingerprint, so the widest flips can stay within one half.
    """
    small, large = radius // 2, (radius + 1) // 2
    halves = [range(bits // 2), range(bits // 2, bits)]
    masks = [sum(1 << i for i in chosen) for n in range(small + 1) for chosen in combinations(range(bits), n)]
    wide = [sum(1 << i for i in chosen) for half in halves for chosen in combinations(half, large)] if large > small else []
    return [[signed(m) for m in masks], [signed(m) for m in masks + wide]]


def points(value: Column, radius: int, bits: int) -> Column:
    """Array of all points that ``value`` lists within half of ``radius``."""
    odd, even = (F.transform(F.lit(masks), lambda mask: value.bitwiseXOR(mask)) for masks in flips(radius, bits))
    return F.when(F.bit_count(value) % 2 == 1, odd).otherwise(even)


def agreeing(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Those of the distinct ``prints`` (column fp) that equal another one in all but ``radius`` of ``blocks`` blocks of bits.

    A fingerprint within ``radius`` bits of another one is always among them.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << end) - (1 << start) for start, end in kept) for kept in combinations(pairwise(edges), blocks - radius)]
    # The bits of different blocks are rarely equal, and then only let a fingerprint through.
    bits = F.explode(F.transform(F.lit([signed(mask) for mask in masks]), lambda mask: F.col("fp").bitwiseAND(mask))).alias("bits")
    sharing = F.count("*").over(Window.partitionBy("bits")).alias("sharing")
    return prints.select("fp", bits).select("fp", sharing).where("sharing > 1").select("fp").distinct()


def crowded(prints: DataFrame, radius: int) -> DataFrame:
    """Those of the distinct ``prints`` (column fp) that may have a neighbour within ``radius``.

    This spares the many points around most fingerprints that have no
    neighbour. A few short keys sort out most of them. Among very many
    fingerprints short keys also agree by chance, so those left are compared
    by more and longer ones.
    """
    return agreeing(agreeing(prints, radius, radius + 3), radius, radius + 5)


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct ``prints`` (column fp) within ``radius`` bits that join all groups of such pairs.

    The fingerprints that meet on one point are distinct and lie in a small
    ball around it, so their number has a fixed bound.
    """
    # A few bytes of fingerprints become many points, so they are spread before, not by their own size.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = crowded(prints, radius).repartition(parts, F.xxhash64("fp"))
    # With a fixed number of parts, Spark doesn't merge them into few large ones to sort.
    met = spread.select("fp", F.explode(points(F.col("fp"), radius, 64)).alias("point")).repartition(parts, "point")
    by_distance = Window.partitionBy("point").orderBy(F.bit_count(F.col("fp").bitwiseXOR(F.col("point"))), "fp")
    pairs = met.select(F.first("fp").over(by_distance).alias("a"), F.col("fp").alias("b")).where("a != b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text); other columns are ignored.

    Documents are linked when their fingerprints differ in at most
    ``radius`` bits, and component_id is the smallest doc_id that links
    reach. Repeated rows keep their number. A document without doc_id takes
    part, but never names a component unless no other member has one.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(distinct, radius)).withColumnRenamed("node", "fp")
    linked = distinct.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(named, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def first_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only the document of smallest doc_id of each group of near duplicates, in one copy."""
    found = near_duplicates(docs, shingle_words, radius)
    keep = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(keep, docs["doc_id"].eqNullSafe(keep["kept_id"]), "left_semi").dropDuplicates(["doc_id"])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash in hex and the smallest doc_id of its group of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
