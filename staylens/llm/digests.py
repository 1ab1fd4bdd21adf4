"""Similarity digests: fingerprints of texts that stay alike when a text is partly changed.

Every window of bytes gets the level of its entropy. Levels that are rare in
the whole corpus make a window improbable, and a window that is the most
improbable one around it for long enough becomes a feature of its text. The
features go into a chain of Bloom filters, a new one whenever one is full.
Two digests are compared by the bits that their filters share beyond what
chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import in_slices, offsets_of, sliced

WINDOW = 64
LEVELS = 1000

# Windows below this level say too little to tell texts apart.
LEAST_LEVEL = 100

# A feature is the most improbable of its neighbourhood in at least this many of the neighbourhoods that hold it.
POPULAR = 16

FILTER_BYTES = 256
HASHES = 5
FILTER_FEATURES = 160

# Work on bytes is done in parts of this size, which fit the processor's cache.
PART = 1 << 18

# c * log2(c) for c equal bytes in a window, as whole numbers, so that sums are exact in any order.
TERMS = np.array([0] + [round(c * np.log2(c) * (1 << 20)) for c in range(1, WINDOW + 1)], np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level, from 0 to LEVELS, of the window that starts at each byte but the last WINDOW - 1."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int16)
    gains, losses = np.empty(len(data), np.int64), np.empty(len(data), np.int64)
    for start in range(0, len(data), PART):
        stop, before = min(start + PART, len(data)), max(start - WINDOW + 1, 0)
        after = min(stop + WINDOW - 1, len(data))
        part = data[before:after]
        earlier, later = np.zeros(len(part), np.uint8), np.zeros(len(part), np.uint8)
        for shift in range(1, WINDOW):
            same = (part[shift:] == part[:-shift]).view(np.uint8)
            earlier[shift:] += same
            later[: len(same)] += same
        own = slice(start - before, stop - before)
        gains[start:stop] = (TERMS[1:] - TERMS[:-1])[earlier[own]]
        losses[start:stop] = (TERMS[1:] - TERMS[:-1])[later[own]]
    sums = np.cumsum(gains)[WINDOW - 1 :]
    sums[1:] -= np.cumsum(losses)[: len(sums) - 1]
    # A window's entropy is log2(WINDOW) - sum / WINDOW, at most log2(WINDOW).
    return (LEVELS - sums * LEVELS // TERMS[WINDOW]).astype(np.int16)


def inside(offsets: np.ndarray, size: int) -> np.ndarray:
    """Which of the ``size`` windows of joined texts lie within one text."""
    crossing = np.zeros(size + WINDOW + 1, np.int32)
    ends = offsets[1:-1]
    np.add.at(crossing, np.maximum(ends - WINDOW + 1, 0)[ends < size + WINDOW], 1)
    np.add.at(crossing, ends[ends < size + WINDOW], -1)
    return np.cumsum(crossing)[:size] == 0


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = offsets_of(texts)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def level_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of every entropy level by how many windows of all texts in ``docs`` (text) have it, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for part in sliced(pc.fill_null(batch.column(0), "")):
                data, offsets = joined_bytes(part)
                levels = entropy_levels(data)
                totals += np.bincount(levels[inside(offsets, len(levels))], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS + 1), "windows": totals})

    found = np.zeros(LEVELS + 1, np.int64)
    for level, windows in docs.select("text").mapInArrow(count, "level long, windows long").groupBy("level").agg(F.sum("windows")).collect():
        found[level] = windows
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.argsort(found, kind="stable")] = np.arange(LEVELS + 1)
    ranks[:LEAST_LEVEL] = LEVELS + 1
    return ranks


def feature_starts(levels: np.ndarray, valid: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Windows that are the most improbable, the first of equals, in POPULAR or more runs of WINDOW windows.

    Between the windows of two texts lie WINDOW - 1 that belong to neither,
    so no run sees both.
    """
    out = LEVELS + 1
    size = -(-(len(levels) + 2 * WINDOW) // WINDOW) * WINDOW
    keys = np.full(size, out, np.int64)
    keys[WINDOW : WINDOW + len(levels)] = np.where(valid, ranks[levels], out)
    keys = (keys << 40 | np.arange(size)).reshape(-1, WINDOW)
    ahead = np.minimum.accumulate(keys, axis=1).ravel()
    behind = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: size - WINDOW + 1], ahead[WINDOW - 1 :])
    least = least[least >> 40 < out] & ((1 << 40) - 1)
    wins = np.bincount(least, minlength=size)
    return np.flatnonzero(wins >= POPULAR) - WINDOW


def digest_all(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    data, offsets = joined_bytes(texts)
    levels = entropy_levels(data)
    starts = feature_starts(levels, inside(offsets, len(levels)), ranks)
    bounds, raw = np.searchsorted(starts, offsets), data.tobytes()
    return pa.array([
        chained({raw[s : s + WINDOW]: None for s in starts[a:b]} or {raw[start:stop]: None}) if stop > start else ""
        for a, b, start, stop in zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:], strict=True)
    ], pa.string())


def chained(features: dict[bytes, None]) -> str:
    """Bloom filters of distinct features in order, as base64."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, features)), np.uint16).reshape(-1, 8)[:, :HASHES].astype(np.int64)
    filters = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BYTES * 8), bool)
    filters[np.repeat(np.arange(len(hashes)) // FILTER_FEATURES, HASHES), hashes.ravel() % (FILTER_BYTES * 8)] = True
    return base64.b64encode(np.packbits(filters, axis=1)).decode()


def overlap(one: str | None, other: str | None) -> float:
    """Likeness of two digests, 0 to 1: over the filters of the shorter one, the mean of each one's best match."""
    if not one or not other:
        return float(not one and not other)
    few, many = sorted((np.frombuffer(base64.b64decode(d), np.uint64).reshape(-1, FILTER_BYTES // 8) for d in (one, other)), key=len)
    set_many, total = np.bitwise_count(many).sum(1, dtype=np.int64), 0.0
    for bits in few:
        own = int(np.bitwise_count(bits).sum())
        shared = np.bitwise_count(many & bits).sum(1, dtype=np.int64)
        smaller = np.minimum(set_many, own)
        chance = own * set_many / (FILTER_BYTES * 8)
        chance = np.minimum(chance + 3 * np.sqrt(chance), smaller - 1)
        total += float(np.max((shared - chance) / (smaller - chance)).clip(0, 1))
    return total / len(few)


def digest(text: Column, ranks: np.ndarray) -> Column:
    """Similarity digest (string) of a text column, over whole texts.

    Equal texts have equal digests. A text without any feature, such as one
    shorter than a window, is a single feature as a whole. NULL and empty
    texts have an empty digest.
    """

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: digest_all(part, ranks), pc.fill_null(texts, ""), pa.string())

    return digests(text)


def likeness(one: Column, other: Column) -> Column:
    """Likeness of two digest columns, from 0 to 1. Two empty digests are alike, an empty one is like no other."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(overlap, left.to_numpy(zero_copy_only=False), right.to_numpy(zero_copy_only=False)), pa.float64())

    return compare(one, other)
