"""Byte-level BPE encoding and decoding, run as recursive DuckDB queries inside Spark tasks.

A vocabulary is a rank file: one line per token, its bytes in base64 and
its rank, which is also its id. A text is cut into pieces by the split
pattern, and each piece starts as one token per byte. The recursive query
joins every neighbouring pair of a piece with the merge table and contracts
the leftmost pair of lowest rank, until no pair of the piece can be merged.
Decoding joins the ids with the vocabulary and puts their bytes together in
order of position.

Repeated work is done once: texts are cut at spaces first, and only parts
that a task has not met before go through the split pattern and the query.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.llm.arrays import in_slices, offsets_of, sliced
from staylens.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS = pa.list_(pa.int32())

# A space with white space (or nothing) on both sides may lie inside a piece, so a text with one isn't cut at spaces.
INNER_SPACE = r"[\p{Z}\t-\r\x{85}] (?:[\p{Z}\t-\r\x{85}]|$)"

# Pieces merged by one query. Like the size of the memo, it bounds a task's memory, not its results.
PIECES_PER_QUERY = 20_000

# Larger slices than elsewhere, because looking up what is known costs about the same for any number of parts.
SLICE = 8 << 20

MERGE_SQL = """
WITH RECURSIVE merging(piece, step, tokens) AS (
    SELECT piece, 0, tokens FROM pieces
    UNION ALL
    SELECT piece, step + 1, tokens[1:spot - 1] || [merged] || tokens[spot + 2:len(tokens)]
    FROM merging JOIN (
        SELECT piece, min(rank::BIGINT << 32 | pos) AS best, (best & 4294967295)::INT AS spot, (best >> 32)::INT AS merged
        FROM (SELECT piece, pos, tokens[pos]::BIGINT << 32 | tokens[pos + 1] AS pair
              FROM (SELECT *, unnest(range(1, len(tokens))) AS pos FROM merging))
        JOIN merges USING (pair)
        GROUP BY piece
    ) USING (piece)
)
SELECT arg_max(tokens, step) AS tokens FROM merging GROUP BY piece ORDER BY piece
"""

# The same result in fewer steps, for pieces of LONG bytes or more: a step contracts all places of the lowest-ranked pair
# that don't overlap, unless one of them would form a pair of lower rank, which has to be merged before the next place.
LONG = 200
MERGE_LONG_SQL = """
WITH RECURSIVE merging(piece, step, tokens) AS (
    SELECT piece, 0, tokens FROM pieces
    UNION ALL
    (WITH lowest AS (
        SELECT piece, any_value(rank) AS merged, list(pos ORDER BY pos) AS spots
        FROM (
            SELECT *, pos - min(pos) OVER (PARTITION BY piece, run) AS place
            FROM (SELECT *, pos - row_number() OVER (PARTITION BY piece ORDER BY pos) AS run
                  FROM (SELECT piece, min(rank) AS rank, unnest(arg_min(spots, rank)) AS pos
                        FROM (SELECT piece, rank, list(pos) AS spots
                              FROM (SELECT piece, pos, tokens[pos]::BIGINT << 32 | tokens[pos + 1] AS pair
                                    FROM (SELECT *, unnest(range(1, len(tokens))) AS pos FROM merging))
                              JOIN merges USING (pair)
                              GROUP BY piece, rank)
                        GROUP BY piece)))
        WHERE place % 2 = 0
        GROUP BY piece
    ), chosen AS (
        SELECT piece, merged, unnest(CASE WHEN
            list_has_any(lower_after, list_select(tokens, list_transform(spots, lambda spot: spot - 1)))
            OR list_has_any(lower_before, list_select(tokens, list_transform(spots, lambda spot: spot + 2)))
            OR list_contains(lower_before, merged) THEN spots[1:1] ELSE spots END) AS pos
        FROM merging JOIN lowest USING (piece) LEFT JOIN lower USING (merged)
    )
    SELECT piece, step + 1, list(coalesce(merged, token) ORDER BY pos)
    FROM (SELECT piece, step, unnest(tokens) AS token, unnest(range(1, len(tokens) + 1)) AS pos FROM merging SEMI JOIN lowest USING (piece))
    LEFT JOIN chosen USING (piece, pos) ANTI JOIN (SELECT piece, pos + 1 AS pos FROM chosen) USING (piece, pos)
    GROUP BY piece, step)
)
SELECT arg_max(tokens, step) AS tokens FROM merging GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT unhex(string_agg(bytes, '' ORDER BY pos)) AS bytes
FROM (SELECT run, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM runs)
JOIN vocabulary USING (token)
GROUP BY run ORDER BY run
"""


class Memo:
    """Results of earlier keys, kept in two compact arrays; when ``size`` keys are reached, it starts anew."""

    def __init__(self, key: pa.DataType, value: pa.DataType, size: int):
        self.size, self.empty = size, (pa.array([], key), pa.array([], value))
        self.keys, self.values = self.empty

    def look_up(self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Values of distinct ``keys``; ``compute`` is called once, with the keys that are new."""
        if len(self.keys) + len(keys) > self.size:
            self.keys, self.values = self.empty
        found = pc.index_in(keys, value_set=self.keys)
        missing = found.is_null().to_numpy(zero_copy_only=False)
        places = found.fill_null(0).to_numpy().astype(np.int64)
        if missing.any():
            places[missing] = len(self.keys) + np.arange(missing.sum())
            new = keys.filter(pa.array(missing))
            self.keys, self.values = pa.concat_arrays([self.keys, new]), pa.concat_arrays([self.values, compute(new)])
        return self.values.take(pa.array(places))


class BytePairs:
    """One vocabulary with its merge table in a private in-memory DuckDB database."""

    def __init__(self, rank_file: bytes, remembered: int):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.starts_word = np.zeros(max(ranks.values()) + 1, bool)
        self.starts_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        halves = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.beside = np.zeros((256, 256), bool)
        for token in ranks:
            self.beside[[*token[:-1]], [*token[1:]]] = True
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "128MB", "temp_directory": ""})
        merges = pa.table({"pair": [p for p, _ in halves], "rank": [r for _, r in halves]})
        # Few tokens can form a pair that ranks below them: with these tokens after or before them.
        lower = defaultdict(lambda: ([], []))
        for pair, rank in halves:
            first, second = pair >> 32, pair & 0xFFFFFFFF
            if rank < first:
                lower[first][0].append(second)
            if rank < second:
                lower[second][1].append(first)
        limits = pa.table({"merged": [*lower], "lower_before": [before for before, _ in lower.values()], "lower_after": [after for _, after in lower.values()]})
        vocabulary = pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": [token.hex() for token in ranks]})
        self.db.register("given", merges).execute("CREATE TABLE merges AS FROM given").unregister("given")
        self.db.register("given", limits).execute("CREATE TABLE lower AS FROM given").unregister("given")
        self.db.register("given", vocabulary).execute("CREATE TABLE vocabulary AS FROM given").unregister("given")
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.parts, self.pieces, self.runs = Memo(pa.string(), TOKENS, remembered), Memo(pa.string(), TOKENS, remembered), Memo(pa.binary(), pa.binary(), remembered)

    def query(self, sql: str, name: str, table: pa.Table) -> pa.Array:
        self.db.register(name, table)
        found = self.db.sql(sql).to_arrow_table().column(0).combine_chunks()
        self.db.unregister(name)
        return found

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Token ids of each (distinct, non-empty) piece."""
        pieces = pieces.cast(pa.binary())
        long = pc.greater_equal(pc.binary_length(pieces), LONG).to_numpy(zero_copy_only=False)
        if not long.any():
            return self.run(MERGE_SQL, pieces)
        # No token ever spans two bytes that stand side by side in none. Long pieces are cut there, and equal parts merged once.
        whole = pieces.filter(pa.array(long))
        data, ends = np.frombuffer(whole.buffers()[2], np.uint8)[: offsets_of(whole)[-1]], offsets_of(whole)
        apart = np.append(True, ~self.beside[data[:-1], data[1:]])
        apart[ends[:-1]] = True
        cuts = np.append(np.flatnonzero(apart), len(data)).astype(np.int32)
        parts = pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        short = pc.less(pc.binary_length(parts.dictionary), LONG)
        order = np.argsort(~short.to_numpy(zero_copy_only=False), kind="stable")
        found = pa.concat_arrays([self.run(MERGE_SQL, parts.dictionary.filter(short)), self.run(MERGE_LONG_SQL, parts.dictionary.filter(pc.invert(short)))])
        merged = joined(found.take(pa.array(np.argsort(order))).take(parts.indices), np.searchsorted(cuts, ends))
        places = np.where(long, len(pieces) - long.sum() + np.cumsum(long) - 1, np.cumsum(~long) - 1)
        return pa.concat_arrays([self.run(MERGE_SQL, pieces.filter(pa.array(~long))), merged]).take(pa.array(places))

    def run(self, sql: str, pieces: pa.Array) -> pa.Array:
        """Token ids of the pieces, by one of the merge queries."""
        found = []
        for start in range(0, len(pieces), PIECES_PER_QUERY):
            part = pieces.slice(start, PIECES_PER_QUERY)
            offsets = offsets_of(part)
            data = np.frombuffer(part.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            tokens = pa.ListArray.from_arrays(offsets - offsets[0], pa.array(self.byte_tokens[data]))
            found.append(self.query(sql, "pieces", pa.table({"piece": np.arange(len(part)), "tokens": tokens})).cast(TOKENS))
        return pa.concat_arrays(found) if found else pa.array([], TOKENS)

    def split(self, parts: pa.Array) -> pa.Array:
        """Token ids of distinct text parts, by way of the pieces that the split pattern finds in them."""
        split = [self.pattern.findall(part) for part in parts.to_numpy(zero_copy_only=False)]
        pieces = pa.array([piece for pieces in split for piece in pieces], pa.string()).dictionary_encode()
        tokens = self.pieces.look_up(pieces.dictionary, self.merge).take(pieces.indices)
        return joined(tokens, np.cumsum([0, *map(len, split)]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of every text; NULL and empty texts have none."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, INNER_SPACE).to_numpy(zero_copy_only=False)
        order = np.argsort(whole, kind="stable")
        cut = pc.split_pattern(texts.take(pa.array(order[: len(texts) - whole.sum()])), " ")
        uncut = texts.take(pa.array(order[len(texts) - whole.sum() :]))
        # A part keeps the space before it, so the first part of a text differs from the same word elsewhere.
        bounds = np.append(cut.offsets.to_numpy(), len(cut.values) + 1 + np.arange(len(uncut)))
        parts = pa.concat_arrays([cut.values, uncut]).dictionary_encode()
        first = np.zeros(len(parts), np.int64)
        first[bounds[:-1]] = 1
        codes = parts.indices.to_numpy() * 2 + first
        used = np.zeros(2 * len(parts.dictionary), bool)
        used[codes] = True
        distinct = np.flatnonzero(used)
        spaced = pc.binary_join_element_wise(pa.array(np.where(distinct % 2, "", " ")), parts.dictionary.take(pa.array(distinct // 2)), "")
        tokens = self.parts.look_up(spaced, self.split).take(pa.array((np.cumsum(used) - 1)[codes]))
        return joined(tokens, bounds).take(pa.array(np.argsort(order)))

    def decode(self, tokens: pa.Array) -> pa.Array:
        """Bytes of every list of token ids, also where they aren't valid text; NULL and empty lists give no bytes."""
        bounds = offsets_of(tokens)
        flat = tokens.values.to_numpy()[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        # Equal runs of ids between word starts are decoded once.
        starts = self.starts_word[flat]
        starts[bounds[:-1][bounds[:-1] < len(flat)]] = True
        cuts = np.append(np.flatnonzero(starts), len(flat)).astype(np.int32)
        raw = pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts * 4), pa.py_buffer(np.ascontiguousarray(flat))])
        runs = raw.dictionary_encode()
        decoded = self.runs.look_up(runs.dictionary, self.decode_runs).take(runs.indices)
        text_ends = offsets_of(decoded)[np.searchsorted(cuts, bounds)]
        return pa.BinaryArray.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(text_ends), decoded.buffers()[2]])


    def decode_runs(self, runs: pa.Array) -> pa.Array:
        """Bytes of distinct runs of ids, each given as the bytes of its 32-bit ids."""
        ends = offsets_of(runs) // 4
        ids = np.frombuffer(runs.buffers()[2] or b"", np.int32)[ends[0] : ends[-1]]
        table = pa.table({"run": np.arange(len(runs)), "tokens": pa.ListArray.from_arrays(pa.array(ends - ends[0]), pa.array(ids))})
        return self.query(DECODE_SQL, "runs", table).cast(pa.binary())


def joined(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Neighbouring lists joined into one list for each pair of ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(lists)[bounds], pa.int32()), lists.values)


@lru_cache(maxsize=1)
def byte_pairs(rank_file: bytes, remembered: int = 1_200_000) -> BytePairs:
    """The vocabulary's state in this Python process, kept from one batch and task to the next."""
    return BytePairs(rank_file, remembered)


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids (array of int) of a text column under the vocabulary in ``rank_file``.

    Special tokens are ordinary text. NULL and empty texts give an empty
    array; texts of any length are encoded whole.
    """

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        return in_slices(byte_pairs(rank_file).encode, texts, TOKENS, SLICE)

    return tokens(text)


def decode(tokens: Column, rank_file: bytes) -> Column:
    """Bytes (binary) that a column of token id arrays stands for. NULL and empty arrays give no bytes."""

    @F.arrow_udf("binary")
    def data(ids: pa.Array) -> pa.Array:
        return in_slices(byte_pairs(rank_file).decode, ids, pa.binary(), SLICE)

    return data(tokens)


def with_tokens(docs: DataFrame, rank_file: bytes, remembered: int = 300_000) -> DataFrame:
    """``docs`` with its column ``text`` replaced by ``tokens`` and ``exact``.

    ``exact`` says whether the ids decode to the text's bytes. Rows leave in
    small batches and little is remembered, so this takes less memory and
    more time than ``encode`` and ``decode``. NULL counts as empty text.
    """
    kept = [name for name in docs.columns if name not in ("text", "tokens", "exact")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(rank_file, remembered)
        for batch in batches:
            start, rest = 0, batch.select(kept)
            for texts in sliced(pc.fill_null(batch.column("text"), "")):
                tokens = pairs.encode(texts)
                exact = pc.equal(pairs.decode(tokens), texts.cast(pa.binary()))
                columns = rest.slice(start, len(texts)).columns
                yield pa.RecordBatch.from_arrays([*columns, tokens, exact], [*kept, "tokens", "exact"])
                start += len(texts)

    fields = [docs.schema[name] for name in kept]
    return docs.select(*kept, "text").mapInArrow(work, StructType([*fields, *StructType.fromDDL("tokens array<int>, exact boolean").fields]))


def read_rank_file(folder: str, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file from the local tokenizer folder; its size is that of the vocabulary."""
    return Path(folder, name).read_bytes()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of its token ids and of the bytes they decode to."""
    return token_digests(read_table(spark, data_dir, "documents"), read_rank_file(os.environ["TOKENIZER_DIR"]))


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids (decimal, joined by commas) and of the decoded bytes."""
    encoded = docs.select("doc_id", encode(F.col("text"), rank_file).alias("tokens"))
    decoded = encoded.withColumn("decoded", decode(F.col("tokens"), rank_file))
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
