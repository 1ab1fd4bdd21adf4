"""Counting greedy word-piece tokens in linear time, without building the pieces.

Longest-match-first tokenisation takes the longest vocabulary piece at the
start of a word, then the longest continuation piece, and so on. A trie of
the pieces gets two additions: for every node, how many pieces are complete
once the match can't go on there, and a failure link to the node where it
continues with what is left. Each byte is then read once, however the pieces
overlap.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.arrays import in_slices, runs_of
from staylens.llm.byte_pairs import read_rank_file
from staylens.sources.tables import read_table

START, CONTINUED = 0, 1

# Letters, digits and all bytes of other alphabets form words (kind 1); every other ASCII character is a word of its own.
KINDS = np.array([0 if b in b" \t\n\v\f\r" else 1 if b >= 128 or chr(b).isalnum() else 128 for b in range(256)], np.uint8)


class LongestMatch:
    """The automaton for two sets of pieces: those that start a word, and those that continue one."""

    def __init__(self, starting: set[bytes], continuing: set[bytes]):
        self.steps: dict[int, int] = {}
        self.failure: list[int | None] = [None, None]
        self.popped = [0, 0]
        level = [(START, sorted(starting), starting), (CONTINUED, sorted(continuing), continuing)]
        level = [(root, b"", pieces, known) for root, pieces, known in level]
        while level:
            level = [child for node, prefix, pieces, known in level for child in self.grow(node, prefix, pieces, known)]

    def grow(self, parent: int, prefix: bytes, pieces: list[bytes], known: set[bytes]) -> list[tuple]:
        """Add the children of one node. Levels are added in order, so failure links lead to finished nodes."""
        children: dict[int, list[bytes]] = {}
        for piece in pieces:
            if len(piece) > len(prefix):
                children.setdefault(piece[len(prefix)], []).append(piece)
        grown = []
        for byte, below in children.items():
            node, text = len(self.popped), prefix + bytes([byte])
            if text in known:
                link, count = CONTINUED, 1
            else:
                link, count = self.failure[parent], self.popped[parent]
                while link is not None and link << 8 | byte not in self.steps:
                    link, count = self.failure[link], count + self.popped[link]
                link = None if link is None else self.steps[link << 8 | byte]
            self.failure.append(link)
            self.popped.append(count)
            grown.append((node, text, below, known))
        self.steps |= {parent << 8 | text[-1]: node for node, text, _, _ in grown}
        return grown

    def count(self, word: bytes) -> int:
        """Tokens of one word. A word that the pieces can't spell is one unknown token."""
        steps, node, total = self.steps, START, 0
        for byte in word:
            while (after := steps.get(node << 8 | byte)) is None:
                total += self.popped[node]
                if (node := self.failure[node]) is None:
                    return 1
            node = after
        while node != CONTINUED:
            total += self.popped[node]
            if (node := self.failure[node]) is None:
                return 1
        return total


@lru_cache(maxsize=1)
def automaton(rank_file: bytes) -> LongestMatch:
    """The automaton of a byte-level vocabulary: pieces with a leading space start words, those without continue them.

    A word that none of the first fits starts with one of the others, which
    can spell every byte.
    """
    pieces = {base64.b64decode(line.split()[0]) for line in rank_file.splitlines() if line}
    starting, continuing = {p[1:] for p in pieces if p[:1] == b" " and len(p) > 1}, {p for p in pieces if p[:1] != b" "}
    others = {p for p in continuing if not any(p[:end] in starting for end in range(1, len(p) + 1))}
    return LongestMatch(starting | others, continuing)


def token_counts(text: Column, rank_file: bytes) -> Column:
    """Struct (n_words, n_tokens) of a text column, over whole texts; 0 and 0 for NULL and empty ones."""

    def count(texts: pa.Array) -> pa.Array:
        words, rows = runs_of(texts, KINDS)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        each = np.fromiter(map(automaton(rank_file).count, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        totals = np.bincount(rows, each, minlength=len(texts)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(np.bincount(rows, minlength=len(texts))), pa.array(totals)], ["n_words", "n_tokens"])

    @F.arrow_udf("n_words long, n_tokens long")
    def counts(texts: pa.Array) -> pa.Array:
        return in_slices(count, texts, pa.struct([("n_words", pa.int64()), ("n_tokens", pa.int64())]))

    return counts(text)


def with_token_counts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs`` (doc_id, text)."""
    return docs.select("doc_id", token_counts(F.col("text"), rank_file).alias("counts")).select("doc_id", "counts.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document, to plan training budgets."""
    return with_token_counts(read_table(spark, data_dir, "documents"), read_rank_file(os.environ["TOKENIZER_DIR"]))
