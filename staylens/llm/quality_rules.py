"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Every rule sees only the texts that all rules before it let pass. A sample
of the table shows what each rule costs per text and how many texts it
rejects, and the rules run in order of rejections per second. The order
changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.arrays import in_slices, offsets_of, row_sums, sliced, words_of
from staylens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Texts on which the cost and the rejections of each rule are estimated.
SAMPLE_ROWS = 2_000


def bytes_in(texts: pa.Array, wanted: str) -> np.ndarray:
    """Per text, how many of its characters are among the ASCII characters ``wanted``."""
    table = np.zeros(256, bool)
    table[list(wanted.encode())] = True
    offsets = offsets_of(texts)
    return row_sums(table[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]], offsets - offsets[0])


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    split = pc.split_pattern(texts, "\n")
    rows = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(split.values)), 0).to_numpy(zero_copy_only=False)
    lines = split.values.dictionary_encode()
    keys = (rows * len(lines.dictionary) + lines.indices.to_numpy())[filled]
    distinct = np.unique(keys) // max(len(lines.dictionary), 1)
    return np.bincount(rows[filled], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def repeated_words(codes: np.ndarray) -> int:
    """Words of one text inside a window of three words that occurs at least twice."""
    if len(codes) < 4:
        return 0
    _, pairs = np.unique(codes[:-1] << 32 | codes[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] << 32 | codes[2:], return_inverse=True, return_counts=True)
    again = counts[windows] > 1
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def count_all(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    words, bounds = words_of(texts)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    counts = [
        np.diff(bounds),
        row_sums(pc.utf8_length(words).to_numpy(), bounds),
        bytes_in(texts, SYMBOLS),
        repeated_lines(texts),
        np.array([repeated_words(codes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], np.int64),
    ]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], COUNTS)


def text_counts(text: Column) -> Column:
    """Words, their characters, symbols, repeated lines and words in repeated windows of whole texts; NULL counts as empty."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        return in_slices(count_all, texts, pa.struct([(name, pa.int64()) for name in COUNTS]))

    return counts(text)


@dataclass(frozen=True)
class Rule:
    """A named test that marks the texts it rejects."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def many_symbols(texts: pa.Array) -> np.ndarray:
    """More than one symbol for every ten characters."""
    return 10 * bytes_in(texts, SYMBOLS) > np.diff(offsets_of(texts))


def shouting(texts: pa.Array) -> np.ndarray:
    """More capitals than other letters, of any alphabet."""
    more = bytes_in(texts, "ABCDEFGHIJKLMNOPQRSTUVWXYZ") - bytes_in(texts, "abcdefghijklmnopqrstuvwxyz")
    # Characters beyond ASCII have at least one byte more; they are only looked at where they can turn the verdict.
    beyond = np.diff(offsets_of(texts)) - pc.utf8_length(texts).to_numpy()
    rejected, close = more > 0, np.flatnonzero(np.abs(more) <= beyond)
    unclear = texts.take(pa.array(close))
    rejected[close] = 2 * pc.count_substring_regex(unclear, r"\p{Lu}").to_numpy() > pc.count_substring_regex(unclear, r"\p{L}").to_numpy()
    return rejected


def table_cells(texts: pa.Array) -> np.ndarray:
    """More than one cell border for every eight characters of white space."""
    return 8 * bytes_in(texts, "|") > bytes_in(texts, " \t\n\v\f\r")


def odd_word_length(texts: pa.Array) -> np.ndarray:
    """A mean word length outside 2 to 20 characters."""
    words, bounds = words_of(texts)
    chars, count = row_sums(pc.utf8_length(words).to_numpy(), bounds), np.diff(bounds)
    return (chars < 2 * count) | (chars > 20 * count)


def stuck_words(texts: pa.Array) -> np.ndarray:
    """At least a fifth of the words only repeat the word before them."""
    words, bounds = words_of(texts)
    codes = words.dictionary_encode().indices.to_numpy()
    same = np.append(False, codes[1:] == codes[:-1])[: len(codes)]
    same[bounds[:-1][bounds[:-1] < len(codes)]] = False  # what comes before is another text
    return 5 * row_sums(same, bounds) > np.diff(bounds)


RULES = (Rule("symbols", many_symbols), Rule("capitals", shouting), Rule("table", table_cells), Rule("word length", odd_word_length), Rule("stuck words", stuck_words))


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on a sample of about ``sample_rows`` texts, spread over the whole table."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in sliced(pc.fill_null(batch.column(0), "")):
                for number, rule in enumerate(rules):
                    began = time.process_time()
                    rejected = int(rule.rejects(texts).sum())
                    yield pa.RecordBatch.from_pydict({"rule": [number], "rejected": [rejected], "seconds": [time.process_time() - began]})

    sample = docs.select("text").sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1)
    measured = sample.mapInArrow(measure, "rule long, rejected long, seconds double").groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds"))
    worth = {row["rule"]: row["rejected"] / max(row["seconds"], 1e-9) for row in measured.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth.get(i, 0.0)))


def passes(text: Column, rules: tuple[Rule, ...]) -> Column:
    """True where no rule rejects the text; NULL stands for a text that is out already, and is false."""

    def cascade(texts: pa.Array) -> pa.Array:
        left = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        for rule in rules:
            left = left[~rule.rejects(texts.take(pa.array(left)))] if len(left) else left
        kept = np.zeros(len(texts), bool)
        kept[left] = True
        return pa.array(kept)

    @F.arrow_udf("boolean")
    def verdict(texts: pa.Array) -> pa.Array:
        return in_slices(cascade, texts, pa.bool_())

    return verdict(text)


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, the counts of ``text_counts``, base_failed, kept) for every row of ``docs`` (doc_id, text).

    A text fails the base rules with fewer than 50 words, or when more than
    half of its words lie in repeated windows. Only the others reach the
    cascade.
    """
    counted = docs.select("doc_id", "text", text_counts(F.col("text")).alias("counts"))
    failed = (F.col("counts.n_words") < 50) | (100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))
    based = counted.select("doc_id", "text", "counts.*", failed.alias("base_failed"))
    return based.withColumn("kept", passes(F.when(~F.col("base_failed"), F.col("text")), ordered_rules(docs, rules))).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return judged(read_table(spark, data_dir, "documents"))
