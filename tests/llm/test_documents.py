"""Operators on documents against plain versions of the same rules."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import byte_pairs, digests, mixing, quality_rules, resampling, simhash, token_counts, toxicity

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_pairs.read_rank_file(os.environ["TOKENIZER_DIR"])


def test_tokens_equal_the_tokenizer_library_and_decode_exactly(odd_docs, ranks):
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    assert byte_pairs.with_tokens(odd_docs, ranks).where("exact").count() == odd_docs.count()
    encoded = odd_docs.withColumn("tokens", byte_pairs.encode(F.col("text"), ranks))
    rows = encoded.withColumn("back", byte_pairs.decode(F.col("tokens"), ranks)).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row["tokens"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def longest_match(word: bytes, starting: set[bytes], continuing: set[bytes]) -> int:
    count, at, pieces = 0, 0, starting
    while at < len(word):
        end = next((end for end in range(len(word), at, -1) if word[at:end] in pieces), None)
        if end is None:
            return 1
        count, at, pieces = count + 1, end, continuing
    return count


def test_piece_counts_equal_longest_match():
    draw = random.Random(3)
    words = lambda most, longest: {bytes(draw.choices(b"abc", k=draw.randint(1, longest))) for _ in range(draw.randint(0, most))}
    for _ in range(200):
        starting, continuing = words(9, 5), words(9, 5)
        automaton = token_counts.LongestMatch(starting, continuing)
        for word in words(40, 12):
            assert automaton.count(word) == longest_match(word, starting, continuing)


def test_token_counts_of_odd_rows(odd_docs, ranks):
    found = {row["doc_id"]: (row["n_words"], row["n_tokens"]) for row in token_counts.with_token_counts(odd_docs, ranks).collect()}
    assert found[2] == found[3] == found[4] == (0, 0)
    assert found[5] == (60_000, 60_000)


def test_words_that_no_starting_piece_fits_are_spelled_by_the_others():
    pieces = [bytes([byte]) for byte in range(256)] + [b" a", " 字".encode(), "漢".encode(), "漢字".encode()]
    automaton = token_counts.automaton(b"\n".join(base64.b64encode(piece) + b" 0" for piece in pieces))
    assert [automaton.count(word.encode()) for word in ("漢字漢漢字", "字漢", "é", "ab")] == [3, 2, 2, 2]


def test_groups_of_near_copies_equal_all_pairs(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("a b c d e f g h".split(), k=draw.randint(0, 9))) for _ in range(250)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in simhash.near_duplicates(rows).collect()}
    prints = []
    for text in texts:
        words = text.split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for i, one in enumerate(prints):
        assert found[i]["fp"] % (1 << 64) == one
        for j in range(i):
            if (one ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_every_pair_within_three_bits_meets():
    odd, even = ([m % (1 << 64) for m in masks] for masks in simhash.flips(3, 64))
    draw = random.Random(1)
    for distance in (1, 2, 3) * 30:
        one = draw.getrandbits(64)
        other = one ^ sum(1 << bit for bit in draw.sample(range(64), distance))
        points = [{value ^ mask for mask in (odd if value.bit_count() % 2 else even)} for value in (one, other)]
        assert points[0] & points[1]


def test_only_fingerprints_that_may_have_a_neighbour_are_crowded(spark):
    draw = random.Random(2)
    one, near, half = (draw.getrandbits(62) for _ in range(3))
    alone = [half, half ^ 0x7FFFFFFF << 32]
    for radius in (1, 2, 3):
        for _ in range(10):
            other = near ^ sum(1 << bit for bit in draw.sample(range(63), radius))
            prints = spark.createDataFrame([(fp,) for fp in (one, near, other, *alone)], "fp long")
            assert {row["fp"] for row in simhash.crowded(prints, radius).collect()} == {near, other}
    assert simhash.crowded(prints, 0).count() == 0


def test_fingerprints_on_one_point_are_linked_to_the_nearest_without_gathering_them(spark):
    prints = spark.createDataFrame([(0b1,), (0b10,), (0b100,), (0b111,), (0xFFFF << 20,)], "fp long")
    found = simhash.links(prints, 3)
    assert {fp for row in found.collect() for fp in row} == {0b1, 0b10, 0b100, 0b111}
    assert all((row["a"] ^ row["b"]).bit_count() <= 3 for row in found.collect())
    assert "collect_list" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_one_of_each_group_stays(odd_docs):
    kept = simhash.first_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(row["doc_id"] or 0 for row in kept.collect()) == [0, 1, 2, 5, 6, 7]


def test_shares_stop_at_the_cap_and_use_everything():
    assert mixing.share_out([100, 100, 100], [1, 2, 3], 3) == [50.0, 100.0, 150.0]
    targets = mixing.share_out([1000, 10, 10], [1, 2, 3], 3)
    assert targets == [960.0, 30.0, 30.0]
    assert mixing.share_out([], [], 3) == [] and mixing.share_out([0, 5], [1, 1], 3) == [0.0, 5.0]


def test_mixture_comes_near_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(1, 90), draw.choice(["a", "b", None, "d"])) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plans = dict(mixing.plan_sources(mixing.sizes(docs)))
    taken = Counter()
    for row in mixing.mixed(docs).collect():
        taken[row["source"]] += len(row["text"].split())
    for source, (_, target, rate, _) in plans.items():
        assert abs(taken[source] - target) < 0.02 * target and rate <= 3
    assert mixing.mixed(docs).exceptAll(mixing.mixed(docs.repartition(7))).count() == 0


def test_rule_counts_equal_plain_counts(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices(["a", "b", "c", " ", " ", "\n", "#", "é", " "], k=draw.randint(0, 200))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.judged(docs).collect():
        text = texts[row["doc_id"]]
        words, lines = re.findall(WORD, text), [line for line in text.split("\n") if re.search(WORD, line)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == text.count("#") and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(again)
        assert row["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words)) and not (row["base_failed"] and row["kept"])


def test_capitals_are_compared_with_the_letters_of_all_alphabets():
    texts = ["Страны NATO провели встречу", "حلف NATO اليوم", "ВНИМАНИЕ ВСЕМ", "NATO é", "NATO summit", "THE END of", "漢字", "", "ÀÉ a"]
    assert quality_rules.shouting(pa.array(texts)).tolist() == [False, False, True, True, False, True, False, False, True]


def test_rule_order_does_not_change_the_verdict(odd_docs):
    text = F.col("text")
    passed = odd_docs.select(quality_rules.passes(text, quality_rules.RULES).alias("a"), quality_rules.passes(text, quality_rules.RULES[::-1]).alias("b"))
    assert passed.where("a != b").count() == 0


def test_toxic_texts_of_the_held_out_part_are_found(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train(docs, labels)
    judged = docs.join(labels.where(toxicity.held_out(F.col("doc_id"))), "doc_id").select("toxic", (toxicity.toxicity(F.col("text"), model) >= 0.5).alias("said"))
    counts = Counter((row["toxic"], row["said"]) for row in judged.collect())
    assert counts[1, True] >= 0.8 * (counts[1, True] + counts[1, False])
    assert counts[0, True] <= 0.02 * (counts[0, True] + counts[0, False])


def test_resampling_keeps_good_texts_and_drops_junk(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    kept = resampling.resampled(docs, labels).select("doc_id", F.lit(1).alias("kept"))
    counts = Counter((row["quality"], row["kept"]) for row in labels.join(kept, "doc_id", "left").collect())
    assert counts[1, 1] >= 0.98 * (counts[1, 1] + counts[1, None])
    assert counts[0, None] >= 0.95 * (counts[0, 1] + counts[0, None])


def test_kth_largest(spark):
    values = [random.Random(6).gauss(0, 5) for _ in range(500)] + [1.5] * 20
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 77, 250, 520):
        assert resampling.kth_largest(rows, "v", k) == sorted(values, reverse=True)[k - 1]


def test_window_levels_equal_plain_entropy():
    data = np.random.default_rng(1).integers(60, 90, 400).astype(np.uint8)
    plain = [6 - sum(c * np.log2(c) for c in np.unique(data[i : i + 64], return_counts=True)[1]) / 64 for i in range(337)]
    assert np.abs(digests.entropy_levels(data) - np.array(plain) * 1000 / 6).max() <= 1


def test_digests_follow_edits(odd_docs):
    draw = random.Random(7)
    text = " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(600))
    other = " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(600))
    spark = odd_docs.sparkSession
    pairs = spark.createDataFrame([(text, text), (text, text[:2800] + other[:1400]), (text, other), ("", ""), (None, "x"), ("x", "x")], "a string, b string")
    ranks = digests.level_ranks(odd_docs)
    alike = [row[0] for row in pairs.select(digests.likeness(digests.digest(F.col("a"), ranks), digests.digest(F.col("b"), ranks))).collect()]
    assert alike[0] == alike[3] == alike[5] == 1 and alike[4] == 0
    assert alike[2] < 0.1 and 0.4 < alike[1] < 0.9


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_every_stage_takes_odd_and_empty_tables(request, spark, labels, scratch, table):
    docs = request.getfixturevalue(table)
    labels.write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        assert result.count() <= 3 * docs.count(), name
        assert name == "tokens" or result.columns == docs.columns
    for result in (quality_rules.judged(docs), simhash.near_duplicates(docs)):
        assert result.count() == docs.count()
