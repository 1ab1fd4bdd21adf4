"""Rules, weights and risks on documents against plain versions, and long texts without spaces."""

from __future__ import annotations

import base64
import math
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

from staylens.llm import byte_pairs, mixing, quality_rules, resampling, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")

PLAIN_RULES = {
    "symbols": lambda text, words: 10 * sum(text.count(c) for c in "#*$%&|<>") > len(text.encode()),
    "capitals": lambda text, words: 2 * sum("A" <= c <= "Z" for c in text) > sum(c.isalpha() for c in text),
    "table": lambda text, words: 8 * text.count("|") > len(re.findall(r"[\x20\x09-\x0D]", text)),
    "word length": lambda text, words: not 2 * len(words) <= sum(map(len, words)) <= 20 * len(words),
    "stuck words": lambda text, words: 5 * sum(a == b for a, b in zip(words, words[1:])) > len(words),
}


def made_up_texts():
    draw = random.Random(8)
    kinds = ["ab cde fg", "a A B c", "w | x\ny", "hm # $ no", "a" * 30 + " b", "so so very so"]
    texts = [" ".join(draw.choices(draw.choice(kinds).split(" "), k=draw.randint(0, 30))) for _ in range(400)]
    return [*texts, "same", "same", "same", "one\n" * 60 + "|", "|", ""]


def test_every_rule_equals_its_plain_version_text_by_text_and_in_one_batch():
    texts = made_up_texts()
    for rule in quality_rules.RULES:
        expected = [PLAIN_RULES[rule.name](text, WORD.findall(text)) for text in texts]
        assert rule.rejects(pa.array(texts)).tolist() == expected, rule.name
        assert [bool(rule.rejects(pa.array([text]))[0]) for text in texts] == expected


def test_verdicts_do_not_depend_on_the_file_layout(spark):
    rows = [(i, f"{text} " * 60) for i, text in enumerate(made_up_texts())] + [(1000 + i, " ".join(f"w{j}" for j in range(60 + i)) + " end") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert quality_rules.judged(docs.coalesce(1)).exceptAll(quality_rules.judged(docs.repartition(7))).count() == 0


def plain_ngrams(text):
    tokens = [xxhash.xxh32_intdigest(run.encode(), 0) for run in re.findall(r"[^\W_]+|[^\w\s]+|_+", text)]
    pairs = [1 if a == b else (a * 0x9E3779B1 + b) % 2**64 >> 7 for a, b in zip(tokens, tokens[1:])]
    return [n % resampling.BUCKETS for n in tokens + pairs]


def test_importance_weights_equal_a_plain_version(spark):
    draw = random.Random(9)
    texts = [" ".join(draw.choices(["good", "word,", "junk", "junk", "x!", "é"], k=draw.randint(0, 300))) for _ in range(80)] + [None]
    target = [i for i in range(80) if i % 3 == 0]
    everywhere = Counter(n for text in texts for n in plain_ngrams(text or ""))
    within = Counter(n for i in target for n in plain_ngrams(texts[i]))
    share = within.total() / everywhere.total()
    ratio = {n: math.log((within[n] + 50) / (count * share + 50)) for n, count in everywhere.items()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    named = spark.createDataFrame([(i,) for i in target], "doc_id long")
    for k in (0, 1, 17, 81, 500):
        scored, _, least = resampling.resample(docs, named, k)
        assert scored.where(F.col("score") >= least).count() == min(k, 81)
    for row in scored.collect():
        found = plain_ngrams(texts[row["doc_id"]] or "")
        assert math.isclose(row["log_weight"], sum(ratio[n] for n in found) * min(1, 100 / max(len(found), 1)), abs_tol=1e-9)


def plain_risk(weights, rows, toxic, prior):
    """Non-negative positive-unlabelled risk: what the first term says, and the difference that can't be negative."""
    odds = [weights[-1] + sum(weights[f] for f in row) for row in rows]
    mean = lambda losses: sum(losses) / len(losses)
    positive = mean([math.log1p(math.exp(-o)) for o, t in zip(odds, toxic) if t])
    as_clean = [mean([math.log1p(math.exp(o)) for o, t in zip(odds, toxic) if t == kind]) for kind in (True, False)]
    return prior * positive, as_clean[1] - prior * as_clean[0]


@pytest.mark.parametrize("seed", range(6))
def test_first_step_goes_down_the_risk(seed):
    draw = random.Random(seed)
    rows = [sorted(draw.sample(range(5), draw.randint(1, 4))) for _ in range(40)]
    toxic, prior = [i < 15 for i in range(40)], 0.3
    start = [0.0] * 5 + [math.log(prior / (1 - prior))]

    def slope(place):
        ends = [plain_risk([w + (i == place) * step for i, w in enumerate(start)], rows, toxic, prior) for step in (-1e-5, 1e-5)]
        terms = [(high - low) / 2e-5 for low, high in zip(*ends)]
        return sum(terms) if plain_risk(start, rows, toxic, prior)[1] >= 0 else -terms[1]

    flat = np.array([(i, f) for i, row in enumerate(rows) for f in row])
    weights, bias = toxicity.fit(flat[:, 0], flat[:, 1], np.array(toxic), prior, steps=1, rate=0.05, decay=0.0)
    for place, (before, after) in enumerate(zip(start, [*weights, bias])):
        if abs(slope(place)) > 1e-4:
            assert math.isclose(after - before, -0.05 * np.sign(slope(place)), rel_tol=1e-2)


def test_mixture_columns(spark, scratch):
    draw = random.Random(3)
    rows = [(i, " ".join("w" * draw.randint(0, 40)) if i % 9 else None, draw.choice(["a", "b", "é", None])) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    size = {i: len(WORD.findall(text or "")) for i, text, _ in rows}
    whole = Counter()
    for i, _, source in rows:
        whole[source] += size[i]
    sources = sorted(whole, key=lambda s: (s is None, s or ""))
    targets = dict(zip(sources, mixing.share_out([whole[s] for s in sources], [1, 2, 3, 1], 3)))
    taken = Counter()
    for row in mixing.document_mixture(spark, scratch).collect():
        source = rows[row["doc_id"]][2]
        assert (row["size"], row["source_size"]) == (size[row["doc_id"]], whole[source]) and math.isclose(row["target"], targets[source])
        assert row["taken"] in {n * row["size"] for n in range(4)}
        taken[source] += row["taken"]
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] for s in sources)


def test_long_runs_without_spaces_equal_the_tokenizer_library():
    rank_file = byte_pairs.read_rank_file(os.environ["TOKENIZER_DIR"])
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(10)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "a", "ab", "thequickbrownfoxjumps", "éàüñ", "漢字仮名交", "=-", "0123456789"]
    texts = ["".join(draw.choices(alphabet, k=size)) for alphabet in alphabets for size in (3, 199, 201, 2000)]
    words = ["the", "station", "quick", "ing", "über", "nation", "où"]
    texts += ["".join(draw.choices(alphabets[0], k=100_000)), "a" * 100_000, "".join(draw.choices(words, k=4000)), " ".join(texts[:8])]
    assert byte_pairs.BytePairs(rank_file, 1000).encode(pa.array(texts)).to_pylist() == [library.encode_ordinary(text) for text in texts]
