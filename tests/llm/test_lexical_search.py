"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

from staylens.llm.lexical_search import ranked

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(docs, items, k):
    held = [(doc_id, terms(text)) for doc_id, text in docs if terms(text)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(term for _, counts in held for term in counts)
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in df.items()}
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            length = 10 + 90 * counts.total() * n_docs // n_terms
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 8 * length)) for t in terms(text) if t in counts)
            scores += [(-score, doc_id is None, doc_id or 0)] * (score > 0)
        found += [(item_id, rank, None if no_id else doc_id, -score) for rank, (score, no_id, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def test_given_documents(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain_ranking(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 10)
    for shard_docs in (8192, 150):
        assert sorted((tuple(row) for row in ranked(docs, items, shard_docs=shard_docs).collect()), key=str) == expected


def test_odd_rows_ties_and_clashing_columns(spark, odd_docs):
    # Made up: many equal documents, so that ties reach beyond the last rank.
    docs = odd_docs.select("doc_id", "text").union(spark.range(100, 160).selectExpr("id", "'Lazy fox, 7 NO words é漢字🙂'")).selectExpr("*", "1 AS row", "'x' AS terms")
    items = spark.createDataFrame([(1, "the FOX lazy"), (2, None), (3, ""), (4, "é漢字🙂 word one"), (4, "no such ÉÈ"), (None, "id")], "item_id long, text string")
    found = [tuple(row) for row in ranked(docs, items, k=5, shard_docs=9).collect()]
    assert sorted(found, key=str) == plain_ranking(docs.select("doc_id", "text").collect(), items.collect(), 5)


def test_nothing_to_search(spark, odd_docs, no_docs):
    items = odd_docs.selectExpr("doc_id AS item_id", "text")
    assert ranked(no_docs, items).count() == 0 and ranked(odd_docs, items.limit(0)).count() == 0
