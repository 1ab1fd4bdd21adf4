"""Rows that every operator on documents has to cope with."""

from __future__ import annotations

import pytest

# Made up: NULLs in every column, empty and very long texts, repeated rows, white space of all kinds, and clashing column names.
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the quiet river bank today.", "a", 7),
    (1, "The quick brown fox jumps over the lazy dog near the quiet river bank today.", "a", 7),
    (2, None, "a", None),
    (3, "", None, 1),
    (4, " \t\n ", "b", 1),
    (5, "word " * 60_000, "b", 1),
    (6, "é漢字🙂 x\r\n\x0b y  z   \n \n", "c", 1),
    (None, "no id here", "c", 1),
    (7, "one", None, 1),
]


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, "doc_id long, text string, source string, copies long")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (3, None, None), (4, 0, 1)], "doc_id long, quality int, toxic int")
