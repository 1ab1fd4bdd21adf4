"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage is a function of (spark, docs, data_dir) that works on all rows of
the stage before it. ``run`` writes every stage as Parquet to the shared
folder and reads it again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import byte_pairs, mixing, resampling, simhash, toxicity
from staylens.sources.tables import read_table
from staylens.workspace import run_dir


def clean_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that are more likely toxic than not."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Only documents drawn for their likeness to texts labelled as good."""
    return resampling.resampled(docs, read_table(spark, data_dir, "labels"))


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: shingles of three words, at most three differing bits."""
    return simhash.first_of_each(docs, shingle_words=3, radius=3)


def source_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned until their sources have their target sizes."""
    return mixing.mixed(docs)


def training_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, token ids, and whether the ids decode to exactly the document's text."""
    ranks = byte_pairs.read_rank_file(os.environ["TOKENIZER_DIR"])
    return byte_pairs.with_tokens(docs.select("doc_id", "source", "text"), ranks)


STAGES = [
    ("toxicity", clean_language),
    ("quality classifier", good_quality),
    ("near duplicates", no_near_copies),
    ("source mixing", source_weights),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the last one's rows."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage_{number}")
        docs = spark.read.parquet(f"{folder}/stage_{number}")
    return docs
