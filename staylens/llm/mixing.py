"""Mixing sources to target weights by repeating or thinning their documents.

A source's rate is its target size divided by its own size. Every document
is taken floor(rate) times, and once more with a probability equal to the
fraction that is left. That last draw compares a hash of doc_id and a seed
with the fraction, so it needs no shuffle and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.tables import read_table
from staylens.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"

# A mixture names its sources one by one, so their number is that of a configuration. More than this is an error.
MAX_SOURCES = 100_000

# Seeds tried per source. With few documents a single draw can miss the target; the seed that comes nearest is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Words of a text (runs of anything but ASCII white space); NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Split the sum of ``sizes`` by ``weights``, with no part above ``most`` times its own size.

    What a capped part can't take goes to the others by weight, until none
    is above its cap.
    """
    targets, open_parts, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_parts:
        total = sum(weights[i] for i in open_parts)
        capped = {i for i in open_parts if total <= 0 or left * weights[i] / total > most * sizes[i]}
        for i in capped or open_parts:
            targets[i] = float(most * sizes[i]) if capped else left * weights[i] / total
        left -= sum(targets[i] for i in capped)
        open_parts = open_parts - capped if capped else set()
    return targets


def copies(plan: Column, seed: Column) -> Column:
    """How often the document of a row is taken, given its source's ``plan``."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", seed), 11) / float(1 << 53)
    return (F.floor(plan["rate"]) + (draw < plan["rate"] - F.floor(plan["rate"])).cast("long")).cast("long")


def with_plans(rows: DataFrame, plans: list[tuple]) -> DataFrame:
    """``rows`` with their source's plan in the last column, "mixing plan"."""
    source = T.StructField("mixed source", rows.schema["source"].dataType)
    plan = T.StructField("mixing plan", T.StructType.fromDDL("source_size long, target double, rate double, seed int"))
    table = F.broadcast(rows.sparkSession.createDataFrame(plans, T.StructType([source, plan])))
    return rows.join(table, rows["source"].eqNullSafe(table["mixed source"])).drop("mixed source")


def plan_sources(sized: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0) -> list[tuple]:
    """(source, (source_size, target, rate, seed)) of every source of ``sized`` (doc_id, source, size).

    Sources in order of code point, NULL last, get ``weights`` in turn,
    repeating. A NULL source is a source like any other. Sources without
    words take nothing.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mixture of more than {MAX_SOURCES} sources")
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    rates = [(row["source"], (size, target, target / size if size else 0.0)) for row, size, target in zip(totals, sizes, targets, strict=True)]
    plan = F.col("mixing plan")
    missed = [F.abs(F.sum(F.col("size") * copies(plan, F.lit(seed))) - F.any_value(plan["target"])) for seed in range(SEEDS)]
    drawn = with_plans(sized, [(source, (*rate, None)) for source, rate in rates]).groupBy("source").agg(F.array(*missed).alias("missed")).collect()
    seeds = {row["source"]: row["missed"].index(min(row["missed"])) for row in drawn}
    return [(source, (*rate, seeds[source])) for source, rate in rates]


def sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words) of every row, computed once."""
    return materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` as the mixture takes them: every row as often as it is drawn, with its columns unchanged.

    Repeated rows are drawn alike. Empty documents belong to their source
    and are drawn at its rate; an empty table stays empty.
    """
    plan = F.col("mixing plan")
    drawn = with_plans(docs, plan_sources(sizes(docs))).withColumn("mixing plan", copies(plan, plan["seed"])).where("`mixing plan` > 0")
    return drawn.withColumn("mixing plan", F.explode(F.sequence(F.lit(1), "mixing plan"))).drop("mixing plan")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mixture takes from it."""
    sized, plan = sizes(read_table(spark, data_dir, "documents")), F.col("mixing plan")
    taken = F.col("size") * copies(plan, plan["seed"])
    return with_plans(sized, plan_sources(sized)).select("doc_id", "size", plan["source_size"].alias("source_size"), plan["target"].alias("target"), taken.alias("taken"))
