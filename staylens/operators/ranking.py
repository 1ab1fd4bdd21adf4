"""Top-k rows per group.

A ranking window followed by a filter on the rank; Spark plans this as a
``WindowGroupLimit`` before the shuffle, so each task ships at most k rows
per group instead of the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    method: str = "row_number",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered in ``rank_col``.

    ``method`` is ``row_number`` (positions, ties need a tie-break in
    ``order_by``), ``rank`` or ``dense_rank``.
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    spec = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, fn().over(spec)).where(F.col(rank_col) <= k)


def top_values(df: DataFrame, column: str, k: int, parents: Sequence[str] = ()) -> DataFrame:
    """The ``k`` largest distinct values of ``column`` (by value), within each parent combination.

    Returns the distinct (parents..., column) rows that are kept.  Without
    parents this is a distributed top-k (each task keeps its own k before
    the merge); with parents, a ranking window per parent over distinct
    values.
    """
    values = df.where(F.col(column).isNotNull()).select(*parents, column).distinct()
    if not parents:
        return values.orderBy(F.col(column).desc()).limit(k)
    ranked = top_k_per_group(values, list(parents), [F.col(column).desc()], k, "_value_rank", "dense_rank")
    return ranked.drop("_value_rank")
