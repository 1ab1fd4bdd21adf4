"""Joins against lookup tables of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in bytes of its rows written as JSON text, that is ever broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def lookup_size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """(rows, bytes) of ``df``, counting at most ``max_rows + 1`` rows; bytes are those of the rows as JSON text.

    JSON text is a generous measure of a row's size in memory, so the
    byte figure is an upper bound in practice.  One pass over the (small)
    lookup side computes both.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    sized = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes"))
    row = sized.first()
    return int(row["rows"]), int(row["bytes"])


def bounded_broadcast(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` only when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    The check runs on the lookup side only.  Beyond either bound the frame
    is returned unchanged and the planner (with adaptive execution)
    chooses a shuffle join.
    """
    rows, size = lookup_size(df, max_rows)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df
