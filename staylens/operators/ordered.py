"""Running totals over ordered values, without ordering a whole group in one task.

A window ``PARTITION BY group ORDER BY value`` sends every row of a group to
one task.  Exact quantiles and rank statistics need such running totals,
and a group (one feature of one class, say) can hold most of the data.

Here each group's values are cut into ``ranges`` value ranges at
approximate quantiles (a mergeable sketch, so bounded memory).  The totals
of every range are small (groups x ranges rows) and give each range its
offset; the running total inside a range is a window over that range only.
Equal values always fall in the same range, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.workspace import shared_dir


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (a NULL group is still a group); keeps the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_sums(df: DataFrame, groups: Sequence[str], value: str, weights: Mapping[str, Column]) -> DataFrame:
    """Summed weights per distinct (groups, ``value``), NULL values ignored; checkpointed.

    This is the only pass over the input rows.  It is checkpointed to the
    session's shared folder because ``running_totals`` reads it several
    times (cut points, range totals, running sums).
    """
    per_value = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        *[F.sum(w).alias(n) for n, w in weights.items()]
    )
    shared_dir(df.sparkSession)
    return per_value.checkpoint()


def range_count(per_value: DataFrame, groups: Sequence[str], values_per_range: int) -> int:
    """Ranges per group so that no range holds more than about ``values_per_range`` distinct values.

    One small aggregate over the per-value table: the largest group's
    number of distinct values decides.  Small groups get a single range,
    which skips the cut points altogether.
    """
    if groups:
        largest = per_value.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
    else:
        largest = per_value.count()
    return max(1, -(-largest // values_per_range))


def running_totals(
    per_value: DataFrame,
    groups: Sequence[str],
    value: str,
    names: Sequence[str],
    ranges: int | None = None,
    values_per_range: int = 1_000_000,
) -> DataFrame:
    """Add, for every weight column in ``names``, its sums over smaller values and over the group.

    ``per_value`` has one row per distinct (groups, ``value``), as made by
    ``value_sums``.  ``ranges`` is the number of value ranges per group;
    by default it follows the largest group (``range_count``).  For every
    weight ``w`` the result has ``w``,
    ``w_before`` (sum over rows of the group with a smaller value) and
    ``w_total`` (sum over the group).
    """
    names = list(names)
    if ranges is None:
        ranges = range_count(per_value, groups, values_per_range)
    if ranges > 1:
        cuts = [i / ranges for i in range(1, ranges)]
        splits = per_value.groupBy(*groups).agg(F.percentile_approx(value, cuts, max(10_000, 100 * ranges)).alias("_cuts"))
        # One row of cut points per group; without groups a single row.
        with_cuts = _join_on(per_value, splits, list(groups), "left") if groups else per_value.crossJoin(F.broadcast(splits))
        ranged = with_cuts.select(
            *per_value.columns,
            F.coalesce(F.size(F.filter(F.col("_cuts"), lambda c: c <= F.col(value))), F.lit(0)).alias("_range"),
        )
    else:
        ranged = per_value.withColumn("_range", F.lit(0))
    range_sums = ranged.groupBy(*groups, "_range").agg(*[F.sum(n).alias(f"_rs_{n}") for n in names])
    earlier_ranges = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole_group = Window.partitionBy(*groups)
    offsets = range_sums.select(
        *groups,
        "_range",
        *[F.coalesce(F.sum(f"_rs_{n}").over(earlier_ranges), F.lit(0)).alias(f"_off_{n}") for n in names],
        *[F.sum(f"_rs_{n}").over(whole_group).alias(f"{n}_total") for n in names],
    )
    earlier_values = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.select(
        *per_value.columns,
        "_range",
        *[F.coalesce(F.sum(n).over(earlier_values), F.lit(0)).alias(f"_in_{n}") for n in names],
    )
    joined = _join_on(inside, offsets, [*groups, "_range"], "inner")
    return joined.select(
        *groups,
        value,
        *[F.col(n) for n in names],
        *[(F.col(f"_off_{n}") + F.col(f"_in_{n}")).alias(f"{n}_before") for n in names],
        *[F.col(f"{n}_total") for n in names],
    )


def exact_quantiles(counted: DataFrame, groups: Sequence[str], value: str, count: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles per group from ``running_totals`` output with weight column ``count``.

    Linear interpolation between the two values around position
    ``p * (n - 1)`` of the sorted values, as Spark's ``percentile`` does.
    The value at position k is the largest value with ``count_before <= k``,
    so each quantile is one conditional maximum in a single aggregate.
    """
    n = F.col(f"{count}_total")
    before = F.col(f"{count}_before")
    aggs = [F.max(n).alias("n")]
    for i, p in enumerate(probs):
        pos = (n - 1) * F.lit(float(p))
        aggs += [
            F.max(F.when(before <= F.floor(pos), F.col(value))).alias(f"_lo{i}"),
            F.max(F.when(before <= F.ceil(pos), F.col(value))).alias(f"_hi{i}"),
            F.max(pos).alias(f"_pos{i}"),
        ]
    agg = counted.groupBy(*groups).agg(*aggs)
    out = [*groups, "n"]
    for i, _ in enumerate(probs):
        lo, hi, pos = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_pos{i}")
        interpolated = (F.ceil(pos) - pos) * lo + (pos - F.floor(pos)) * hi
        out.append(F.when((F.floor(pos) == F.ceil(pos)) | (lo == hi), lo).otherwise(interpolated).alias(f"q{i}"))
    return agg.select(*out)
