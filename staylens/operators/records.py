"""Record-level operators: masking, contract checks, name normalisation, stacking, labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mask_fields(df: DataFrame, replacements: Mapping[str, object]) -> DataFrame:
    """Replace every value of the named fields with a constant, keeping name, position and type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.lit(v).cast(types[c]) for c, v in replacements.items()})


def violations(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition is true, in rule order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def normalize_names(df: DataFrame, lower: bool = True) -> DataFrame:
    """Replace spaces in column names with ``_`` (and lower-case them); reject collisions."""
    names = [c.strip().replace(" ", "_") for c in df.columns]
    if lower:
        names = [n.lower() for n in names]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def tagged_union(parts: Sequence[tuple[DataFrame, Mapping[str, object]]]) -> DataFrame:
    """Stack frames by column name, adding constant tag columns to each part."""
    tagged = [df.withColumns({k: F.lit(v) for k, v in tags.items()}) for df, tags in parts]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def binarize(c: Column, threshold: float) -> Column:
    """1 when ``c >= threshold``, else 0 (NULL stays NULL)."""
    return (c >= F.lit(threshold)).cast("int")


def to_topic_records(df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str] | None = None, beside: Sequence[str] = ()) -> DataFrame:
    """Rows as topic records: JSON key of ``key_cols`` and JSON value of ``value_cols`` (default: all), NULLs written out.

    Columns ``beside`` are kept next to the record.
    """
    opts = {"ignoreNullFields": "false"}
    return df.select(
        F.to_json(F.struct(*key_cols), opts).alias("key"),
        F.to_json(F.struct(*(value_cols or df.columns)), opts).alias("value"),
        *beside,
    )


def with_surrogate_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique (not consecutive) 64-bit id per row, computed without a shuffle.

    The id depends on the partitioning, so it is stable only within one
    evaluation: persist the frame before joining on it.
    """
    return df.withColumn(name, F.monotonically_increasing_id())
