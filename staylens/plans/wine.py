"""Wine-tasting table: merged samples and their profile (histogram, box plots, missing values, AUC)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.ordered import exact_quantiles, running_totals, value_sums
from staylens.operators.records import binarize, normalize_names, tagged_union

FEATURES = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]
MODEL_FEATURES = [*FEATURES, "is_red"]
# Taster score from which a wine counts as high quality.
HIGH_QUALITY_SCORE = 7


def stacked(red: DataFrame, white: DataFrame) -> DataFrame:
    """Red and white samples stacked with ``is_red``; names normalised; raw score kept."""
    parts = [(normalize_names(red), {"is_red": 1}), (normalize_names(white), {"is_red": 0})]
    return tagged_union(parts).select(*FEATURES, F.col("is_red").cast("int"), F.col("quality").cast("int"))


def wine_samples(red: DataFrame, white: DataFrame) -> DataFrame:
    """Stacked samples with ``quality`` turned into the high-quality label (1 when score >= 7)."""
    return stacked(red, white).withColumn("quality", binarize(F.col("quality"), HIGH_QUALITY_SCORE))


def quality_histogram(red: DataFrame, white: DataFrame) -> DataFrame:
    """Samples per raw score, every integer score from the lowest to the highest present."""
    scores = stacked(red, white).select("quality")
    counts = scores.groupBy("quality").agg(F.count(F.lit(1)).alias("samples"))
    # The score range comes from the (few) per-score counts, not from another pass over the samples.
    spine = counts.agg(F.explode(F.sequence(F.min("quality"), F.max("quality"))).alias("quality"))
    return spine.join(counts, "quality", "left").select(
        F.col("quality").cast("int"), F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples")
    )


def long_features(samples: DataFrame, ids: list[str]) -> DataFrame:
    """One row per (sample, feature) with a non-NULL value: ids..., feature, value."""
    values = samples.unpivot(ids, FEATURES, "feature", "value")
    return values.where(F.col("value").isNotNull())


def feature_box_stats(red: DataFrame, white: DataFrame) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and outlier counts per (feature, label).

    Values are first counted per (feature, label, value).  Exact quartiles
    come from running counts over the sorted values, computed range by
    range (``operators.ordered``), so no task holds a whole feature.
    """
    samples = wine_samples(red, white).withColumnRenamed("quality", "label")
    groups = ["feature", "label"]
    per_value = value_sums(long_features(samples, ["label"]), groups, "value", {"cnt": F.lit(1)})
    counted = running_totals(per_value, groups, "value", ["cnt"])
    q = exact_quantiles(counted, groups, "value", "cnt", [0.25, 0.5, 0.75])
    q = q.select(*groups, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = q.select(
        *groups,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    # One row per (feature, label): at most 2 x the number of features.
    fenced = per_value.join(F.broadcast(fences), groups)
    whiskers = fenced.groupBy(*groups).agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"),
        F.sum(F.when((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")), F.col("cnt")).otherwise(0)).alias("outliers"),
    )
    return q.join(whiskers, groups).select(
        "feature", F.col("label").cast("int"), F.col("n").cast("bigint"), "q1", "median", "q3",
        "whisker_low", "whisker_high", F.col("outliers").cast("bigint"),
    )


def missing_profile(red: DataFrame, white: DataFrame) -> DataFrame:
    """Per column of the merged table: NULL-or-NaN count and whether it is positive (one pass)."""
    samples = wine_samples(red, white)
    columns = [*FEATURES, "quality", "is_red"]
    counts = samples.agg(
        *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in columns]
    )
    long = counts.unpivot([], columns, "column_name", "missing")
    return long.select("column_name", (F.col("missing") > 0).alias("any_missing"), F.col("missing").cast("bigint"))


def exact_auc(scored: DataFrame, groups: list[str], score: str, label: str) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half.

    Rows are counted per (group, score); running sums of negatives over the
    sorted distinct scores (``operators.ordered``, range by range) give,
    for every score, the negatives ranked below it.
    """
    rows = scored.where(F.col(label).isNotNull())
    weights = {"_pos": F.when(F.col(label) == 1, 1).otherwise(0), "_neg": F.when(F.col(label) == 1, 0).otherwise(1)}
    ranked = running_totals(value_sums(rows, groups, score, weights), groups, score, list(weights))
    agg = ranked.groupBy(*groups).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + 0.5 * F.col("_neg"))).alias("_wins"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return agg.select(*groups, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def feature_auc(red: DataFrame, white: DataFrame) -> DataFrame:
    """Exact AUC of every measurement used alone as a high-quality score, per colour."""
    samples = wine_samples(red, white)
    return exact_auc(long_features(samples, ["is_red", "quality"]), ["feature", "is_red"], "value", "quality")


# Reference SQL (DuckDB).
_SQL_STACK = f"""
SELECT {', '.join(FEATURES)}, 1 AS is_red, quality FROM wine_red
UNION ALL SELECT {', '.join(FEATURES)}, 0 AS is_red, quality FROM wine_white
"""
_SQL_SAMPLES = f"SELECT * REPLACE (CAST(quality >= 7 AS INTEGER) AS quality) FROM ({_SQL_STACK})"
_SQL_LONG = f"""
SELECT * FROM (UNPIVOT ({_SQL_SAMPLES}) ON {', '.join(FEATURES)} INTO NAME feature VALUE value) WHERE value IS NOT NULL
"""

WINE_SAMPLES_SQL = _SQL_SAMPLES

QUALITY_HISTOGRAM_SQL = f"""
WITH s AS ({_SQL_STACK}), b AS (SELECT min(quality) AS lo, max(quality) AS hi FROM s)
SELECT CAST(g.q AS INTEGER) AS quality, (SELECT count(*) FROM s WHERE s.quality = g.q) AS samples
FROM b, generate_series(b.lo, b.hi) AS g(q)
"""

FEATURE_BOX_STATS_SQL = f"""
WITH l AS (SELECT feature, quality AS label, value FROM ({_SQL_LONG})),
q AS (SELECT feature, label, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.feature, f.label, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN l.value >= f.lo THEN l.value END) AS whisker_low,
       max(CASE WHEN l.value <= f.hi THEN l.value END) AS whisker_high,
       count(CASE WHEN l.value < f.lo OR l.value > f.hi THEN 1 END) AS outliers
FROM f JOIN l USING (feature, label) GROUP BY ALL
"""

MISSING_PROFILE_SQL = f"""
WITH s AS ({_SQL_SAMPLES})
SELECT column_name, missing > 0 AS any_missing, missing FROM (
  UNPIVOT (SELECT {', '.join(f"count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) AS {c}" for c in [*FEATURES, 'quality', 'is_red'])} FROM s)
  ON {', '.join([*FEATURES, 'quality', 'is_red'])} INTO NAME column_name VALUE missing)
"""

FEATURE_AUC_SQL = f"""
WITH l AS ({_SQL_LONG}),
p AS (SELECT feature, is_red, value FROM l WHERE quality = 1),
n AS (SELECT feature, is_red, value FROM l WHERE quality = 0),
c AS (SELECT feature, is_red, count(*) FILTER (WHERE quality = 1) AS positives, count(*) FILTER (WHERE quality = 0) AS negatives
      FROM l GROUP BY 1, 2),
w AS (SELECT p.feature, p.is_red, sum(CASE WHEN p.value > n.value THEN 1.0 WHEN p.value = n.value THEN 0.5 ELSE 0 END) AS wins
      FROM p JOIN n USING (feature, is_red) GROUP BY 1, 2)
SELECT c.feature, c.is_red, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN coalesce(w.wins, 0) / (c.positives * c.negatives) END AS auc
FROM c LEFT JOIN w USING (feature, is_red)
"""
