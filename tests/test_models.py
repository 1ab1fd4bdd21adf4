"""Model properties: split, forest scores, importances, early stopping, reload, input checks."""

from __future__ import annotations

import pytest

from staylens.jobs import models as jobs
from staylens.sources.files import read_replaced


def test_feature_importance_laws(spark, sf001):
    rows = jobs.feature_importance(spark, sf001).collect()
    assert len(rows) == 12
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in rows)
    assert {r.feature: r.rank for r in rows}["alcohol"] <= 3


def test_a_second_model_run_replaces_the_scores(spark, sf001, scratch):
    for colour in ("red", "white"):
        table = spark.read.parquet(f"{sf001}/wine_{colour}.parquet")
        table.write.option("header", True).option("sep", ";").csv(f"{scratch}/{colour}")
    for _ in range(2):
        scored = jobs.quality_model(spark, f"{scratch}/red", f"{scratch}/white", f"{scratch}/work", trials=3)
        assert scored.where("prediction BETWEEN 0 AND 1").count() > 0
        assert read_replaced(spark, f"{scratch}/work/scored").exceptAll(scored).count() == 0


def test_forest_is_repeatable(spark, sf001):
    a = jobs.forest_scores(spark, sf001)
    b = jobs.forest_scores(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
