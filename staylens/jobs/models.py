"""Wine model jobs: split, forest, boosted trees, sweep, choice, batch scoring, end-to-end pipeline."""

from __future__ import annotations

import json
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.models import quality as q
from staylens.models.boosting import BoostedTrees, Settings
from staylens.operators.records import binarize, normalize_names, tagged_union
from staylens.plans.wine import FEATURES, HIGH_QUALITY_SCORE, wine_samples
from staylens.sources.files import read_csv_inferred, replace_path
from staylens.sources.tables import read_table
from staylens.workspace import is_complete, run_dir, run_name, shared_dir, subfolders

SWEEP_TRIALS = 96
SWEEP_PARALLELISM = 10


MODEL_JOB = "quality_model_choice"


def latest_model(spark: SparkSession) -> str | None:
    """The newest model saved by ``best_model`` (runs are named by UTC time), or None."""
    root = f"{shared_dir(spark)}/staylens/{MODEL_JOB}"
    # A run counts once its candidates table, written after the model, is complete; a cut-off run is passed over.
    runs = [r for r in subfolders(spark, root) if is_complete(spark, f"{root}/{r}/candidates")]
    return f"{root}/{max(runs)}/model" if runs else None


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return wine_samples(read_table(spark, data_dir, "wine_red"), read_table(spark, data_dir, "wine_white"))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.with_split(_samples(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wine rows with a seeded, repeatable train/test assignment."""
    return _split(spark, data_dir)


def _forest(split: DataFrame) -> PipelineModel:
    return q.forest_pipeline().fit(q.in_fixed_layout(q.fit_rows(split.where(F.col("split") == "train"))))


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wine row with the forest's probability of high quality."""
    split = _split(spark, data_dir)
    return q.score(_forest(split), split)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest feature importances, ranked."""
    model = _forest(_split(spark, data_dir))
    values = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(q.MODEL_FEATURES, values), key=lambda fv: (-fv[1], fv[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature STRING, importance DOUBLE, rank INT")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with early stopping on a validation part; rounds and AUCs."""
    split = _split(spark, data_dir)
    train, test = (q.fit_rows(split.where(F.col("split") == part)).drop("split") for part in ("train", "test"))
    model = q.fit_boosted(train)
    row = (len(model.trees), *(q.auc(q.score(model, rows), "probability") for rows in (train.where(q.validates(train.columns)), test)))
    return spark.createDataFrame([row], "rounds INT, validation_auc DOUBLE, test_auc DOUBLE")


def _sweep(split: DataFrame, trials: int) -> DataFrame:
    train = q.fit_rows(split.where(F.col("split") == "train")).drop("split")
    return q.run_sweep(train, q.draw_trials(trials), SWEEP_PARALLELISM)


def param_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """96 seeded random boosted-tree trials, ten at a time; the trial log is written and returned."""
    log = _sweep(_split(spark, data_dir), SWEEP_TRIALS)
    path = f"{run_dir(spark, 'param_sweep')}/trials"
    return replace_path(log, path).drop("rounds", "reg_alpha", "reg_lambda")


def choose_model(spark: SparkSession, split: DataFrame, trials: int = SWEEP_TRIALS) -> tuple[DataFrame, PipelineModel | BoostedTrees, DataFrame]:
    """Forest against the refitted best sweep trial on the test rows; returns (comparison, chosen, trial log)."""
    log = _sweep(split, trials)
    best = log.where("best").first().asDict()
    train, test = (q.fit_rows(split.where(F.col("split") == part)).drop("split") for part in ("train", "test"))
    settings = Settings(**{name: best[name] for name in ("max_depth", "learning_rate", "min_child_weight", "reg_alpha", "reg_lambda")})
    fits = {"forest": lambda: q.forest_pipeline().fit(q.in_fixed_layout(train)), "boosted": lambda: q.fit_boosted(train, settings, best["rounds"])}
    # Boosting up to a certain table size takes one core, so the forest is fitted meanwhile.
    with ThreadPool(len(fits)) as pool:
        models = dict(zip(fits, pool.map(inheritable_thread_target(spark)(lambda fit: fit()), fits.values()), strict=True))
    params = {"forest": {"num_trees": 10, "seed": q.SEED}, "boosted": {name: best[name] for name in ("trial", "rounds")} | vars(settings) | {"seed": q.SEED}}
    found = {name: q.auc(q.score(model, test), "probability") for name, model in models.items()}
    chosen = "forest" if found["forest"] >= found["boosted"] else "boosted"
    rows = [(name, found[name], name == chosen, json.dumps(params[name])) for name in models]
    return spark.createDataFrame(rows, "model STRING, test_auc DOUBLE, chosen BOOLEAN, params STRING"), models[chosen], log


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forest and tuned boosted trees on the test rows; save the chosen model for batch scoring."""
    comparison, chosen, log = choose_model(spark, _split(spark, data_dir))
    work = run_dir(spark, MODEL_JOB)
    q.save_model(spark, chosen, f"{work}/model")
    log.write.parquet(f"{work}/trials")
    # Written last: a run whose candidates table is complete has a complete model.
    comparison.write.parquet(f"{work}/candidates")
    return spark.read.parquet(f"{work}/candidates").select("model", "test_auc", "chosen")


def score_table(spark: SparkSession, samples: DataFrame, model_path: str, out_path: str) -> DataFrame:
    """Load a saved model, check the input columns, write ``samples`` plus ``prediction`` to ``out_path``."""
    q.check_features(samples)
    model = q.load_model(spark, model_path)
    scored = q.score(model, samples, "prediction")
    return replace_path(scored, out_path)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every wine row with the saved chosen model (choosing one first if none is saved)."""
    path = latest_model(spark)
    if path is None:
        best_model(spark, data_dir)
        path = latest_model(spark)
    return score_table(spark, _samples(spark, data_dir), path, f"{run_dir(spark, 'batch_score')}/scored")


def read_wine_files(spark: SparkSession, red_path: str, white_path: str) -> DataFrame:
    """Red and white ``;``-separated files with headers and inferred types, merged and labelled."""
    parts = [
        (normalize_names(read_csv_inferred(spark, red_path, sep=";")), {"is_red": 1}),
        (normalize_names(read_csv_inferred(spark, white_path, sep=";")), {"is_red": 0}),
    ]
    merged = tagged_union(parts)
    return merged.select(
        *[F.col(c).cast("double") for c in FEATURES],
        F.col("is_red").cast("int"),
        binarize(F.col("quality"), HIGH_QUALITY_SCORE).alias("quality"),
    )


def quality_model(spark: SparkSession, red_path: str, white_path: str, work_dir: str, trials: int = SWEEP_TRIALS) -> DataFrame:
    """End to end: read files, label, split, fit and tune, keep the better model, score the table.

    Each run writes its trial log, candidates (parameters and test AUC) and
    chosen model to a new folder under ``work_dir``; the model is reloaded
    from there before scoring. The scores replace those of the run before at
    ``work_dir/scored`` (see ``read_replaced``), also in another process.
    """
    run = f"{work_dir}/{run_name()}"
    split = q.with_split(read_wine_files(spark, red_path, white_path))
    comparison, chosen, log = choose_model(spark, split, trials)
    log.write.parquet(f"{run}/trials")
    comparison.write.parquet(f"{run}/candidates")
    q.save_model(spark, chosen, f"{run}/model")
    scored = q.score(q.load_model(spark, f"{run}/model"), split.drop("split"), "prediction")
    return replace_path(scored, f"{work_dir}/scored")
