"""Boosted trees against a plain version, and the same trees from one task and from many."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from staylens.models import boosting
from staylens.models.boosting import UNIT, BoostedTrees, Settings, TaskRows, Tree, boost, exact_auc


def plain_tree(bins, label, margin, settings, depth=0):
    """Values that one tree adds to every row, from trying every cut on every set of rows."""
    gradient = [round((1 / (1 + np.exp(-m)) - y) * UNIT) / UNIT for m, y in zip(margin, label)]
    curvature = [round(1 / (1 + np.exp(-m)) * (1 - 1 / (1 + np.exp(-m))) * UNIT) / UNIT for m in margin]

    def score(rows):
        g, h = sum(gradient[i] for i in rows), sum(curvature[i] for i in rows)
        pull = np.sign(g) * max(abs(g) - settings.reg_alpha, 0)
        return pull**2 / (h + settings.reg_lambda), -settings.learning_rate * pull / (h + settings.reg_lambda), h

    def grown(rows, depth):
        whole, value, _ = score(rows)
        best = (1e-9, None)
        for feature in range(bins.shape[1]) if depth < settings.max_depth else ():
            for cut in range(bins.max()):
                sides = [i for i in rows if bins[i, feature] <= cut], [i for i in rows if bins[i, feature] > cut]
                (a, _, ha), (b, _, hb) = map(score, sides)
                if min(ha, hb) >= settings.min_child_weight and a + b - whole > best[0] + 1e-9:
                    best = a + b - whole, sides
        return {i: value for i in rows} if best[1] is None else grown(best[1][0], depth + 1) | grown(best[1][1], depth + 1)

    found = grown(range(len(label)), 0)
    return np.array([found[i] for i in range(len(label))])


@pytest.mark.parametrize("settings", [Settings(3, 0.3, 0.5, 0.1, 0.2), Settings(6, 1.0, 0.01, 0.0, 1.0)])
def test_trees_equal_a_plain_version(settings):
    random = np.random.default_rng(2)
    bins = random.integers(0, 6, (80, 3)).astype(np.int32)
    label = (bins[:, 0] + random.integers(0, 4, 80) > 4).astype(float)
    margin = np.zeros(80)
    for tree in boost(TaskRows(bins, label, np.zeros(80, bool), 6), settings, 3, None):
        expected = plain_tree(bins, label, margin, settings)
        assert np.allclose(tree.value[tree.leaf(bins)], expected)
        margin += expected


def test_only_the_lighter_child_of_nodes_that_can_split_is_summed():
    class Counted(TaskRows):
        asked = 0

        def sums(self, tree, nodes):
            self.asked += len(nodes)
            return super().sums(tree, nodes)

    random = np.random.default_rng(3)
    bins = random.integers(0, 64, (2000, 4)).astype(np.int32)
    rows = Counted(bins, random.integers(0, 2, 2000).astype(float), np.zeros(2000, bool))
    (tree,) = boost(rows, Settings(20, 0.1, 1.0), 1, None)
    assert len(tree.left) > 100 and rows.asked <= len(tree.left) / 2


class Losses:
    """Rows that only know how the validation loss goes on."""

    def __init__(self, losses):
        self.losses, self.round = losses, 0

    def begin(self):
        self.round += 1
        return self.losses[self.round - 1]

    def sums(self, tree, nodes):
        return np.zeros((len(nodes), 1, 2, 2))

    def add(self, tree: Tree):
        pass


def test_fits_wait_for_a_better_loss_and_never_start_again():
    # Made up: a loss that rises after the first tree, is lowest after the 40th and would fall again too late.
    rows = Losses([0.7, 0.6] + [0.65] * 38 + [0.5] + [0.8] * 50 + [0.1] * 900)
    assert len(boost(rows, Settings(), 1000)) == 40 and rows.round == 91
    assert len(boost(Losses([1 / n for n in range(1, 99)]), Settings(), 20)) == 20
    assert len(boost(Losses([0.5] * 99), Settings(), 20, None)) == 20


def test_large_nodes_are_summed_like_small_ones():
    random = np.random.default_rng(4)
    bins, label = random.integers(0, 8, (3000, 5)), random.integers(0, 2, 3000).astype(float)
    rows = TaskRows(bins, label, np.zeros(3000, bool), 8)
    rows.begin()
    sums = rows.sums(Tree(), np.zeros(1, np.int64))
    for feature in range(5):
        for part, slope in enumerate(rows.slopes):
            assert np.array_equal(sums[0, feature, :, part], [slope[bins[:, feature] == b].sum() for b in range(8)])


def test_models_are_saved_and_loaded_a_few_trees_at_a_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_WRITE", 2)
    trees = [Tree(value=np.array([float(i)])) for i in range(11)]
    BoostedTrees(["alcohol"], [np.array([9.5])], trees).save(spark, f"{scratch}/model")
    files = spark.read.parquet(f"{scratch}/model/trees").groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in files) <= 2
    assert [tree.value[0] for tree in BoostedTrees.load(spark, f"{scratch}/model").trees] == list(range(11))


def test_auc_counts_pairs():
    random = np.random.default_rng(1)
    label, score = random.integers(0, 2, 60), random.integers(0, 9, 60)
    pairs = [(a > b) + (a == b) / 2 for a in score[label == 1] for b in score[label == 0]]
    assert np.isclose(exact_auc(label, score), np.mean(pairs)) and exact_auc(np.ones(3), np.ones(3)) == 0.5
