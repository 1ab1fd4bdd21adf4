"""Boosted trees for the logistic loss over binned features.

Feature values are put into bins once. A tree then grows level by level from
one histogram per level: the sums of gradients and curvatures per node,
feature and bin. The next tree goes on from the margins (log-odds) that the
trees so far have given to every row, so no round is ever fitted twice.

The same code runs on two kinds of rows. ``TaskRows`` are arrays in one
process, for tables that one task can hold and for the trials of a search.
``SharedRows`` stay in a DataFrame. There the histograms of large nodes are
aggregates over all of it, and small nodes are grown on in tasks. Sums are of whole numbers and so don't depend on the order of the
rows: both kinds give the same trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.workspace import materialize

BINS = 64
# Gradients and curvatures are rounded to this fraction, which keeps their sums exact up to 8 billion rows.
UNIT = 1 << 20
# Rows up to which a fit runs in one task. They take about 50 bytes each there.
TASK_ROWS = 500_000
# Trees after which the margins of a DataFrame's rows are written; in between they are only kept in memory.
# A model is saved and loaded by so many trees at a time, too.
TREES_PER_WRITE = 10
# Nodes of a level that one aggregate over a DataFrame covers, so that its result stays small.
NODES_PER_PASS = 512
# Nodes whose cuts are compared at once.
NODES_AT_ONCE = 16


TREES = "round long, feature array<int>, cut array<int>, left array<int>, value array<double>"


@dataclass(frozen=True)
class Settings:
    """Of one fit: tree depth, share of each tree that counts, least curvature in a node, and penalties on the leaves."""

    max_depth: int = 5
    learning_rate: float = 0.1
    min_child_weight: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]`` for places that are known to be inside; not checking each of them takes half the time."""
    return values.take(places, mode="wrap")


@dataclass
class Tree:
    """Nodes in the order in which they were made: a row goes to ``left`` if its bin is at most ``cut``, else to the next one."""

    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    left: np.ndarray = field(default_factory=lambda: np.full(1, -1, np.int32))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def descend(self, bins: np.ndarray, node: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Move those of ``rows`` that are not at a leaf one step down in ``node``; returns them."""
        own = pick(node, rows)
        left = pick(self.left, own)
        inner = np.flatnonzero(left >= 0)
        if len(inner) < len(rows):
            rows, own, left = pick(rows, inner), pick(own, inner), pick(left, inner)
        place = rows * bins.shape[1]
        place += pick(self.feature, own)
        left += pick(bins.ravel(), place) > pick(self.cut, own)
        node[rows] = left
        return rows

    def leaf(self, bins: np.ndarray) -> np.ndarray:
        node, moving = np.zeros(len(bins), np.intp), np.arange(len(bins))
        while len(moving):
            moving = self.descend(bins, node, moving)
        return node


def slopes(label: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the loss of every row, as whole numbers."""
    chance = 1 / (1 + np.exp(-margin))
    return np.rint((chance - label) * UNIT), np.rint(chance * (1 - chance) * UNIT)


def log_loss(label: np.ndarray, margin: np.ndarray) -> float:
    return float((np.logaddexp(0, margin) - label * margin).sum())


def histogram(columns: np.ndarray, rows: np.ndarray, node: np.ndarray, nodes: np.ndarray, n_bins: int, *slopes: np.ndarray) -> np.ndarray:
    """Sums per (node, feature, bin, gradient or curvature) over those of ``rows`` that are at one of ``nodes``.

    ``columns`` holds the bins of every feature one after the other.
    """
    own = pick(node, rows)
    place = np.full(max(own.max(initial=0), nodes.max(initial=0)) + 1, -1)
    place[nodes] = np.arange(len(nodes)) * n_bins
    first = pick(place, own)
    inside = np.flatnonzero(first >= 0)
    rows, first = pick(rows, inside), pick(first, inside)
    slopes = [pick(slope, rows) for slope in slopes]
    sums = np.empty((2, len(nodes), len(columns), n_bins))
    for feature, column in enumerate(columns):
        cells = first + pick(column, rows)
        for part, slope in enumerate(slopes):
            sums[part, :, feature] = np.bincount(cells, slope, len(nodes) * n_bins).reshape(-1, n_bins)
    return np.moveaxis(sums, 0, 3)


class TaskRows:
    """Rows held in one process; ``held`` marks the validation rows."""

    def __init__(self, bins: np.ndarray, label: np.ndarray, held: np.ndarray, n_bins: int = BINS):
        self.n_bins, self.features = n_bins, bins.shape[1]
        bins = bins.astype(np.uint8)
        self.bins, self.label, self.margin = bins[~held], label[~held], np.zeros((~held).sum())
        self.columns = np.ascontiguousarray(self.bins.T)
        # Of two features each: a number for every pair of bins. The last one of an odd number is paired with nothing.
        self.pairs = self.columns[::2] * np.uint16(n_bins)
        self.pairs[: self.features // 2] += self.columns[1::2]
        self.held_bins, self.held_label, self.held_margin = bins[held], label[held], np.zeros(held.sum())

    def begin(self) -> float:
        """Start a tree; returns the mean loss of the validation rows so far."""
        self.node, self.moving = np.zeros(len(self.bins), np.intp), np.arange(len(self.bins))
        self.slopes = slopes(self.label, self.margin)
        return log_loss(self.held_label, self.held_margin) / max(len(self.held_label), 1)

    def sums(self, tree: Tree, nodes: np.ndarray) -> np.ndarray:
        if len(tree.left) > 1:
            self.moving = tree.descend(self.bins, self.node, self.moving)
        if len(self.moving) < 2 * self.n_bins**2 * len(nodes):
            return histogram(self.columns, self.moving, self.node, nodes, self.n_bins, *self.slopes)
        # Large nodes have more rows than pairs of bins, so it is faster to sum the rows per pair and then the pairs per bin.
        pairs = np.moveaxis(histogram(self.pairs, self.moving, self.node, nodes, self.n_bins**2, *self.slopes), 3, 0)
        pairs = pairs.reshape(*pairs.shape[:3], self.n_bins, self.n_bins)
        sums = np.stack([pairs.sum(axis=4), pairs.sum(axis=3)], axis=3).reshape(2, len(nodes), -1, self.n_bins)
        return np.moveaxis(sums[:, :, : self.features], 0, 3)

    def small(self, nodes: np.ndarray) -> np.ndarray:
        """Which nodes are better grown on by ``finish``; none here."""
        return np.zeros(len(nodes), bool)

    def add(self, tree: Tree) -> None:
        tree.descend(self.bins, self.node, self.moving)
        self.margin += tree.value[self.node]
        self.held_margin += tree.value[tree.leaf(self.held_bins)]


class SharedRows:
    """Rows of a DataFrame (bins array<int>, label double, held boolean), kept in blocks together with their margins.

    A histogram is one aggregate over all blocks. Only nodes with more than
    ``part_rows`` rows need one: below them, a task takes all rows of a node
    and grows the rest of the tree there.
    """

    def __init__(self, rows: DataFrame, features: int, part_rows: int = TASK_ROWS, n_bins: int = BINS):
        self.n_bins, self.features, self.part_rows = n_bins, features, part_rows

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    bins, label, held = arrays_of(batch)
                    for kind in np.unique(held):
                        own = held == kind
                        yield block(bool(kind), bins[own].astype(np.uint8), label[own], np.zeros(own.sum()))

        self.rows, self.cached, self.unwritten = materialize(rows.mapInArrow(packed, BLOCKS)), [], 0
        self.held_rows = self.totals(lambda bins, label, margin: np.array([len(label)]), 1, True)[0]

    def begin(self) -> float:
        if not self.held_rows:
            return 0.0
        loss = self.totals(lambda bins, label, margin: np.rint([log_loss(label, margin) * UNIT]), 1, True)
        return loss[0] / UNIT / self.held_rows

    def totals(self, work: Callable[..., np.ndarray], size: int, held: bool = False) -> np.ndarray:
        """Sum the ``size`` whole numbers that ``work`` returns for every block of validation rows, or of the others."""
        features = self.features

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(size)
            for _, *rows in blocks(batches, features):
                found += work(*rows)
            cell = np.flatnonzero(found)
            yield pa.record_batch([cell, found[cell].astype(np.int64)], ["cell", "total"])

        sums = self.rows.where(F.col("held") == held).mapInArrow(partial, "cell long, total long").groupBy("cell").agg(F.sum("total"))
        cell, total = (column.to_numpy() for column in sums.toArrow().columns)
        result = np.zeros(size)
        result[cell] = total
        return result

    def sums(self, tree: Tree, nodes: np.ndarray) -> np.ndarray:
        n_bins, found = self.n_bins, []
        for start in range(0, len(nodes), NODES_PER_PASS):
            some = nodes[start : start + NODES_PER_PASS]

            def work(bins: np.ndarray, label: np.ndarray, margin: np.ndarray, some: np.ndarray = some) -> np.ndarray:
                node = tree.leaf(bins)
                sums = histogram(np.ascontiguousarray(bins.T), np.arange(len(bins)), node, some, n_bins, *slopes(label, margin))
                return np.append(sums.ravel(), np.bincount(node, minlength=len(tree.left)))

            size = len(some) * self.features * n_bins * 2
            totals = self.totals(work, size + len(tree.left))
            self.node_rows = totals[size:]
            found.append(totals[:size].reshape(len(some), self.features, n_bins, 2))
        return np.concatenate(found)

    def small(self, nodes: np.ndarray) -> np.ndarray:
        return self.node_rows[nodes] <= self.part_rows

    def finish(self, tree: Tree, depths: dict[int, int], settings: Settings) -> Tree:
        """Grow the leaves in ``depths`` by up to so many levels, each in a task that holds its rows."""
        features, n_bins = self.features, self.n_bins

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, *rows in blocks(batches, features):
                node = tree.leaf(rows[0])
                for leaf in np.intersect1d(node, list(depths)):
                    own = node == leaf
                    yield pa.record_batch([pa.array([leaf], pa.int64()), *block(False, *(part[own] for part in rows)).columns], ["leaf", *BLOCK_FIELDS])

        def grown(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
            parts = [rows for _, *rows in blocks(table.drop_columns("leaf").to_batches(), features)]
            bins, label, margin = (np.concatenate(part) for part in zip(*parts, strict=True))
            rows = TaskRows(bins, label, np.zeros(len(label), bool), n_bins)
            rows.margin = margin
            rows.begin()
            below = grow(rows, replace(settings, max_depth=depths[key[0].as_py()]))
            return pa.Table.from_pylist([{"round": key[0].as_py(), **vars(below)}])

        leaves = self.rows.where("not held").mapInArrow(dealt, f"leaf long, {BLOCKS}").groupBy("leaf").applyInArrow(grown, TREES)
        return grafted(tree, read_trees(leaves))

    def add(self, tree: Tree) -> None:
        features = self.features

        def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for held, bins, label, margin in blocks(batches, features):
                yield block(held, bins, label, margin + tree.value[tree.leaf(bins)])

        rows, self.unwritten = self.rows.mapInArrow(moved, BLOCKS), self.unwritten + 1
        if self.unwritten == TREES_PER_WRITE:
            self.rows, self.unwritten = materialize(rows), 0
        else:
            self.rows = rows.persist()
            self.cached.append(self.rows)
        # The margins before the last ones were only needed to make those.
        while len(self.cached) > (2 if self.unwritten else 0):
            self.cached.pop(0).unpersist()

    def close(self) -> None:
        """Let go of the margins that are kept in memory."""
        for rows in self.cached:
            rows.unpersist()


BLOCK_FIELDS = ["held", "bins", "label", "margin"]
BLOCKS = "held boolean, bins binary, label binary, margin binary"


def block(held: bool, *arrays: np.ndarray) -> pa.RecordBatch:
    """One row with the bins, labels and margins of many rows, which are all validation rows or all not."""
    return pa.record_batch([pa.array([held]), *(pa.array([part.tobytes()], pa.binary()) for part in arrays)], BLOCK_FIELDS)


def blocks(batches: Iterable[pa.RecordBatch], features: int) -> Iterator[tuple]:
    """(held, bins, label, margin) of every ``block``."""
    for batch in batches:
        for held, bins, label, margin in zip(*batch.columns, strict=True):
            yield held.as_py(), np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, features), *(np.frombuffer(part.as_buffer()) for part in (label, margin))


def grafted(tree: Tree, below: dict[int, Tree]) -> Tree:
    """``tree`` with the trees ``below`` its leaves, its nodes in the order in which one task would have made them."""
    parts, start = [tree], len(tree.left)
    roots = np.arange(start)
    for leaf, part in below.items():
        roots[leaf] = start
        parts.append(replace(part, left=np.where(part.left >= 0, part.left + start, -1)))
        start += len(part.left)
    feature, cut, left, value = (np.concatenate([vars(part)[name] for part in parts]) for name in vars(tree))
    level, order, ends, made = roots[:1], [], [], 1
    while len(level):
        inner = left[level] >= 0
        order.append(level)
        ends.append(np.where(inner, made + 2 * (np.cumsum(inner) - 1), -1))
        made += 2 * inner.sum()
        level = np.stack([left[level[inner]], left[level[inner]] + 1], axis=1).ravel()
        level = np.where(level < len(roots), roots[np.minimum(level, len(roots) - 1)], level)
    order = np.concatenate(order)
    return Tree(feature[order], cut[order], np.concatenate(ends).astype(np.int32), value[order])


def arrays_of(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bins of a batch as a matrix, and its other columns as arrays."""
    bins = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
    return bins, *(column.to_numpy(zero_copy_only=False) for column in batch.columns[1:])


def shrunk(gradient: np.ndarray, alpha: float) -> np.ndarray:
    return np.sign(gradient) * np.maximum(np.abs(gradient) - alpha, 0)


def best_cuts(sums: np.ndarray, nodes: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain and place (feature * bins + bin) of the best cut of each of ``nodes``, and the sums to the left of it and of the whole node.

    ``sums`` are running totals over the bins, per (gradient or curvature, node, feature, bin).
    """
    # In the unit of the sums, so that these need no division.
    alpha, penalty, least = (UNIT * part for part in (settings.reg_alpha, settings.reg_lambda + 1e-12, settings.min_child_weight))

    def worth(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Four times the worth: adding the size of a number to it doubles it or, below zero, leaves nothing."""
        pull = np.abs(gradient)
        pull -= alpha
        pull += np.abs(pull)
        pull *= pull
        pull /= curvature + penalty
        return pull

    found = []
    # A few nodes at a time, which the processor's cache can hold.
    for start in range(0, len(nodes), NODES_AT_ONCE):
        left = sums.take(nodes[start : start + NODES_AT_ONCE], axis=1)
        whole = left[:, :, :1, -1:]
        right = whole - left
        gain = worth(*left)
        gain += worth(*right)
        gain -= worth(*whole)
        gain *= np.minimum(left[1], right[1]) >= least
        gain = gain.reshape(len(gain), -1)
        best, own = gain.argmax(axis=1), np.arange(len(gain))
        at = left.reshape(2, len(gain), -1)[:, own, best]
        found.append((gain[own, best] / (4 * UNIT), best, np.concatenate([at, whole[:, :, 0, 0]]).T / UNIT))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def grow(rows: TaskRows | SharedRows, settings: Settings) -> Tree:
    """One more tree. Of equally good cuts the first feature's lowest one is taken.

    Only nodes that are heavy enough for two children are looked at. Of two
    children the lighter one is summed over its rows, and the other one has
    what is left of their parent's sums. The children of nodes that ``rows``
    calls small are left to its ``finish``.
    """
    tree, nodes, order, depths = Tree(), np.zeros(1, np.int64), np.zeros(1, np.int64), {}
    running = lambda sums: np.moveaxis(sums, 3, 0).cumsum(axis=3)
    leaf = lambda sums: -settings.learning_rate * shrunk(sums[..., 0], settings.reg_alpha) / (sums[..., 1] + settings.reg_lambda + 1e-12)
    for depth in range(settings.max_depth):
        if depth == 0:
            sums = running(rows.sums(tree, nodes))
            tree.value[0] = leaf(sums[:, 0, 0, -1] / UNIT)
        else:
            light = running(rows.sums(tree, first + lighter))
            sums = np.concatenate([light, np.subtract(parents, light, out=parents)], axis=1)
        gain, best, split_sums = best_cuts(sums, order, settings)
        split = np.flatnonzero(gain > 1e-9)
        if not len(split):
            break
        own, made = nodes[split], len(tree.left)
        tree.feature[own], tree.cut[own] = np.divmod(best[split], sums.shape[3])
        first = made + 2 * np.arange(len(split))
        tree.left[own] = first
        left, whole = split_sums[split, :2], split_sums[split, 2:]
        children = np.stack([left, whole - left], axis=1)
        tree.feature, tree.cut = (np.append(part, np.zeros(2 * len(split), np.int32)) for part in (tree.feature, tree.cut))
        tree.left, tree.value = np.append(tree.left, np.full(2 * len(split), -1, np.int32)), np.append(tree.value, leaf(children).ravel())

        heavy = children[..., 1] >= 2 * settings.min_child_weight
        small, levels = rows.small(own), settings.max_depth - depth - 1
        if levels:
            depths |= dict.fromkeys((first[small, None] + [0, 1])[heavy[small]].tolist(), levels)
        going = heavy.any(axis=1) & ~small
        if not going.any():
            break
        first, heavy, parents = first[going], heavy[going], sums.take(order[split[going]], axis=1)
        lighter = children[going, :, 1].argmin(axis=1)
        # Places of the heavy children among the lighter ones followed by the others.
        pair, side = np.nonzero(heavy)
        nodes, order = first[pair] + side, pair + len(first) * (side != lighter[pair])
    return rows.finish(tree, depths, settings) if depths else tree


def boost(rows: TaskRows | SharedRows, settings: Settings, max_rounds: int, patience: int | None = 50) -> list[Tree]:
    """Trees up to the round with the lowest validation loss.

    Stops once ``patience`` rounds pass without a lower one. Without
    ``patience`` exactly ``max_rounds`` trees are grown.
    """
    trees, best, keep = [], math.inf, 0
    for _ in range(max_rounds):
        loss = rows.begin()
        if patience is not None and trees:
            if loss < best:
                best, keep = loss, len(trees)
            elif len(trees) - keep >= patience:
                return trees[:keep]
        trees.append(grow(rows, settings))
        rows.add(trees[-1])
    if patience is not None and rows.begin() < best:
        keep = len(trees)
    return trees if patience is None else trees[: max(keep, 1)]


@dataclass
class BoostedTrees:
    """A fitted model: the upper bounds of the bins of every feature, and the trees."""

    features: list[str]
    cuts: list[np.ndarray]
    trees: list[Tree]

    def probability(self) -> Column:
        """Chance of label 1 from the feature columns; NULL features count as the lowest value."""

        @F.arrow_udf("double")
        def chance(*columns: pa.Array) -> pa.Array:
            bins = binned(columns, self.cuts)
            margin = np.zeros(len(bins))
            for tree in self.trees:
                margin += tree.value[tree.leaf(bins)]
            return pa.array(1 / (1 + np.exp(-margin)))

        return chance(*[F.col(name).cast("double") for name in self.features])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the new folder ``path``."""
        # A few trees at a time and without a Python object per number, because trees of large tables have very many nodes.
        for start in range(0, len(self.trees), TREES_PER_WRITE):
            some = self.trees[start : start + TREES_PER_WRITE]
            columns = {"round": pa.array(range(start, start + len(some)), pa.int64())} | {name: pa.array([vars(tree)[name] for tree in some]) for name in vars(some[0])}
            spark.createDataFrame(pa.table(columns), TREES).coalesce(1).write.mode("append").parquet(f"{path}/trees")
        cuts = [(i, name, bounds.tolist()) for i, (name, bounds) in enumerate(zip(self.features, self.cuts, strict=True))]
        spark.createDataFrame(cuts, "place int, feature string, cuts array<double>").write.parquet(f"{path}/features")

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        features = sorted(spark.read.parquet(f"{path}/features").collect())
        rows = spark.read.parquet(f"{path}/trees")
        some = [read_trees(rows.where(F.col("round").between(start, start + TREES_PER_WRITE - 1))) for start in range(0, rows.count(), TREES_PER_WRITE)]
        return BoostedTrees(
            [row["feature"] for row in features],
            [np.array(row["cuts"], np.float64) for row in features],
            [tree for part in some for tree in part.values()],
        )


def read_trees(rows: DataFrame) -> dict[int, Tree]:
    """Trees by their ascending number, from rows in the layout ``TREES``."""
    found = {}
    for batch in rows.toArrow().to_batches():
        for number, *parts in zip(*batch.columns, strict=True):
            found[number.as_py()] = Tree(*(part.values.to_numpy() for part in parts))
    return dict(sorted(found.items()))


def cut_points(rows: DataFrame, features: Sequence[str], n_bins: int = BINS) -> list[np.ndarray]:
    """Upper bounds of up to ``n_bins`` bins per feature that hold about as many rows each; the last bin has none."""
    shares = [i / n_bins for i in range(1, n_bins)]
    found = rows.agg(*[F.percentile_approx(F.col(name).cast("double"), shares, 100 * n_bins).alias(name) for name in features]).first()
    return [np.unique(np.array(found[name] or [], np.float64)) for name in features]


def binned(columns: Sequence[pa.Array], cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Bin of every value, a row per row and a column per feature."""
    return np.stack([np.searchsorted(bounds, column.to_numpy(zero_copy_only=False), side="left") for column, bounds in zip(columns, cuts, strict=True)], axis=1).astype(np.int32)


def with_bins(rows: DataFrame, features: Sequence[str], cuts: Sequence[np.ndarray], label: str, held: Column) -> DataFrame:
    """(bins, label, held) of every row: a bin per feature, 1.0 or 0.0, and whether it only validates."""

    @F.arrow_udf("array<int>")
    def bins(*columns: pa.Array) -> pa.Array:
        found = binned(columns, cuts)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], np.int32), pa.array(found.ravel()))

    return rows.select(bins(*[F.col(name).cast("double") for name in features]).alias("bins"), F.col(label).cast("double").alias("label"), held.alias("held"))


def exact_auc(label: np.ndarray, score: np.ndarray) -> float:
    """Share of (1, 0) pairs of rows that the score puts in order, equal scores counting one half; 0.5 without such pairs."""
    _, place, counts = np.unique(score, return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - (counts - 1) / 2)[place]
    ones = label.sum()
    zeros = len(label) - ones
    return float((rank[label == 1].sum() - ones * (ones + 1) / 2) / (ones * zeros)) if ones and zeros else 0.5


def fit(rows: DataFrame, settings: Settings, features: int, max_rounds: int, patience: int | None = 50, task_rows: int = TASK_ROWS) -> list[Tree]:
    """``boost`` over binned ``rows`` (see ``with_bins``): in one task up to ``task_rows`` rows, else over all tasks until the nodes have no more than that.

    Both ways give the same trees.
    """
    total = rows.count()
    if total > task_rows:
        # In as many partitions as there are cores, or more where these would get too large.
        parts = max(rows.sparkSession.sparkContext.defaultParallelism, total // TASK_ROWS)
        shared = SharedRows(rows.repartition(parts), features, task_rows)
        try:
            return boost(shared, settings, max_rounds, patience)
        finally:
            shared.close()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [arrays_of(batch) for batch in batches if len(batch)]
        if parts:
            bins, label, held = (np.concatenate(part) for part in zip(*parts, strict=True))
            trees = boost(TaskRows(bins, label, held), settings, max_rounds, patience)
            yield pa.RecordBatch.from_pylist([{"round": i, **vars(tree)} for i, tree in enumerate(trees)])

    return list(read_trees(rows.repartition(1).mapInArrow(whole, TREES)).values())


def run_trials(rows: DataFrame, trials: Sequence[Settings], max_rounds: int, patience: int, parallelism: int) -> list[tuple[int, float]]:
    """Rounds kept and validation AUC of every trial; each is fitted within one task, ``parallelism`` tasks at once.

    The binned ``rows`` are sent to every task, so the caller has to bound their number.
    """
    spark = rows.sparkSession
    given = rows.toArrow().combine_chunks().to_batches()
    bins, label, held = arrays_of(given[0]) if given else (np.zeros((0, 1), np.int32), np.zeros(0), np.zeros(0, bool))
    sent = spark.sparkContext.broadcast((bins.astype(np.uint8), label, held))

    def outcome(trial: Settings) -> tuple[int, float]:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _ in batches:
                own = TaskRows(*sent.value)
                trees = boost(own, trial, max_rounds, patience)
                margin = sum(tree.value[tree.leaf(own.held_bins)] for tree in trees)
                yield pa.RecordBatch.from_pydict({"rounds": [len(trees)], "auc": [exact_auc(own.held_label, margin)]})

        return tuple(spark.range(0, 1, 1, 1).mapInArrow(work, "rounds long, auc double").first())

    # Every trial is a job of its own, which starts as soon as another one ends. Low learning rates need the most rounds and go first.
    order = sorted(range(len(trials)), key=lambda i: trials[i].learning_rate)
    with ThreadPool(min(parallelism, len(trials))) as pool:
        found = dict(zip(order, pool.map(inheritable_thread_target(spark)(outcome), [trials[i] for i in order], chunksize=1), strict=True))
    sent.unpersist()
    return [found[i] for i in range(len(trials))]
