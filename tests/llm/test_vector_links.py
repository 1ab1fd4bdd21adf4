"""Links between embeddings against comparing all of them."""

from __future__ import annotations

import numpy as np

from staylens.llm.vector_graph import build, widen
from staylens.llm.vector_links import linked_vectors

SCHEMA = "vec_id long, embedding array<double>, node int, row string"


def plain_links(rows, threshold):
    """Rows of (vec_id, n_links, component_id) from all pairs."""
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    linked = np.eye(len(rows), dtype=bool)
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if usable[i] and usable[j] and len(a) == len(b):
                a1, b1 = np.array(a) / np.abs(a).max(), np.array(b) / np.abs(b).max()
                linked[i, j] = linked[j, i] = a1 @ b1 / np.sqrt((a1 @ a1) * (b1 @ b1)) >= threshold
    reach = linked.copy()
    while (wider := reach @ reach).sum() > reach.sum():
        reach = wider
    smallest = lambda row: min((rows[j][0] for j in np.flatnonzero(row) if rows[j][0] is not None), default=None)
    return sorted(((rows[i][0], int(linked[i].sum()) - 1, smallest(reach[i])) for i in range(len(rows))), key=str)


def test_copies_chains_and_odd_rows(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((30, 12))
    near = [base[i % 3] + random.standard_normal(12) * (0.02 if i % 2 else 0.25) for i in range(150)]
    turn = [[float(np.cos(i / 4)), float(np.sin(i / 4))] + [0.0] * 10 for i in range(12)]  # each linked with its neighbours only
    vectors = [*base.tolist(), *(v.tolist() for v in near), *turn, [1e-200] * 12, [3e200] * 12]
    # Made up: what can't be compared, other lengths, and repeated rows and ids.
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0], [2.0], [-2.0], vectors[0], vectors[0]]
    rows = list(enumerate([*vectors, *odd])) + [(0, vectors[0]), (None, vectors[1])]
    order = random.permutation(len(rows))
    frame = spark.createDataFrame([(*rows[i], 1, "x") for i in order.tolist()], SCHEMA)
    found = linked_vectors(frame, shard_rows=50, recall=1.0).collect()
    assert sorted((tuple(row) for row in found), key=str) == plain_links(rows, 0.95)


def test_no_rows(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_searches_widen_until_they_find_enough():
    vectors = np.random.default_rng(4).standard_normal((3000, 48)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph, _, node_of = build(vectors, 0.98)
    graph.beam = 1
    assert widen(graph, vectors, 0.9, 0.99) >= 0.99 and graph.beam > 1
    ids, _ = graph.search(vectors, graph.beam)
    assert (ids == node_of[:, None]).any(axis=1).mean() > 0.98
