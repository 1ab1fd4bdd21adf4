"""Hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Nodes come in the order of their levels, highest first, so the nodes of a
level are always the first ones. Vectors so close to a node that any two of
them must be within the threshold join that node instead of becoming nodes.
"""

from __future__ import annotations

import numpy as np

LINKS = 24
# Places beside the links for nodes that were attached here first. They are never given up, so every node can be reached.
CHILDREN = 8
# Beam widths: while building, and the first one tried in searches.
BUILD_BEAM, FIRST_BEAM = 64, 16
BUILD_BATCH = 512
STEP = 4
ABSENT = np.float32(-2)


class Graph:
    """Nodes, each with the vectors that joined it, and per level the neighbours of every node (-1: none)."""

    def __init__(self, nodes: np.ndarray, levels: list[np.ndarray], beam: int = FIRST_BEAM):
        self.nodes, self.levels, self.beam = nodes, levels, beam

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for every query, and their cosines; -1 where there are fewer."""
        size = max(1, (1 << 24) // max(len(self.nodes), 1))
        parts = [self._search(queries[i : i + size], beam) for i in range(0, len(queries), size)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int, down_to: int = 0) -> tuple[np.ndarray, np.ndarray]:
        ids = np.zeros((len(queries), 1), np.int32)
        for level in range(len(self.levels) - 1, down_to - 1, -1):
            ids, near = self.walk(level, queries, ids, beam if level == down_to else 4)
        return ids, near

    def walk(self, level: int, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search on one level: expand the nearest nodes of every beam until none is left that was not expanded."""
        links, n = self.levels[level], len(queries)
        ids = np.full((n, beam), -1, np.int32)
        near = np.full((n, beam), ABSENT)
        done = np.ones((n, beam), bool)
        width = min(start.shape[1], beam)
        ids[:, :width] = start[:, :width]
        filled = ids >= 0
        near[filled] = np.einsum("ij,ij->i", self.nodes[ids[filled]], queries[np.nonzero(filled)[0]])
        done[filled] = False
        found_by = np.full((n, len(links)), -1, np.int16)
        found_by[np.nonzero(filled)[0], ids[filled]] = 0
        active = np.arange(n)
        while len(active):
            first = np.argsort(done[active], axis=1, kind="stable")[:, :STEP]
            rows = active[:, None]
            nodes = np.where(done[rows, first], -1, ids[rows, first])
            done[rows, first] = True
            around = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
            r, c = np.nonzero(around >= 0)
            node = around[r, c]
            new = found_by[active[r], node] < 0
            r, c, node = r[new], c[new], node[new]
            found_by[active[r], node] = c
            once = found_by[active[r], node] == c
            r, c, node = r[once], c[once], node[once]
            cosine = np.einsum("ij,ij->i", self.nodes[node], queries[active[r]])
            better = cosine > near[active[r], -1]
            r, node, cosine = r[better], node[better], cosine[better]
            if len(r):
                counts = np.bincount(r, minlength=len(active))
                place = np.arange(len(r)) - np.repeat(np.cumsum(counts) - counts, counts)
                touched = np.flatnonzero(counts)
                slot = np.searchsorted(touched, r)
                own = active[touched]
                more = np.full((len(touched), counts.max()), ABSENT)
                more_ids = np.full(more.shape, -1, np.int32)
                more[slot, place], more_ids[slot, place] = cosine, node
                all_near = np.concatenate([near[own], more], axis=1)
                order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
                near[own] = np.take_along_axis(all_near, order, 1)
                ids[own] = np.take_along_axis(np.concatenate([ids[own], more_ids], axis=1), order, 1)
                done[own] = np.take_along_axis(np.concatenate([done[own], np.zeros(more.shape, bool)], axis=1), order, 1)
                done[own] |= ids[own] < 0
            active = active[~done[active].all(axis=1)]
        return ids, near


def diverse(nodes: np.ndarray, ids: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Of each row's candidates, nearest first, those that are nearer to the row than to any one chosen before."""
    around = nodes[ids]
    between = np.einsum("nid,njd->nij", around, around)
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        covered = (chosen[:, :i] & (between[:, i, :i] > near[:, i, None])).any(axis=1)
        chosen[:, i] = (near[:, i] > ABSENT) & ~covered & (chosen.sum(1) < keep)
    return chosen


def link_back(links: np.ndarray, strength: np.ndarray, to: np.ndarray, node: np.ndarray, cosine: np.ndarray) -> None:
    """Offer each ``node`` to ``to`` as a neighbour; every node keeps its nearest ones."""
    order = np.lexsort((-cosine, to))
    to, node, cosine = to[order], node[order], cosine[order]
    own, counts = np.unique(to, return_counts=True)
    place = np.arange(len(to)) - np.repeat(np.cumsum(counts) - counts, counts)
    fits = place < LINKS
    slot = np.repeat(np.arange(len(own)), counts)[fits]
    ids = np.full((len(own), LINKS), -1, np.int32)
    near = np.full(ids.shape, ABSENT)
    ids[slot, place[fits]], near[slot, place[fits]] = node[fits], cosine[fits]
    ids, near = np.concatenate([links[own, :LINKS], ids], axis=1), np.concatenate([strength[own], near], axis=1)
    best = np.argsort(-near, axis=1, kind="stable")[:, :LINKS]
    links[own, :LINKS], strength[own] = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)


def build(vectors: np.ndarray, join_at: float, seed: int = 0) -> tuple[Graph, np.ndarray, np.ndarray]:
    """Graph over unit ``vectors``, the index of each node's vector, and the node that each vector is or has joined.

    A vector joins the nearest node found if their cosine is at least ``join_at``.
    """
    height = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(16)).astype(int)
    order = np.argsort(-height, kind="stable")
    graph = Graph(np.empty_like(vectors), [])
    capacity, size = len(vectors), 0
    links = [np.full((capacity if level == 0 else int((height >= level).sum()), LINKS + CHILDREN), -1, np.int32) for level in range(height.max() + 1)]
    strength = [np.full((len(part), LINKS), ABSENT) for part in links]
    counts, children = [0] * len(links), [np.zeros(len(part), int) for part in links]
    node_of, chosen = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    for start in range(0, len(vectors), BUILD_BATCH):
        batch = order[start : start + BUILD_BATCH]
        left = vectors[batch]
        if size:
            graph.levels = [part[:count] for part, count in zip(links, counts, strict=True) if count]
            ids, near = graph._search(left, BUILD_BEAM)
            joined = near[:, 0] >= join_at
            node_of[batch[joined]] = ids[joined, 0]
            batch, left = batch[~joined], left[~joined]
        among = left @ left.T
        leads = np.ones(len(batch), bool)
        for i in np.flatnonzero((among >= join_at).sum(1) > 1):
            if leads[i]:
                close = np.flatnonzero(among[i] >= join_at)
                close = close[(close > i) & leads[close]]
                leads[close] = False
                node_of[batch[close]] = size + leads[:i].sum()
        batch, left, among = batch[leads], left[leads], among[np.ix_(leads, leads)]
        if not len(batch):
            continue
        new = np.arange(size, size + len(batch), dtype=np.int32)
        node_of[batch], chosen[new], graph.nodes[new] = new, batch, left
        np.fill_diagonal(among, ABSENT)
        for level, part in enumerate(links):
            own = int((height[batch] >= level).sum())
            if not own:
                break
            known = min(32, own)
            beside = np.argsort(-among[:own, :own], axis=1)[:, :known]
            ids, near = new[beside], np.take_along_axis(among[:own, :own], beside, 1)
            if counts[level]:
                older, cosine = graph._search(left[:own], BUILD_BEAM, level)
                ids, near = np.concatenate([ids, older], axis=1), np.concatenate([near, cosine], axis=1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_BEAM]
            ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
            keep = diverse(graph.nodes, ids, near, LINKS)
            row, column = np.nonzero(keep)
            link_back(part, strength[level], np.concatenate([new[row], ids[row, column]]), np.concatenate([ids[row, column], new[row]]), np.tile(near[row, column], 2))
            for node, options in zip(new[:own].tolist(), ids.tolist(), strict=True):
                parent = next((o for o in options if 0 <= o < node and children[level][o] < CHILDREN), node - 1)
                if node:
                    part[parent, LINKS + children[level][parent]] = node
                    children[level][parent] += 1
            counts[level] += own
        size += len(batch)
    graph.nodes = graph.nodes[:size]
    graph.levels = [part[:count] for part, count in zip(links, counts, strict=True) if count]
    return graph, chosen[:size], node_of


def widen(graph: Graph, vectors: np.ndarray, threshold: float, target: float, probes: int = 256, seed: int = 1) -> float:
    """Double the graph's beam until an audit finds a share ``target`` of what it should; returns the share.

    The probes are vectors turned away from known ones until their cosine is
    just ``threshold``. The nodes they should find are known from comparing
    them with every node.
    """
    random = np.random.default_rng(seed)
    known = vectors[random.choice(len(vectors), min(probes, len(vectors)), replace=False)]
    aside = random.standard_normal(known.shape).astype(np.float32)
    aside -= np.einsum("ij,ij->i", aside, known)[:, None] * known
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    turned = (threshold * known + np.sqrt(1 - threshold**2) * aside).astype(np.float32)
    wanted = turned @ graph.nodes.T >= threshold - 1e-4
    while True:
        ids, _ = graph.search(turned, graph.beam)
        found = np.zeros(wanted.shape, bool)
        row, column = np.nonzero(ids >= 0)
        found[row, ids[row, column]] = True
        share = (found & wanted).sum() / max(wanted.sum(), 1)
        if share >= target or not wanted.any() or graph.beam >= len(graph.nodes):
            return float(share)
        graph.beam *= 2
