"""Near-duplicate embeddings, found with a small-world graph per shard.

Vectors are dealt into shards, each shard builds a graph of its own, and
every vector is looked up in every graph. Vectors within half the angle of
the threshold around a node have joined it. Any two of them are linked, so
a crowd of near copies counts as one node: its links are counted, not listed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.components import components
from staylens.llm.vector_graph import CHILDREN, LINKS, Graph, build, widen
from staylens.sources.tables import read_table
from staylens.workspace import materialize

# Vectors per shard, so that a graph and the vectors looked up in it fit in one task.
SHARD_ROWS = 1 << 16
RECALL = 0.99
# Angles are measured in single precision; what lies this close to a limit is compared again in double precision.
MARGIN = 1e-3

INDEX = "part int, shard int, row long, vector {vector}, node int, leads boolean, beam int, links array<array<int>>"
FOUND = "row long, links long, others array<long>"


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors of a list column as rows."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def units(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    # Dividing by the largest component first keeps squares of very large and very small ones in range.
    exact /= np.abs(exact).max(axis=1, keepdims=True)
    return exact / np.linalg.norm(exact, axis=1, keepdims=True)


def index_shard(rows: pa.Table, threshold: float, recall: float) -> pa.Table:
    """The graph over one shard: its vectors with their nodes, and each node's neighbours by level."""
    flat = units(matrix(rows["vector"])).astype(np.float32)
    graph, chosen, node_of = build(flat, np.cos(np.arccos(threshold) / 2 - MARGIN))
    widen(graph, flat, threshold, recall)
    links = [None] * len(rows)
    for node, row in enumerate(chosen):
        links[row] = [level[node] for level in graph.levels if node < len(level)]
    leads = np.zeros(len(rows), bool)
    leads[chosen] = True
    same = {name: rows[name] for name in ("part", "shard", "row", "vector")}
    return pa.table({**same, "node": pa.array(node_of, pa.int32()), "leads": leads, "beam": pa.array([graph.beam] * len(rows), pa.int32()), "links": pa.array(links, pa.list_(pa.list_(pa.int32())))})


def read_graph(index: pa.Table) -> Graph:
    nodes = index.filter(index["leads"]).sort_by("node")
    links = nodes["links"].combine_chunks()
    heights, flat = pc.list_value_length(links).to_numpy(), links.flatten().flatten().to_numpy().reshape(-1, LINKS + CHILDREN)
    starts = np.cumsum(heights) - heights
    levels = [flat[starts[heights > level] + level] for level in range(heights.max())]
    return Graph(units(matrix(nodes["vector"])).astype(np.float32), levels, index["beam"][0].as_py())


def look_up(index: pa.Table, rows: pa.Table, threshold: float) -> pa.Table:
    """Per vector of ``rows`` with a link into one shard: how many, and one linked vector of every node that has any."""
    empty = pa.schema([("row", pa.int64()), ("links", pa.int64()), ("others", pa.list_(pa.int64()))]).empty_table()
    if not len(index) or not len(rows):
        return empty
    graph, limit = read_graph(index), np.arccos(threshold)
    index = index.sort_by("node")
    members, row_of, node_of = units(matrix(index["vector"])), index["row"].to_numpy(), index["node"].to_numpy()
    ends = np.append(0, np.cumsum(np.bincount(node_of, minlength=len(graph.nodes))))
    cosine = np.einsum("ij,ij->i", members, graph.nodes[node_of].astype(np.float64))
    spread = np.maximum.reduceat(np.arccos(np.clip(cosine, -1, 1)), ends[:-1])
    leader = np.empty(len(graph.nodes), np.int64)
    leads = index["leads"].to_numpy()
    leader[node_of[leads]] = row_of[leads]

    # Repeated vectors are looked up once.
    exact, same = np.unique(units(matrix(rows["vector"])), axis=0, return_inverse=True)
    same = same.ravel()
    query, node = reached(graph, exact.astype(np.float32), np.cos(min(limit + spread.max() + MARGIN, np.pi)))
    # Vectors of this shard belong to their node whether the search finds it or not.
    inside = pc.index_in(rows["row"].combine_chunks(), pa.array(row_of))
    here, at = inside.is_valid().to_numpy(zero_copy_only=False), pc.drop_null(inside).to_numpy()
    query, node = np.divmod(np.unique(np.concatenate([query * len(graph.nodes) + node, same[here] * len(graph.nodes) + node_of[at]])), len(graph.nodes))
    angle = np.arccos(np.clip(np.einsum("ij,ij->i", exact[query], graph.nodes[node].astype(np.float64)), -1, 1))
    counts, other = np.zeros(len(query), np.int64), leader[node]
    sure = angle + spread[node] <= limit - MARGIN
    counts[sure] = np.diff(ends)[node[sure]]
    near = np.flatnonzero(~sure & (angle - spread[node] <= limit + MARGIN))
    near = near[np.argsort(node[near], kind="stable")]
    for own in np.split(near, np.flatnonzero(np.diff(node[near])) + 1) if len(near) else []:
        start, end = ends[node[own[0]]], ends[node[own[0]] + 1]
        step = max(1, (1 << 22) // (end - start))
        for some in (own[i : i + step] for i in range(0, len(own), step)):
            linked = exact[query[some]] @ members[start:end].T >= threshold
            counts[some] = linked.sum(1)
            other[some] = np.where(angle[some] <= limit - MARGIN, other[some], row_of[start + linked.argmax(1)])

    real = counts > 0
    query, counts, other = query[real], counts[real], other[real]
    order = np.argsort(query, kind="stable")
    bounds = np.searchsorted(query[order], np.arange(len(exact) + 1))
    totals = np.bincount(query, counts, minlength=len(exact)).astype(np.int64)
    others = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(other[order], pa.int64()))
    # A vector finds itself in its own shard.
    links = totals[same] - here
    found = pa.table({"row": rows["row"], "links": links, "others": others.take(pa.array(same))})
    return pa.concat_tables([empty, found.filter(pa.array(links > 0))])


def reached(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) for all nodes found with a cosine of ``least`` or more; full beams are searched again with wider ones."""
    open_rows, beam, parts = np.arange(len(queries)), graph.beam, []
    while len(open_rows):
        ids, near = graph.search(queries[open_rows], beam)
        full = (near[:, -1] >= least) & (beam < len(graph.nodes))
        row, column = np.nonzero((near >= least) & (ids >= 0) & ~full[:, None])
        parts.append((open_rows[row], ids[row, column]))
        open_rows, beam = open_rows[full], 2 * beam
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def linked_vectors(vectors: DataFrame, threshold: float = 0.95, shard_rows: int = SHARD_ROWS, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding); other columns are ignored.

    Rows are linked when the cosine of their embeddings, in double precision,
    is at least ``threshold`` (above 0). component_id is the smallest vec_id that links
    reach. Searches widen until an audit in every shard finds the share
    ``recall`` of what it should. Embeddings that are NULL, empty or zero, or
    hold a NULL or a number that is not finite, link with nothing, nor do
    embeddings of different lengths. Repeated rows count one by one.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = materialize(vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("vector")).withColumn("row", F.monotonically_increasing_id()))
    real = rows.where("vector is not null")
    shards = max(spark.sparkContext.defaultParallelism, -(-real.count() // shard_rows))
    dealt = real.select(F.size("vector").alias("part"), F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), "row", "vector")

    def indexed(shard: pa.Table) -> pa.Table:
        return index_shard(shard, threshold, recall)

    index = materialize(dealt.groupBy("part", "shard").applyInArrow(indexed, INDEX.format(vector=dict(rows.dtypes)["vector"])))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    stored, asked = index.withColumn("block", every), dealt.withColumnRenamed("shard", "block").withColumn("shard", every)
    keys = ["part", "shard", "block"]
    found = materialize(stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(partial(look_up, threshold=threshold), FOUND))

    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    roots = components(found.select(F.col("row").alias("a"), F.explode("others").alias("b")))
    placed = rows.select("row", "vec_id").join(counts, "row", "left").join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    named = placed.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return placed.join(named, "root").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding its links, the smallest vec_id of its group of near duplicates, and whether it is that one."""
    found = linked_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
