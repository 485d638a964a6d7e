"""Near-duplicate embeddings: all pairs above a cosine, by dual traversal of cover trees.

Nodes of a cover tree hold vectors within a radius, and levels halve it. Two nodes
whose centres are further apart than their radii and the threshold allow hold no
pair, so the pair of nodes is dropped with everything below. A small top tree over a
sample deals the vectors to chunks and drops pairs of chunks; each remaining pair is
one task's work, which builds both trees and walks them together. Where vectors lie
too far apart to be grouped, a node's children are plain runs of vectors, compared
by matrix products. Any sample gives the same links; it only decides the work saved.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.components import components
from stridelake.llm.tables import read, share, shared_value, stored

LEAF, CHILDREN = 512, 32
SLACK = 1e-9


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray, reach: float = 2.0) -> Node:
    """Tree over ``rows`` of the unit vectors ``x``; children lie within half of ``reach``."""
    centre = x[rows[0]]
    node = Node(rows, centre, float(np.sqrt(((x[rows] - centre) ** 2).sum(axis=1).max())))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    parts, left = [], rows
    while len(left) and len(parts) < CHILDREN:
        near = ((x[left] - x[left[0]]) ** 2).sum(axis=1) <= (reach / 2) ** 2
        parts.append(left[near])
        left = left[~near]
    if len(left) or len(parts) == 1 and reach < node.radius:
        parts = np.array_split(rows, -(-len(rows) // LEAF))  # too scattered for this radius to group them
    node.children = [cover_tree(x, part, reach / 2) for part in parts]
    return node


def close_leaves(a: Node, b: Node, apart: float):
    """Pairs of leaves that may hold vectors no more than ``apart`` from each other; each pair once."""
    if a is b:
        if not a.children:
            yield a, b
        for i, child in enumerate(a.children):
            for other in a.children[i:]:
                yield from close_leaves(child, other, apart)
    elif np.sqrt(((a.centre - b.centre) ** 2).sum()) <= a.radius + b.radius + apart:
        if not a.children and not b.children:
            yield a, b
        elif a.children and (not b.children or a.radius >= b.radius):
            for child in a.children:
                yield from close_leaves(child, b, apart)
        else:
            for child in b.children:
                yield from close_leaves(a, child, apart)


def unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # squares of very large or small components would be lost
    return matrix / np.sqrt((matrix ** 2).sum(axis=1))[:, None]


def block_links(close: np.ndarray, names: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect whatever a block of links connects, one per vector at most."""
    rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    close = close[np.ix_(rows, columns)]
    left, right = names[rows], others[columns]
    most = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(close, left[:, None], most).min(axis=0))
        new_left = np.minimum(left, np.where(close, new_right, most).min(axis=1))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    return [*zip(names[rows].tolist(), left.tolist(), strict=True), *zip(others[columns].tolist(), right.tolist(), strict=True)]


def compare(chunks: pa.Table, cosine: float) -> pa.Table:
    """Links within one chunk or between two: ``id, linked_to, n``, one row per linked vector and relative."""
    read_ = lambda name, kind: [np.frombuffer(data, kind) for data in chunks.column(name).to_pylist()]
    ids, weights = read_("ids", np.int64), read_("weights", np.int64)
    x = [unit(data.reshape(len(own), -1)) for data, own in zip(read_("vectors", np.float64), ids, strict=True)]
    trees = [cover_tree(part, np.arange(len(part))) for part in x]
    apart = np.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
    counts, edges = [np.zeros(len(own), np.int64) for own in ids], set()
    for a, b in close_leaves(trees[0], trees[-1], apart):
        close = x[0][a.rows] @ x[-1][b.rows].T >= cosine
        if a is b:
            np.fill_diagonal(close, False)
        if close.any():
            counts[0][a.rows] += close @ weights[-1][b.rows]
            if a is not b:
                counts[-1][b.rows] += weights[0][a.rows] @ close
            edges.update(block_links(close, ids[0][a.rows], ids[-1][b.rows]))
    found = [(i, i, n) for own, many in zip(ids, counts, strict=True) for i, n in zip(own.tolist(), many.tolist(), strict=True) if n]
    found += [(i, j, 0) for i, j in edges if i != j]
    return pa.table([pa.array([row[k] for row in found], pa.int64()) for k in range(3)], names=["id", "linked_to", "n"])


def top_centres(sample: np.ndarray, most: int) -> np.ndarray:
    """Centres of the finest level, radii halving from 2, that has no more than ``most``."""
    centres, reach = sample[:1], 1.0
    while True:
        finer = centres
        for row in sample:
            if ((finer - row) ** 2).sum(axis=1).min() > reach ** 2:
                finer = np.vstack([finer, row])
                if len(finer) > most:
                    return centres
        if reach < 0.1:
            return finer
        centres, reach = finer, reach / 2


def vector_duplicates(vectors: DataFrame, cosine: float = 0.9, chunk_rows: int = 4096, sample_rows: int = 512,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    ``n_links`` counts the other rows with a cosine of at least ``cosine``; a component's
    id is its smallest row id, and that row is kept. Vectors that are null, empty or
    zero, or hold a null or a number that is not finite, link with nothing, and so do
    vectors of different lengths. Equal vectors are compared once. Ids must be whole
    numbers; a row without one is never compared or kept.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = (F.col("vec_id").isNotNull() & F.exists("v", lambda e: e != 0)
              & F.forall("v", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))))
    distinct = stored(rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
                      .withColumn("size", F.size("v")), "vectors")
    links = components_of = None
    for size, in distinct.select("size").distinct().orderBy("size").collect():
        found = stored(compare_all(distinct.where(F.col("size") == size), cosine, chunk_rows, sample_rows), "vector-links")
        links = found if links is None else links.unionAll(found)
    if links is None:
        links = spark.createDataFrame([], "id long, linked_to long, n long")
    components_of = components(links.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    counted = links.groupBy("id").agg(F.sum("n").alias("n"))
    answer = (distinct.join(counted, "id", "left").join(components_of, F.col("id") == F.col("node"), "left")
              .select("v", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("component", "id").alias("component")))
    own = F.when(usable, F.col("component")).otherwise(F.col("vec_id"))
    return (rows.join(answer, "v", "left")
            .select("vec_id", F.when(usable, F.col("n")).otherwise(0).alias("n_links"), own.alias("component_id"),
                    F.coalesce(own == F.col("vec_id"), F.lit(False)).alias("kept")))


def compare_all(distinct: DataFrame, cosine: float, chunk_rows: int, sample_rows: int) -> DataFrame:
    """Links, as from ``compare``, between all rows ``id, v, weight`` of one vector length."""
    spark = distinct.sparkSession
    sample = distinct.orderBy(F.xxhash64("id")).limit(sample_rows).select("v").collect()
    centres = share(spark, top_centres(unit(np.array([row["v"] for row in sample])), 64))

    def deal(batches):
        for batch in batches:
            x = unit(np.array(batch.column("v").to_pylist(), float).reshape(batch.num_rows, -1))
            apart = np.maximum(2 - 2 * x @ shared_value(centres).T, 0)
            node = apart.argmin(axis=1) if len(x) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(node, pa.int64()), pa.array(np.sqrt(apart.min(axis=1)) if len(x) else [], pa.float64())],
                ["id", "v", "weight", "node", "apart"])

    dealt = stored(distinct.select("id", "v", "weight")
                   .mapInArrow(deal, "id long, v array<double>, weight long, node long, apart double"), "dealt-vectors")
    nodes = sorted(tuple(row) for row in dealt.groupBy("node").agg(F.count("*"), F.max("apart")).collect())
    x, bound, first, table = shared_value(centres), np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6, 0, []
    ranges = {}
    for node, count, _ in nodes:
        parts = -(-count // chunk_rows)
        ranges[node] = (first, first + parts - 1)
        first += parts
    for node, _, radius in nodes:
        partners = [ranges[other] for other, _, reach in nodes
                    if other == node or np.sqrt(((x[node] - x[other]) ** 2).sum()) <= radius + reach + bound]
        table.append((node, *ranges[node], partners))
    plan = spark.createDataFrame(table, "node long, first long, last long, partners array<struct<low: long, high: long>>")

    def pack(rows: pa.Table) -> pa.Table:
        matrix = np.array(rows.column("v").to_pylist(), float)
        return pa.table({"chunk": rows.column("chunk")[:1], "node": rows.column("node")[:1]} | {
            name: pa.array([data.tobytes()], pa.binary()) for name, data in (
                ("ids", rows.column("id").to_numpy()), ("weights", rows.column("weight").to_numpy()), ("vectors", matrix))})

    chunk = F.col("first") + F.pmod(F.xxhash64("id"), F.col("last") - F.col("first") + 1)
    chunks = (dealt.join(F.broadcast(plan), "node").select(chunk.alias("chunk"), "node", "id", "weight", "v").groupBy("chunk")
              .applyInArrow(pack, "chunk long, node long, ids binary, weights binary, vectors binary"))
    other = F.explode(F.flatten(F.transform("partners", lambda r: F.sequence(r["low"], r["high"])))).alias("other")
    pairs = (stored(chunks, "vector-chunks").join(F.broadcast(plan.select("node", "partners")), "node")
             .select("chunk", "ids", "weights", "vectors", other)
             .select(F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b"), "ids", "weights", "vectors"))
    return pairs.groupBy("a", "b").applyInArrow(lambda rows: compare(rows, cosine), "id long, linked_to long, n long")


def run_vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings whose cosine is at least 0.9."""
    return vector_duplicates(read(spark, root, "embeddings"))
