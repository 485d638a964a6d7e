"""Cluster vectors around centroids in whole numbers, comparing each vector only when its cluster is in doubt.

A vector remembers the round in which it was last compared with all centroids, and
how far its nearest and its second nearest were then. All rounds' centroids are kept,
a few kilobytes each, so these two distances are loosened by how far a centroid has
got from where it stood in that round, however it wandered in between. Only vectors
whose loosened bounds overlap are compared again. Sums of clusters change by the
vectors that moved. The vectors stay where they are; nothing but sums is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.tables import read, stored

SLACK = 1e-9  # relative; covers the rounding of square roots


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all centroids.

    Raises ValueError where they would not fit into 64 bits.
    """
    largest = max(int(np.abs(part).max(initial=0)) for part in (x, centres))
    if 4 * x.shape[1] * largest ** 2 >= 2 ** 63:
        raise ValueError("components are too large for exact distances in 64 bits")
    if 4 * x.shape[1] * largest ** 2 < 2 ** 53:  # doubles hold every number on the way
        x, centres = x.astype(float), centres.astype(float)
    return ((x ** 2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres ** 2).sum(axis=1)).astype(np.int64)


def in_doubt(history: np.ndarray, cluster: np.ndarray, compared: np.ndarray, near: np.ndarray, next_: np.ndarray) -> np.ndarray:
    """Which vectors may have another nearest centroid in the last round of ``history``."""
    moved = np.sqrt(((history[-1] - history).astype(float) ** 2).sum(axis=2))  # by round and centroid
    own = moved[compared, cluster]
    most = np.sort(moved, axis=1)
    second = most[:, -2] if moved.shape[1] > 1 else most[:, -1]
    others = np.where(own == most[compared, -1], second[compared], most[compared, -1])
    return (near + own) * (1 + SLACK) >= (next_ - others) * (1 - SLACK)


def assign(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """Give every vector its nearest of the latest centroids; the smaller number wins a tie."""
    width, latest, names = history.shape[2], len(history) - 1, rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            before, compared, near, next_ = (batch.column(name).to_numpy().copy() for name in ("cluster", "compared", "near", "next"))
            again = in_doubt(history, before, compared, near, next_) if latest else np.ones(len(x), bool)
            cluster = before.copy()
            if again.any():
                apart = distances(x[again], history[-1])
                cluster[again], compared[again] = apart.argmin(axis=1), latest
                two = np.sqrt(np.sort(apart, axis=1)[:, :2])
                near[again], next_[again] = two[:, 0], two[:, 1] if two.shape[1] > 1 else np.inf
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), *map(pa.array, (cluster, before, compared, near, next_))], names)

    return rows.mapInArrow(run, rows.schema)


def changes(rows: DataFrame, count: int, width: int) -> np.ndarray:
    """How each cluster's number of vectors and componentwise sums change, by the vectors that moved."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            x = np.hstack([np.ones((batch.num_rows, 1), np.int64), matrix(batch.column("x"), width)])
            np.add.at(total, batch.column("cluster").to_numpy(), x)
            left = batch.column("before").to_numpy()
            np.subtract.at(total, left[left >= 0], x[left >= 0])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["place", "change"])

    result = np.zeros(count * (width + 1), np.int64)
    moved = rows.where("cluster <> before").select("x", "cluster", "before").mapInArrow(run, "place long, change long")
    for place, change in moved.groupBy("place").sum("change").collect():  # one row per centroid and component at most
        result[place] = change
    return result.reshape(count, width + 1)


def cluster_vectors(vectors: DataFrame, centroids: int = 40, rounds: int = 5, seed: str = "2", width: int = 64, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Vectors with another number of components than ``width``, or with null or non-finite
    ones, are left out. Components are multiplied by ``scale`` and rounded down; all that
    follows is exact. The first centroids are the vectors whose id has the smallest
    SHA-256 behind ``seed:``; there are fewer where the table has fewer vectors.
    Repeated rows count one by one, and rows without an id are first centroids last.
    """
    spark = vectors.sparkSession
    v = F.col(vector_col).cast("array<double>")
    usable = (F.size(v) == width) & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).alias("vec_id"), F.transform(v, lambda e: F.floor(e * scale).cast("long")).alias("x"))
    hashed = F.sha2(F.concat(F.lit(seed + ":"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(hashed.asc_nulls_last(), "x").limit(centroids).select("x").collect()
    history = np.array([[row.x for row in first]], np.int64).reshape(1, len(first), width)
    state = rows.selectExpr("vec_id", "x", "-1 cluster", "-1 before", "0 compared", "0d near", "0d next")
    totals = np.zeros((len(first), width + 1), np.int64)
    for _ in range(rounds if first else 0):
        state = stored(assign(state, history), "clusters")
        totals += changes(state, len(first), width)
        filled = totals[:, :1] > 0
        history = np.concatenate([history, np.where(filled, totals[:, 1:] // np.maximum(totals[:, :1], 1), history[-1])[None]])

    last = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("cluster").to_numpy()
            apart = ((matrix(batch.column("x"), width) - last[own]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(apart, pa.int64())],
                                             ["vec_id", "cluster", "distance"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    measured = stored((assign(state, history) if first else state).mapInArrow(measure, f"vec_id {kind}, cluster int, distance long"), "clustered")
    inertia = dict(measured.groupBy("cluster").sum("distance").collect())
    table = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
             for i, centre in enumerate(last.tolist())]
    named = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return measured.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all embeddings around 40 centroids in 5 rounds."""
    return cluster_vectors(read(spark, root, "embeddings"))
