"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.tables import stored


def local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by one edge from every node to its smallest known relative."""
    for batch in batches:
        parent: dict[int, int] = {}

        def top(node: int) -> int:
            while (above := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[above]
            return node

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = top(a), top(b)
            parent[max(a, b)] = min(a, b)
        edges = [(node, least) for node in parent if (least := top(node)) != node]
        yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``) that is not its component's smallest.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest neighbour. Each round is a
    few aggregations and joins; a node with very many links is never in one place.
    """
    now = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
                 .mapInArrow(local_stars, "a long, b long"), "links")
    state = None
    while True:
        mark = now.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b") % 1_000_000_007), F.lit(0))).first()
        if mark == state or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = mark
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        smaller = joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                  F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
        now = stored(smaller.select("edge.*").where("a <> b").distinct(), "links")
