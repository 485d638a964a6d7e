"""Find the highest-scoring documents for every query text, exactly, without scoring every document.

A document is a vector of its terms' impacts, a query the vector of its terms' weights,
and the score their product. Documents are ordered by the length of their vector and
read in buckets. No product exceeds the product of the lengths, so a query passes
over a bucket whose longest vector cannot reach the query's current last place. In a
bucket that it enters, the angle that is needed bounds every single coordinate, which
leaves few documents; these are scored in whole numbers. Lengths and angles are only
used to leave out documents, with room for rounding.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.llm.tables import id_and, read, share, shared_value, slices, stored, texts_of

#: Bytes of a term (letters, digits and everything beyond ASCII) with A-Z lower-cased, all others a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
FOCUS = 4  # heaviest coordinates of a query that are tested before a document is scored
ROOM = 1 + 1e-9


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split(b" ")


def count_terms(rows: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times``: a text's number of terms, and how often it has those in ``numbers``."""
    known, schema = share(rows.sparkSession, numbers), id_and(rows, "n long, terms array<int>, times array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared_value(known)
        for ids, texts in slices(batches):
            split = [terms_of(text) for text in texts]
            found = [Counter(filter(number.__contains__, terms)) for terms in split]
            n = [len(terms) - terms.count(b"") for terms in split]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array([[number[t] for t in own] for own in found], pa.list_(pa.int32())),
                 pa.array([list(own.values()) for own in found], pa.list_(pa.int32()))], ["doc_id", "n", "terms", "times"])

    return rows.mapInArrow(run, schema)


def as_vectors(counted: DataFrame, weights: np.ndarray, documents: int, terms: int) -> DataFrame:
    """``doc_id, length, terms, impacts``; a coordinate's part of the length is weighted as in ``Queries``."""
    schema = id_and(counted, "length double, terms array<int>, impacts array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            spread = 10 + 90 * batch.column("n").to_numpy() * documents // max(terms, 1)
            impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(spread, sizes))
            owner = np.repeat(np.arange(batch.num_rows), sizes)
            length = np.sqrt(np.bincount(owner, weights[flat] * impacts.astype(float) ** 2, minlength=batch.num_rows))
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length), pa.ListArray.from_arrays(ends, pa.array(flat, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(impacts))], ["doc_id", "length", "terms", "impacts"])

    return counted.where("size(terms) > 0").mapInArrow(run, schema)


class Queries:
    """Weight vectors of all queries. Both sides carry the root of a term's weight, so lengths bound products closely."""

    def __init__(self, items: list[list[int]], weights: np.ndarray, top: int):
        self.items, self.weights, self.top = [np.array(item, np.int64) for item in items], weights, top
        self.lengths = np.array([np.sqrt(weights[item].sum()) for item in self.items])
        self.floor = np.zeros(len(items), np.int64)  # a score that each query's last place is known to reach

    def enter(self, bucket: "Bucket", q: int, least: int) -> np.ndarray:
        """Documents of the bucket whose coordinates allow a score of ``least``."""
        item, possible = self.items[q], np.ones(len(bucket.lengths), bool)
        needed = math.acos(min(1.0, least / (self.lengths[q] * bucket.lengths[0] * ROOM)))
        for term in item[np.argsort(-self.weights[item])[:FOCUS]]:
            own = math.acos(min(1.0, math.sqrt(self.weights[term]) / self.lengths[q]))
            low, high = math.cos(min(math.pi, own + needed)) - 1e-9, math.cos(max(0.0, own - needed)) + 1e-9
            if low > 0 or high < 1:
                rows, share_ = bucket.coordinate(term)
                inside = (share_ >= low) & (share_ <= high)
                if low > 0:
                    found = np.zeros(len(possible), bool)
                    found[rows[inside]] = True
                    possible &= found
                else:
                    possible[rows[~inside]] = False
        return np.flatnonzero(possible)


class Bucket:
    """Documents of about equal length, longest first, readable by document and by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.lengths = batch.column("length").to_numpy()
        self.terms, self.impacts = (batch.column(name).flatten().to_numpy() for name in ("terms", "impacts"))
        sizes = np.diff(batch.column("terms").offsets.to_numpy())
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.by_term = np.argsort(self.terms, kind="stable")
        self.first = np.searchsorted(self.terms[self.by_term], np.arange(len(weights) + 1))
        self.part = np.sqrt(weights[self.terms]) * self.impacts / self.lengths[self.owner]

    def coordinate(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = self.by_term[self.first[term]:self.first[term + 1]]
        return self.owner[at], self.part[at]

    def scores(self, rows: np.ndarray, item: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some rows, from the shorter way: their own terms, or the item's."""
        if len(rows) < len(self.lengths) // 8:
            sizes = self.starts[rows + 1] - self.starts[rows]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - ends + sizes, sizes)
            value = np.zeros(len(weights), np.int64)
            value[item] = weights[item]
            return np.add.reduceat(value[self.terms[at]] * self.impacts[at], ends - sizes) if len(rows) else np.zeros(0, np.int64)
        total = np.zeros(len(self.lengths), np.int64)
        for term in item:
            at = self.by_term[self.first[term]:self.first[term + 1]]
            total[self.owner[at]] += weights[term] * self.impacts[at]
        return total[rows]


def best_of(vectors: DataFrame, queries: Queries) -> DataFrame:
    """``query, doc_id, score``: each partition's highest-scoring documents; ``vectors`` come longest first."""
    shared, schema = share(vectors.sparkSession, queries), f"query int, doc_id {vectors.schema['doc_id'].dataType.simpleString()}, score long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = shared_value(shared)
        least, best, id_type = every.floor.copy(), [[] for _ in every.items], None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            if not batch.num_rows:
                continue
            bucket, ids = Bucket(batch, every.weights), batch.column("doc_id").to_pylist()
            for q in np.flatnonzero(every.lengths * bucket.lengths[0] * ROOM >= np.maximum(least, 1)).tolist():
                rows = every.enter(bucket, q, least[q])
                scores = bucket.scores(rows, every.items[q], every.weights)
                keep = scores >= max(least[q], 1)
                best[q] += [(-score, ids[row] is None, ids[row] or 0, ids[row])
                            for score, row in zip(scores[keep].tolist(), rows[keep].tolist(), strict=True)]
                if len(best[q]) >= every.top:
                    best[q] = sorted(best[q], key=lambda found: found[:3])[:every.top]
                    least[q] = max(least[q], -best[q][-1][0])
        found = [(q, row[3], -row[0]) for q, rows in enumerate(best) for row in rows]
        if id_type:
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate([pa.int32(), id_type, pa.int64()])],
                                             ["query", "doc_id", "score"])

    return vectors.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, top: int = 10, items_at_once: int = 5000, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: every item's ``top`` documents with a score above 0.

    Texts of any length and language count whole; null and empty ones have no terms and
    are never found. Each row is a document or an item of its own, also repeated ones.
    Equal scores go by ascending id, rows without an id last. Only ``items_at_once``
    items are in memory at a time; for more, the documents are read again.
    """
    asked = items.select(F.col(item_id_col).alias("item_id"), F.coalesce(F.col(item_text_col).cast("string"), F.lit("")).alias("text"))
    groups = asked.count() // items_at_once + 1
    results = [search_once(texts_of(docs, id_col, text_col), asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group), top)
               for group in range(groups)]
    found = results[0]
    for result in results[1:]:
        found = found.unionAll(result)
    return found


def search_once(texts: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    spark, kind = texts.sparkSession, asked.schema["item_id"].dataType.simpleString()
    items = [(row.item_id, sorted(set(terms_of(row.text)) - {b""})) for row in asked.collect()]
    numbers = {term: i for i, term in enumerate(sorted({term for _, own in items for term in own}))}
    counted = stored(count_terms(texts, numbers), "term-counts")
    documents, terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per query term at most
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    queries = Queries([[numbers[term] for term in own] for _, own in items], weights, top)
    vectors = stored(as_vectors(counted, weights, documents, terms), "impact-vectors")

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    first = best_of(vectors.orderBy(F.desc("length")).limit(4096), queries)  # the longest vectors set the bar for all others
    bar = first.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == top).select("query", "score")
    for query, score in bar.collect():
        queries.floor[query] = score
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = vectors.repartitionByRange(parts, F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], f"query int, item_id {kind}")
    return (best_of(ordered, queries).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def run_search(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))
