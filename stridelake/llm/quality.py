"""Text quality by compression: which of two dictionaries describes a text better.

A Zstandard dictionary is built from texts labelled good and another from texts
labelled bad. A text is compressed with each; the difference of the two sizes,
over their sum, is calibrated to the probability that the text is good.
Training uses a bounded sample of labelled rows, scoring every whole text. A dictionary
only helps with the start of what it compresses, so long texts are compressed in
windows of the length that the calibration has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.tables import id_and, read, share, shared_value, slices, texts_of

LEVEL = 3
FOLDS = 5
WINDOW = 2048  # characters compressed at a time


class Dictionaries:
    """The two dictionaries, ready to compress; built once per task."""

    def __init__(self, good: bytes, bad: bytes, window: int = WINDOW):
        self.window = window
        self.compress = [zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data), write_content_size=False,
            write_checksum=False, write_dict_id=False).compress for data in (good, bad)]

    def difference(self, text: str) -> float:
        """(bad - good) / (bad + good) of the compressed sizes: above 0, the good dictionary helps more.

        The sizes are sums over windows that cover the whole text and differ by one character at most.
        """
        count = max(1, -(-len(text) // self.window))
        ends = [len(text) * i // count for i in range(count + 1)]
        parts = [text[start:end].encode() for start, end in zip(ends, ends[1:])]
        good, bad = (sum(len(compress(part)) for part in parts) for compress in self.compress)
        return (bad - good) / (bad + good)


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float
    window: int = WINDOW

    def probability(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.intercept, -500, 500)))


def neutral(totals: dict[int, int]) -> QualityModel:
    """Without examples to learn from: every text scores the share of good labels."""
    return QualityModel(b"\n" * 8, b"\n" * 8, 0.0, float(np.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1))))


def calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression, lightly held towards 0, by Newton's method."""
    scale = x.std() or 1.0
    rows = np.column_stack([x / scale, np.ones_like(x)])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ beta))
        hessian = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, rows.T @ (weight * (y - p)) - 1e-3 * beta)
        beta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return beta[0] / scale, beta[1]


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows_per_class: int = 4000,
          window_chars: int = WINDOW, dictionary_bytes: int = 64_000) -> QualityModel:
    """Fit on at most ``rows_per_class`` labelled texts of each class, a window of each.

    ``labels`` holds ``doc_id`` and ``label_col`` (1 good, 0 bad; null is unlabelled). Rows are
    drawn by the hash of their id. Three in four build the dictionaries, the rest the
    calibration, weighted to the class shares of all labels. Where a class has fewer
    than 20 labels, every text gets the share of good labels as its score.
    """
    known = labels.select("doc_id", F.col(label_col).cast("int").alias("good")).where("good in (0, 1)")
    totals = {row["good"]: row["n"] for row in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    if min(totals.get(0, 0), totals.get(1, 0)) < 20:
        return neutral(totals)
    draw = F.xxhash64("doc_id")
    drawn = [known.where(F.col("good") == value).orderBy(draw, "doc_id").limit(rows_per_class) for value in (1, 0)]
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - window_chars, F.lit(0)) + 1) + 1
    rows = (texts_of(docs).join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id")
            .select("good", F.substring("text", start, F.lit(window_chars)).alias("text"), draw.alias("draw"))
            .orderBy("draw", "text").collect())
    texts = {value: [row["text"] for row in rows if row["good"] == value] for value in (1, 0)}
    if min(map(len, texts.values())) < 8:  # most labelled documents are not in the table
        return neutral(totals)
    built = []
    for value in (1, 0):
        raw = [text.encode() for i, text in enumerate(texts[value]) if i % 4]
        parts = [part[i:i + 512] for part in raw for i in range(0, len(part), 512)]
        try:
            size = min(dictionary_bytes, sum(map(len, parts)) // 4)
            built.append(zstandard.train_dictionary(size, parts).as_bytes())
        except zstandard.ZstdError:  # too little text to select from: all of it is the dictionary
            built.append(b"".join(parts)[-dictionary_bytes:] or b"\n" * 8)
    measure = Dictionaries(*built, window_chars).difference
    kept = [(measure(text), value) for value in (1, 0) for text in texts[value][::4]]
    x, y = np.array(kept, float).T
    weight = np.where(y == 1, totals[1] / (y == 1).sum(), totals[0] / (y == 0).sum())
    slope, intercept = calibrate(x, y, weight * len(y) / weight.sum())
    return QualityModel(*built, float(slope), float(intercept), window_chars)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row: 0 to 1, higher for better text; null counts as empty."""
    shared = share(docs.sparkSession, model)
    rows = texts_of(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared_value(shared)
        measure = Dictionaries(fitted.good, fitted.bad, fitted.window).difference
        for ids, texts in slices(batches):
            scores = fitted.probability(np.fromiter(map(measure, texts), float, len(texts)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(scores)], ["doc_id", "score"])

    return rows.mapInArrow(run, id_and(rows, "score double"))


def accept(docs: DataFrame, model: QualityModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns."""
    shared = share(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared_value(shared)
        measure = Dictionaries(fitted.good, fitted.bad, fitted.window).difference
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                x = np.array([measure(text or "") for text in part.column(text_col).to_pylist()])
                yield part.filter(pa.array(fitted.probability(x) >= least))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id"):
    """Rows never trained on: one in ``FOLDS``, by the CRC-32 of the id's text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model trained on the labels that are not held out."""
    docs = read(spark, root, "documents")
    model = train(docs, read(spark, root, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))
