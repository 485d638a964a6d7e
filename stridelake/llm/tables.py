"""Helpers shared by the corpus operators: input columns, text batches, run tables."""

from __future__ import annotations

import ctypes
import os
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, count, repeat
from operator import is_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.session import scratch_location

#: Rows turned into Python strings at a time, so that a batch of long texts never exists twice.
SLICE_ROWS = 256


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` of a table, whatever else it holds; a null text is empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def id_and(docs: DataFrame, ddl: str) -> T.StructType:
    """Schema of ``doc_id``, typed as in ``docs``, followed by the columns of ``ddl``."""
    return T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)]
                        + T.StructType.fromDDL(ddl).fields)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """``(ids, texts)`` in slices of a bounded number of rows."""
    return_memory()
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield part.column("doc_id"), part.column("text").to_pylist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared run folder and read it back.

    Cuts the lineage at a copy that survives lost executors and is computed once,
    however many later steps read it.
    """
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of this package's own classes, for ``shared_value``."""
    return spark.sparkContext.broadcast([cloudpickle.dumps(value)])


def return_memory() -> None:
    """Give freed memory back to the system: a Python worker outlives the jobs it has run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def shared_value(shared: Broadcast):
    """The object given to ``share``: made once per worker, and kept for its next tasks."""
    box = shared.value
    if isinstance(box[0], bytes):
        return_memory()
        box[0] = pickle.loads(box[0])
    return box[0]


class Remembered(dict):
    """Values of short text units (words, pre-tokens), each worked out once per worker.

    As part of an object given to ``share``, it outlives the single task: a Python worker
    keeps what it has learned for its next tasks. When it holds ``max_chars``
    characters it starts again from the entries it was made with.
    """

    def __init__(self, first: dict | None = None, max_chars: int = 8_000_000):
        super().__init__(first or {})
        self.first, self.max_chars, self.chars = first or {}, max_chars, 0

    def learn(self, units: Iterable[str], values_of: Callable[[list[str]], Iterable]) -> None:
        """Make sure that every one of ``units`` has its value."""
        wanted = set(units)
        missing = wanted.difference(self)
        if self.chars > self.max_chars:
            self.clear()
            self.update(self.first)
            self.chars, missing = 0, wanted.difference(self)
        new = list(missing)
        self.update(zip(new, values_of(new), strict=True))
        self.chars += sum(map(len, new))

    def look_up(self, units: list[str], values_of: Callable[[list[str]], Iterable]) -> list:
        """The values of ``units``, each looked up once; those not known yet are learned."""
        found = list(map(self.get, units))
        gaps = list(compress(count(), map(is_, found, repeat(None))))
        if gaps:
            missing = list({units[i] for i in gaps})
            if self.chars > self.max_chars:
                self.clear()
                self.update(self.first)
                self.chars = 0
            new = dict(zip(missing, values_of(missing), strict=True))
            self.update(new)
            self.chars += sum(map(len, missing))
            for i in gaps:
                found[i] = new[units[i]]
        return found
