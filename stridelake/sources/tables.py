"""Scanning stored tables.

Tables live as one dataset per name under a root folder (``<root>/<name>.parquet``
by default). Readers stay lazy so that Catalyst pushes filters and column
pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.session import use_utc


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


# Schemas already inferred in this process, by (format, path): input tables are
# read-only, so later scans skip the footer read.
_SCHEMAS: dict[tuple[str, str], object] = {}


def read_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
               where: Column | str | None = None, schema=None,
               options: dict[str, str] | None = None, reuse_schema: bool = True) -> DataFrame:
    """Scan one stored table, optionally filtered; drops a storage ``_id`` column.

    ``location`` is the root folder holding ``<name>.<fmt>``. ``fmt`` and ``options``
    pass straight to ``spark.read``, so any public connector works the same way.
    With ``reuse_schema`` the schema inferred on first read is reused by later
    reads of the same path in this process.
    """
    use_utc(spark)
    path = table_path(location, name, fmt)
    reader = spark.read.format(fmt).options(**(options or {}))
    cached = _SCHEMAS.get((fmt, path)) if reuse_schema and schema is None else None
    if schema is not None or cached is not None:
        reader = reader.schema(schema if schema is not None else cached)
    df = reader.load(path)
    if reuse_schema and schema is None and cached is None:
        _SCHEMAS[(fmt, path)] = df.schema
    if "_id" in df.columns:
        df = df.drop("_id")
    if where is not None:
        df = df.where(where)
    return df


def stream_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> tuple[str, str | None]:
    """Folder and file name filter by which a stream reads one stored table.

    Spark streams folders. A table may be one, or a single file in ``root``, which the filter then picks.
    """
    path = table_path(root, name, fmt)
    file = os.path.basename(path)
    files = read_table(spark, name, root, fmt).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{file}") and not files[0].endswith(f"/{file}/{file}"):
        return root, file
    return path, None


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back: computed once, however many steps follow."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).fitness_events``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, name, self.root, self.fmt)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.root, self.fmt)


def match(df: DataFrame, *predicates: Column, **equalities) -> DataFrame:
    """Conjunctive filter: ``match(df, user_id=u, type="workout")``; lists mean ``isin``."""
    cond = F.lit(True)
    for column, value in equalities.items():
        if isinstance(value, (list, tuple, set)):
            cond = cond & F.col(column).isin(list(value))
        else:
            cond = cond & (F.col(column) == F.lit(value))
    for pred in predicates:
        cond = cond & pred
    return df.where(cond)
