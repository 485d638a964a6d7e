"""Merge the small files of a partitioned table without disturbing its readers.

Merged files go to a folder beside the table, under the name of the run that wrote
them. The run then publishes which files they replace, in one file that is there or
not. :func:`read_compacted` follows what has been published: it reads a replaced
file or the one that replaces it, never both or neither, also while a run is going
on, and a run that stops halfway has changed nothing. Files are never deleted here;
those that ``replaced`` names can go once no reader is using them.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.session import use_utc
from stridelake.streaming.snapshots import read_if_written

TARGET_BYTES = 128 << 20


def _beside(location: str, name: str) -> str:
    return f"{location.rstrip('/')}-{name}"


def _folder_value(column: str) -> Column:
    """A partition's value as its folder's name has it."""
    return F.coalesce(F.col(column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))


def live_files(spark: SparkSession, location: str, by: str) -> DataFrame:
    """``path, length, merged`` and the partition's value (as text) of every file that readers see.

    Only file names and sizes are read.
    """
    def files(folder: str, merged: bool) -> DataFrame:
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(folder)
        value = F.url_decode(F.regexp_extract("path", rf"/{by}=([^/]*)/", 1))
        run = F.regexp_extract("path", r"/run=([^/]*)/", 1) if merged else F.lit(None).cast("string")
        return listed.select("path", "length", value.alias(by), run.alias("run"), F.lit(merged).alias("merged"))

    replaced = read_if_written(spark, _beside(location, "replaced"))
    if replaced is None:
        return files(location, False).drop("run")
    runs = replaced.select("run").distinct()
    both = files(location, False).unionByName(files(_beside(location, "merged"), True).join(runs, "run", "left_semi"))
    return both.join(replaced.select("path"), "path", "left_anti").drop("run")


def read_files(spark: SparkSession, location: str, files: list) -> DataFrame:
    """The rows of some live files, with the partition column."""
    schema = spark.read.parquet(location).schema
    parts = []
    for merged, base in ((False, location), (True, _beside(location, "merged"))):
        paths = [row.path for row in files if row.merged == merged]
        if paths:
            parts.append(spark.read.option("basePath", base).parquet(*paths).select(*[F.col(f.name).cast(f.dataType) for f in schema]))
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionAll(parts[1])


def read_compacted(spark: SparkSession, location: str, by: str) -> DataFrame:
    """The table's rows as last published."""
    return read_files(spark, location, live_files(spark, location, by).collect())


def publish(spark: SparkSession, location: str, run: str, replaced: list[str]) -> None:
    """Switch readers from ``replaced`` to the run's files: one small file that appears at once."""
    rows = spark.createDataFrame([(path, run) for path in replaced], "path string, run string")
    rows.coalesce(1).write.mode("append").parquet(_beside(location, "replaced"))


def compact(spark: SparkSession, location: str, by: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each partition that has more than its size needs; partition, rows, files before and after.

    A partition of at most ``target_bytes`` ends as one file, a larger one as several of
    about that size. Partitions whose files have all been merged before are left alone.
    """
    use_utc(spark)
    present = live_files(spark, location, by)
    sizes = present.groupBy(by).agg(F.ceil(F.sum("length") / target_bytes).alias("pieces"), F.count("*").alias("files_before"),
                                    F.bool_and("merged").alias("done")).collect()  # one row per partition
    before = spark.createDataFrame([tuple(row) for row in sizes], f"{by} string, pieces long, files_before long, done boolean")
    due = [row for row in sizes if row.files_before > row.pieces and not row.done]
    firsts = itertools.accumulate((row.pieces for row in due), initial=0)
    tasks = spark.createDataFrame([(row[by], row.pieces, first) for row, first in zip(due, firsts)], "_value string, _pieces long, _first long")
    files = present.join(tasks, F.col(by) == F.col("_value")).select("path", "merged").collect()  # names only, as Spark's own listing holds them
    if files:
        run, total = uuid.uuid4().hex, sum(row.pieces for row in due)
        rows = read_files(spark, location, files)
        # Every piece of every partition has a task of its own. A value that reads back unlike its folder's name goes by its hash.
        piece = F.pmod(F.xxhash64(*[c for c in rows.columns if c != by]), F.col("_pieces"))
        task = F.coalesce(F.col("_first") + piece, F.pmod(F.xxhash64(by), F.lit(total)))
        (rows.join(F.broadcast(tasks), _folder_value(by) == F.col("_value"), "left")
         .repartitionById(total, task.cast("int")).select(*rows.columns)
         .write.partitionBy(by).parquet(f"{_beside(location, 'merged')}/run={run}"))
        publish(spark, location, run, [row.path for row in files])
    after = live_files(spark, location, by).groupBy(by).agg(F.count("*").alias("files_after"))
    rows = read_compacted(spark, location, by).groupBy(F.col(by).alias("value")).agg(F.count("*").alias("rows"))
    return (rows.join(before.join(after, by), _folder_value("value") == F.col(by))
            .select(F.col("value").alias(by), "rows", "files_before", "files_after"))
