"""Merging small files: same rows, one switch, nothing left to do for a second run."""

import os

import pytest
from pyspark.sql import functions as F

from stridelake.sources import compaction


@pytest.fixture()
def table(spark, scratch_dir):
    """Made-up rows in four appends, two partitions and one for null, repeated rows among them."""
    location = os.path.join(scratch_dir, "events")
    rows = spark.range(400).select((F.col("id") % 150).alias("id"), F.when(F.col("id") % 3 < 2, F.make_date(F.lit(2026), F.lit(3), (F.col("id") % 3 + 1).cast("int"))).alias("day"))
    for i in range(4):
        rows.where(F.col("id") % 4 == i).coalesce(1).write.mode("append").partitionBy("day").parquet(location)
    return location


def content(df):
    return sorted(map(str, df.select("id", "day").collect()))


def test_small_files_become_one(spark, table):
    before = content(spark.read.parquet(table))
    got = {str(r.day): tuple(r)[1:] for r in compaction.compact(spark, table, "day").collect()}
    assert {day: sizes[1:] for day, sizes in got.items()} == {"None": (4, 1), "2026-03-01": (4, 1), "2026-03-02": (4, 1)}
    assert sum(rows for rows, _, _ in got.values()) == 400
    assert content(compaction.read_compacted(spark, table, "day")) == content(spark.read.parquet(table)) == before
    files = sorted(compaction.live_files(spark, table, "day").collect())
    assert {tuple(r)[2:] for r in compaction.compact(spark, table, "day").collect()} == {(1, 1)}
    assert sorted(compaction.live_files(spark, table, "day").collect()) == files


def test_rows_appended_later_are_merged_too(spark, table):
    compaction.compact(spark, table, "day")
    spark.sql("select 1000L id, date'2026-03-02' day").write.mode("append").partitionBy("day").parquet(table)
    before = content(compaction.read_compacted(spark, table, "day"))
    assert before == content(spark.read.parquet(table))
    got = {str(r.day): (r.files_before, r.files_after) for r in compaction.compact(spark, table, "day").collect()}
    assert got == {"None": (1, 1), "2026-03-01": (1, 1), "2026-03-02": (2, 1)}
    assert content(compaction.read_compacted(spark, table, "day")) == before


def test_a_run_that_stops_halfway_changes_nothing(spark, table, monkeypatch):
    before = content(spark.read.parquet(table))
    with monkeypatch.context() as stop:
        stop.setattr(compaction, "publish", lambda *given: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact(spark, table, "day")
    assert os.path.isdir(table + "-merged") and content(compaction.read_compacted(spark, table, "day")) == before
    compaction.compact(spark, table, "day")
    assert content(compaction.read_compacted(spark, table, "day")) == before


def test_a_large_partition_keeps_several_files(spark, table):
    size = compaction.live_files(spark, table, "day").groupBy("day").sum("length").agg(F.max("sum(length)")).first()[0]
    got = compaction.compact(spark, table, "day", target_bytes=size // 2).collect()
    assert all(1 < r.files_after < r.files_before for r in got)


def test_every_partition_is_merged_by_a_task_of_its_own(spark, scratch_dir):
    """Made-up rows on 24 days, in two appends."""
    location = os.path.join(scratch_dir, "events")
    rows = spark.range(240).select("id", F.make_date(F.lit(2026), F.lit(3), (F.col("id") % 24 + 1).cast("int")).alias("day"))
    for _ in range(2):
        rows.coalesce(1).write.mode("append").partitionBy("day").parquet(location)
    assert {tuple(r)[1:] for r in compaction.compact(spark, location, "day").collect()} == {(20, 2, 1)}
    files = compaction.live_files(spark, location, "day").collect()
    assert len({os.path.basename(r.path).split("-")[1] for r in files}) == len(files) == 24


def test_values_that_read_back_unlike_their_folders_are_kept(spark, scratch_dir):
    """Made-up rows whose partition folders are named 01 and 02, which Spark reads as 1 and 2."""
    location = os.path.join(scratch_dir, "events")
    for _ in range(2):
        spark.range(10).select("id", F.lpad(F.col("id") % 2 + 1, 2, "0").alias("day")).coalesce(1).write.mode("append").partitionBy("day").parquet(location)
    before = content(spark.read.parquet(location))
    compaction.compact(spark, location, "day")
    assert content(compaction.read_compacted(spark, location, "day")) == before
