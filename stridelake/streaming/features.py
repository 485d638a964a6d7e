"""Step features kept up to date while fitness events, feedback and sleep stream in, in any order.

What is known about a user is kept per UTC day. A day has a small summary: its number
of steps, its last heart rates and step counts, and its last exertion and sleep
quality. From the summaries follows what every day starts with, so a late record
makes only those days be computed again that hold it or now start differently, which
ends after a few days. The steps' numbers are not stored: readers add up the earlier
days' counts, so no later day has to be rewritten for a shift.

Every micro-batch appends to four tables, each in a folder of its own that a re-run
batch replaces:

* ``ids``: deliveries that are the first of their record so far, by hash of the id,
  so that a batch reads only the part that can hold its own records;
* ``records``: the same with their values, by day. A record whose earlier delivery
  turns up on another day, or without a time, is struck out on the old one;
* ``features``: the steps of the days computed;
* ``days``: their summaries and what they started with. Written last: a reader uses
  the features of the newest summary.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions.ids import entry_millis, entry_seq
from stridelake.functions.time import utc_day
from stridelake.operators.agent import MAX_EPISODE_STEPS, STEP_FEATURES_CTES, WINDOW_SIZE
from stridelake.session import use_utc
from stridelake.streaming.snapshots import read_if_written

OUTPUT = T.StructType([T.StructField(name, kind()) for name, kind in {
    "user_id": T.StringType, "step": T.LongType, "event_id": T.StringType, "avg_hr": T.DoubleType, "avg_step": T.DoubleType,
    "exertion": T.DoubleType, "sleep_quality": T.DoubleType, "nutrition_score": T.DoubleType, "episode": T.LongType,
    "episode_step": T.IntegerType}.items()])
SIGNAL, STEP = 0, 1  # at one instant, signals come before steps
LATEST = 2 ** 62  # stands for an entry id without a number
ID_PARTS = 64


def timeline(fitness: DataFrame, feedback: DataFrame, sleep: DataFrame, quality_scale: float = 100.0) -> DataFrame:
    """Steps and signals in one layout: whose and which record, its place in the streams, its time and its values."""
    def rows(df: DataFrame, source: str, kind: int, record: str, time: str, **values: Column) -> DataFrame:
        order = F.struct(F.coalesce(entry_millis("entry_id"), F.lit(LATEST)).alias("millis"),
                         F.coalesce(entry_seq("entry_id"), F.lit(LATEST)).alias("seq"), "entry_id")
        return df.select("user_id", F.lit(source).alias("source"), F.col(record).alias("record"), order.alias("entry"),
                         F.col(time).alias("t"), F.lit(kind).alias("kind"),
                         *[values.get(name, F.lit(None)).cast("double").alias(name) for name in ("hr", "steps", "exertion", "quality")])

    return (rows(fitness, "fitness", STEP, "event_id", "event_ts", hr=F.coalesce("heart_rate_bpm", F.lit(0)),
                 steps=F.coalesce("step_increment", F.lit(0)))
            .unionByName(rows(feedback, "feedback", SIGNAL, "feedback_id", "event_ts", exertion=F.col("perceived_exertion")))
            .unionByName(rows(sleep, "sleep", SIGNAL, "session_id", "end_ts", quality=F.col("quality") / quality_scale)))


def first_of(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the smallest entry id."""
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*[c for c in rows.columns if c not in keys]), "entry").alias("_row")).select(*keys, "_row.*")


class FeatureStore:
    """``foreachBatch`` sink for rows of :func:`timeline`, and reader of the result."""

    def __init__(self, location: str, window_size: int = WINDOW_SIZE):
        self.location, self.tail = location, window_size - 1

    def stored(self, spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
        rows = read_if_written(spark, os.path.join(self.location, table))
        return rows if rows is None or before is None else rows.where(F.col("batch") < before)

    def append(self, rows: DataFrame, table: str, batch_id: int, by: str | None = None) -> None:
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(os.path.join(self.location, table, f"batch={int(batch_id):012d}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = use_utc(batch.sparkSession)
        new = self.first_deliveries(spark, batch, batch_id).persist()
        try:
            self.append(new.select("source", "record", "entry", "user_id", "day", "part"), "ids", batch_id, by="part")
            here = new.where("day is not null").withColumn("struck", F.lit(False))
            moved = new.where("old.day is not null and not (day <=> old.day and user_id <=> old.user_id)")
            gone = moved.withColumns({"user_id": F.col("old.user_id"), "day": F.col("old.day"), "struck": F.lit(True)})
            self.append(here.unionByName(gone).drop("old", "part"), "records", batch_id, by="day")
        finally:
            new.unpersist()
        written = read_if_written(spark, os.path.join(self.location, "records", f"batch={int(batch_id):012d}"))
        if written is not None:
            self.refresh(spark, written.select("user_id", "day").distinct(), batch_id)

    def first_deliveries(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that come before every stored delivery of theirs; ``old`` says where that one is."""
        part = F.pmod(F.xxhash64("source", "record"), F.lit(ID_PARTS)).cast("int")
        new = first_of(batch, ["source", "record"]).withColumns({"part": part, "day": utc_day("t")})
        ids = self.stored(spark, "ids", before=batch_id)
        if ids is None:
            return new.withColumn("old", F.lit(None).cast("struct<entry:struct<millis:bigint,seq:bigint,entry_id:string>,user_id:string,day:date>"))
        parts = [row.part for row in new.select("part").distinct().collect()]  # ID_PARTS at most
        known = first_of(ids.where(F.col("part").isin(parts)).select("source", "record", "entry", "user_id", F.col("day").cast("date")),
                         ["source", "record"])
        known = known.select("source", "record", F.struct("entry", "user_id", "day").alias("old"))
        return new.join(known, ["source", "record"], "left").where("old is null or entry < old.entry")

    def records_of(self, spark: SparkSession, days: DataFrame) -> DataFrame:
        """All records that count on the given user days."""
        dates = [row.day for row in days.select("day").distinct().collect()]  # prunes the scan to their folders
        rows = self.stored(spark, "records").where(F.col("day").isin(dates)).join(days.select("user_id", "day"), ["user_id", "day"], "left_semi")
        return first_of(rows.drop("batch"), ["user_id", "day", "source", "record"]).where("not struck")

    def summaries(self, records: DataFrame) -> DataFrame:
        """``user_id, day, steps_n, last_steps, exertion, quality``: what later days need to know of a day."""
        latest = Window.partitionBy("user_id", "day", "kind").orderBy(F.desc("t"), F.desc("record"))
        place = F.struct("t", "record")
        return records.withColumn("back", F.row_number().over(latest)).groupBy("user_id", "day").agg(
            F.count_if(F.col("kind") == STEP).alias("steps_n"),
            F.sort_array(F.collect_list(F.when((F.col("kind") == STEP) & (F.col("back") <= self.tail), F.struct("t", "record", "hr", "steps")))).alias("last"),
            *[F.max_by(name, F.when(F.col(name).isNotNull(), place)).alias(name) for name in ("exertion", "quality")],
        ).withColumn("last_steps", F.transform("last", lambda s: F.struct(s["hr"].alias("hr"), s["steps"].alias("steps")))).drop("last")

    def with_starts(self, days: DataFrame) -> DataFrame:
        """Add ``start``: the last steps and signals of the user's earlier days. Each day adds at least one step, so as
        many days as the window has steps are enough."""
        earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        stepped = Window.partitionBy("user_id", F.col("steps_n") > 0).orderBy("day").rowsBetween(-max(self.tail, 1), -1)
        steps = F.flatten(F.collect_list("last_steps").over(stepped))
        last = F.slice(steps, F.greatest(F.size(steps) - self.tail, F.lit(0)) + 1, self.tail) if self.tail else F.slice(steps, 1, 0)
        return days.withColumn("start", F.struct(last.alias("steps"), *[
            F.last(name, ignorenulls=True).over(earlier).alias(name) for name in ("exertion", "quality")]))

    def refresh(self, spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        """Compute the touched user days again, and those that start differently now."""
        fresh = touched.join(self.summaries(self.records_of(spark, touched)), ["user_id", "day"], "left").withColumns({
            "steps_n": F.coalesce("steps_n", F.lit(0)), "last_steps": F.coalesce("last_steps", F.array().cast("array<struct<hr:double,steps:double>>")),
            "batch": F.lit(batch_id).cast("long")})
        stored = self.stored(spark, "days", before=batch_id)
        known = fresh.withColumn("was", F.lit(None).cast("struct<steps:array<struct<hr:double,steps:double>>,exertion:double,quality:double>"))
        if stored is not None:
            own = stored.join(touched.select("user_id").distinct(), "user_id", "left_semi").withColumnRenamed("start", "was")
            known = known.unionByName(own.withColumn("batch", F.col("batch").cast("long")))
        started = self.with_starts(newest(known))
        due = started.where((F.col("batch") == batch_id) | ~F.col("start").eqNullSafe(F.col("was"))).drop("was", "batch").persist()
        try:
            self.append(self.features(self.records_of(spark, due), due), "features", batch_id)
            self.append(due, "days", batch_id)
        finally:
            due.unpersist()

    def features(self, records: DataFrame, days: DataFrame) -> DataFrame:
        """Every step's place in its day and its features, given what the day starts with."""
        rows = records.join(days.select("user_id", "day", "start"), ["user_id", "day"])
        upto = Window.partitionBy("user_id", "day").orderBy("t", "kind", "record")
        filled = rows.select("user_id", "day", "record", "kind", "t", "hr", "steps", "start", *[
            F.coalesce(F.last(name, ignorenulls=True).over(upto), F.col(f"start.{name}"), F.lit(0.0)).alias(name) for name in ("exertion", "quality")])
        own = Window.partitionBy("user_id", "day").orderBy("t", "record")
        recent = own.rowsBetween(-self.tail, 0)
        steps = filled.where(F.col("kind") == STEP).withColumns({"place": F.row_number().over(own)})
        missing = F.greatest(F.lit(self.tail + 1) - F.col("place"), F.lit(0))
        before = F.filter("start.steps", lambda s, i: i >= F.size("start.steps") - missing)

        def mean(name: str) -> Column:
            total = F.aggregate(before, F.lit(0.0), lambda s, x: s + x[name])
            return (F.sum(name).over(recent) + total) / (F.count(F.lit(1)).over(recent) + F.size(before))

        return steps.select("user_id", "day", F.col("place").cast("long").alias("place"), F.col("record").alias("event_id"),
                            mean("hr").alias("avg_hr"), mean("steps").alias("avg_step"), "exertion", F.col("quality").alias("sleep_quality"))

    def read(self, spark: SparkSession, max_episode_steps: int = MAX_EPISODE_STEPS) -> DataFrame:
        """All steps with their numbers and features, as of the last complete batch."""
        days = self.stored(spark, "days")
        if days is None:
            return spark.createDataFrame([], OUTPUT)
        earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        current = newest(days.select("user_id", "day", "batch", "steps_n")).where("steps_n > 0").select(
            "user_id", "day", "batch", F.coalesce(F.sum("steps_n").over(earlier), F.lit(0)).alias("before"))
        step = F.col("before") + F.col("place")
        rows = self.stored(spark, "features").join(current, ["user_id", "day", "batch"]).withColumns({
            "step": step, "nutrition_score": F.lit(0.0), "episode": F.floor((step - 1) / max_episode_steps),
            "episode_step": F.pmod(step - 1, F.lit(max_episode_steps)) + 1})
        return rows.select(*[F.col(field.name).cast(field.dataType) for field in OUTPUT])


def newest(days: DataFrame) -> DataFrame:
    """Per user day, the row of the latest batch."""
    keys = ["user_id", "day"]
    return days.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in days.columns if c not in keys]), "batch").alias("_row")).select(*keys, "_row.*")


def start(spark: SparkSession, fitness: DataFrame, feedback: DataFrame, sleep: DataFrame, location: str, checkpoint: str, trigger: dict | None = None):
    """Keep the features at ``location`` up to date; a restart with the same checkpoint goes on where it stopped."""
    return (timeline(fitness, feedback, sleep).writeStream.foreachBatch(FeatureStore(location))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "60 seconds"})).start())


# DuckDB statement over views named like the tables: the final step features.
FEATURE_STREAM_SQL = "WITH " + STEP_FEATURES_CTES + """
SELECT user_id, step, event_id, avg_hr, avg_step, exertion, sleep_quality, nutrition_score,
       CAST(episode AS BIGINT) AS episode, episode_step FROM feat"""
