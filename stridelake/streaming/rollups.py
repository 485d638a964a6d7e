"""Incremental per-user rollups over the fitness stream.

Both jobs drop exact repeats with streaming state bounded by a watermark on
arrival time (the entry id's millis) and write each micro-batch's output to a
place named for the batch (a snapshot version or a batch folder), so a stopped
job resumes from its checkpoint and a re-run micro-batch rewrites its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions.time import utc_day
from stridelake.session import use_utc
from stridelake.streaming import snapshots

DAILY_KEYS = ["user_id", "day"]
ID_PARTS = 64
DAILY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("steps", T.LongType()), T.StructField("workouts", T.LongType()),
    T.StructField("active_s", T.LongType()),
])


def fact_stream(spark: SparkSession, source: str, schema: T.StructType, path_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(source)


def daily_totals(events: DataFrame) -> DataFrame:
    """Per user and UTC day: steps, distinct events and active seconds (batch form,
    over events already reduced to one delivery each)."""
    return events.where(F.col("event_ts").isNotNull()).groupBy("user_id", utc_day("event_ts").alias("day")).agg(
        F.coalesce(F.sum("step_increment"), F.lit(0)).cast("bigint").alias("steps"),
        F.count(F.lit(1)).cast("bigint").alias("workouts"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).cast("bigint").alias("active_s"))


class DailyStepDeltas:
    """foreachBatch sink keeping daily totals exact under any delivery order.

    Per micro-batch: the smallest-entry delivery of each event in the batch is
    compared with the stored winner of that event, however old, in the parts of the
    store (by hash of the event id) that can hold it; where the new delivery wins,
    it is appended to the winners store and ``+new - old``
    contributions are appended to a per-day delta log. Totals are the delta log
    summed per (user, day); nothing is rewritten.
    """

    def __init__(self, location: str):
        self.location = location

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from stridelake.functions.ids import entry_millis, entry_seq, first_delivery
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.count() == 0:
                return
            b = first_delivery(batch, "event_id").select(
                "event_id", entry_millis("entry_id").alias("ms"), entry_seq("entry_id").alias("seq"),
                "user_id", utc_day("event_ts").alias("day"),
                F.coalesce("step_increment", F.lit(0)).cast("bigint").alias("steps"),
                F.coalesce("duration_s", F.lit(0)).cast("bigint").alias("active_s"),
                F.pmod(F.xxhash64("event_id"), F.lit(ID_PARTS)).cast("int").alias("part"))
            winners = os.path.join(self.location, "winners")
            old = self._stored(spark, winners, b, batch_id)
            if old is None:
                improved = b.withColumn("_replaces", F.lit(False))
                replaced = None
            else:
                j = b.alias("n").join(old.alias("o"), "event_id", "left")
                newer = F.col("o.ms").isNull() | (F.struct("n.ms", "n.seq") < F.struct("o.ms", "o.seq"))
                j = j.where(newer)
                improved = j.select("event_id", *[F.col(f"n.{c}").alias(c) for c in
                                                  ("ms", "seq", "user_id", "day", "steps", "active_s", "part")])
                replaced = j.where(F.col("o.ms").isNotNull()).select(
                    F.col("o.user_id").alias("user_id"), F.col("o.day").alias("day"),
                    (-F.col("o.steps")).alias("steps"), F.lit(-1).cast("bigint").alias("workouts"),
                    (-F.col("o.active_s")).alias("active_s"))
            improved = improved.select("event_id", "ms", "seq", "user_id", "day", "steps", "active_s", "part").persist()
            improved.repartition("part").write.mode("overwrite").partitionBy("part") \
                .parquet(os.path.join(winners, f"batch={int(batch_id):012d}"))
            plus = improved.select("user_id", "day", "steps", F.lit(1).cast("bigint").alias("workouts"),
                                   "active_s")
            deltas = plus if replaced is None else plus.unionByName(replaced)
            deltas = deltas.where(F.col("day").isNotNull()).groupBy("user_id", "day").agg(
                F.sum("steps").alias("steps"), F.sum("workouts").alias("workouts"),
                F.sum("active_s").alias("active_s"))
            deltas.hint("rebalance", "day").write.mode("overwrite").partitionBy("day") \
                .parquet(os.path.join(self.location, "deltas", f"batch={int(batch_id):012d}"))
            improved.unpersist()
        finally:
            batch.unpersist()

    def _stored(self, spark: SparkSession, winners: str, b: DataFrame, batch_id: int) -> DataFrame | None:
        """The delivery counted so far of each of the batch's events, however long ago it came."""
        stored = snapshots.read_if_written(spark, winners)
        if stored is None:
            return None
        parts = [row.part for row in b.select("part").distinct().collect()]  # ID_PARTS at most
        mine = stored.where((F.col("batch") != F.lit(int(batch_id))) & F.col("part").isin(parts)) \
            .join(b.select("event_id"), "event_id", "left_semi")
        order = F.struct("ms", "seq")
        best = mine.groupBy("event_id").agg(F.min_by(F.struct("ms", "seq", "user_id", "day", "steps", "active_s"),
                                                     order).alias("r"))
        return best.select("event_id", "r.*")


def read_daily_totals(spark: SparkSession, location: str) -> DataFrame:
    """Current totals: the delta log summed per (user, day); days left with no event drop out."""
    deltas = snapshots.read_if_written(spark, os.path.join(location, "deltas"))
    if deltas is None:
        return spark.createDataFrame([], DAILY_SCHEMA)
    totals = deltas.groupBy("user_id", "day").agg(
        F.sum("steps").cast("bigint").alias("steps"), F.sum("workouts").cast("bigint").alias("workouts"),
        F.sum("active_s").cast("bigint").alias("active_s"))
    return totals.where(F.col("workouts") > 0).select(*DAILY_SCHEMA.fieldNames())


def start_daily_steps(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                      path_glob: str | None = None, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None):
    """Start the daily totals query. Repeats and deliveries of one event are resolved by
    entry id against everything counted before, so no row is ever too late."""
    ev = fact_stream(spark, source, schema, path_glob, max_files_per_trigger)
    return (ev.writeStream.foreachBatch(DailyStepDeltas(target))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"}))
            .start())


def drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class DailyCap:
    """foreachBatch sink for an ``n``-per-key-and-day cap, exact in any arrival order.

    Each micro-batch appends, to a folder named for the batch, only its rows that
    make the top ``n`` of their key and day among themselves and the rows already
    kept for the days the batch touches (a partition-pruned read). Rows later
    pushed out stay stored but fall outside the cap that :func:`read_daily_cap`
    applies, so nothing is ever rewritten.
    """

    def __init__(self, location: str, ts_col: str, n: int, keys: tuple[str, ...], record_key: str):
        self.location, self.ts_col, self.n, self.keys, self.record_key = location, ts_col, n, keys, record_key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from stridelake.functions.ids import first_delivery
        from stridelake.operators.daily import daily_cap
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.count() == 0:
                return
            rows = first_delivery(batch, self.record_key).withColumn("_new", F.lit(True))
            both, stored = rows, snapshots.read_if_written(spark, self.location)
            if stored is not None:
                stored = stored.where(F.col("batch") != F.lit(int(batch_id)))
                days = rows.select(utc_day(self.ts_col).alias("day")).distinct()
                stored = stored.join(days, "day", "left_semi").drop("day", "batch") \
                    .select(*[F.col(c) for c in batch.columns]).withColumn("_new", F.lit(False))
                both = stored.unionByName(rows)
            kept = daily_cap(first_delivery(both, self.record_key), self.ts_col, self.n, self.keys)
            # Dealt out by day, or every task would write a file for every day.
            kept.where("_new").drop("_new", "arrival_rank").hint("rebalance", "day").write.mode("overwrite").partitionBy("day") \
                .parquet(os.path.join(self.location, f"batch={int(batch_id):012d}"))
        finally:
            batch.unpersist()


def read_daily_cap(spark: SparkSession, location: str, ts_col: str = "log_ts", n: int = 3,
                   keys: tuple[str, ...] = ("user_id",), record_key: str = "log_id",
                   schema: T.StructType | None = None) -> DataFrame:
    """The capped table: the cap applied over every kept row. With the log's ``schema``
    it can be read, empty, before the first row is kept."""
    from stridelake.functions.ids import first_delivery
    from stridelake.operators.daily import daily_cap
    stored = snapshots.read_if_written(spark, location) if schema else spark.read.parquet(location)
    stored = spark.createDataFrame([], schema) if stored is None else stored.drop("batch", "day")
    return daily_cap(first_delivery(stored, record_key), ts_col, n, keys)


def start_daily_cap(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                    ts_col: str = "log_ts", n: int = 3, keys: tuple[str, ...] = ("user_id",),
                    record_key: str = "log_id", path_glob: str | None = None, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None):
    """Stream a log table through the daily cap (three meals per user and day by default)."""
    ev = fact_stream(spark, source, schema, path_glob, max_files_per_trigger)
    return (ev.writeStream.foreachBatch(DailyCap(target, ts_col, n, keys, record_key))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"}))
            .start())


# DuckDB statement over views named like the tables: the final daily totals.
DAILY_STEPS_SQL = """
WITH f AS (SELECT * FROM fitness_events QUALIFY row_number() OVER (PARTITION BY event_id
      ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1)
SELECT user_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(coalesce(sum(step_increment), 0) AS BIGINT) AS steps, count(*) AS workouts,
       CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS active_s
FROM f WHERE event_ts IS NOT NULL GROUP BY ALL"""
