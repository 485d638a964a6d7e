"""Per-day rollups, daily caps, top-n and the merged per-user feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.ids import entry_order, first_delivery
from stridelake.functions.metrics import clean_activity
from stridelake.functions.time import utc_day
from stridelake.operators.sequence import number_rows


def daily_activity_rollup(fitness: DataFrame) -> DataFrame:
    """Per user and UTC day: events, steps, active seconds, calories and activities."""
    ev = first_delivery(fitness, "event_id").where(F.col("event_ts").isNotNull())
    return ev.groupBy("user_id", utc_day("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("step_increment"), F.lit(0)).cast("bigint").alias("steps"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).cast("bigint").alias("active_s"),
        F.coalesce(F.sum("calories_burned"), F.lit(0.0)).cast("double").alias("calories"),
        F.array_sort(F.collect_set(clean_activity("activity_type"))).alias("activities"),
    )


def daily_calorie_balance(nutrition: DataFrame, fitness: DataFrame) -> DataFrame:
    """Calories eaten against calories burned per user and day (one shuffle, union then group)."""
    eaten = first_delivery(nutrition, "log_id").where(F.col("log_ts").isNotNull()).select(
        "user_id", utc_day("log_ts").alias("day"), F.col("calories").cast("bigint").alias("kcal_in"),
        F.lit(None).cast("double").alias("kcal_out"), F.lit(1).alias("meal"))
    burned = first_delivery(fitness, "event_id").where(F.col("event_ts").isNotNull()).select(
        "user_id", utc_day("event_ts").alias("day"), F.lit(None).cast("bigint").alias("kcal_in"),
        F.col("calories_burned").cast("double").alias("kcal_out"), F.lit(0).alias("meal"))
    agg = eaten.unionByName(burned).groupBy("user_id", "day").agg(
        F.coalesce(F.sum("kcal_in"), F.lit(0)).cast("bigint").alias("intake"),
        F.coalesce(F.sum("kcal_out"), F.lit(0.0)).alias("burned"),
        F.sum("meal").cast("bigint").alias("meals"),
    )
    return agg.select("user_id", "day", "intake", "burned",
                      (F.col("intake") - F.col("burned")).alias("balance"), "meals")


def once_per_day(df: DataFrame, ts_col: str, keys: tuple[str, ...] = ("user_id",),
                 day_col: str = "day") -> DataFrame:
    """Keep the first arrival (smallest entry id) per key and UTC day.

    An aggregate (``min_by``) rather than a window, so partial aggregation runs
    before the shuffle and a hot key or a global (``keys=()``) cap still spreads
    its work across tasks. Null times share one null day per key.
    """
    cols = [c for c in df.columns]
    d = df.withColumn(day_col, utc_day(ts_col))
    order = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(entry_order("entry_id"))], F.col("entry_id"))
    kept = d.groupBy(*keys, day_col).agg(F.min_by(F.struct(*cols), order).alias("r"))
    return kept.select(*[F.col(f"r.{c}").alias(c) for c in cols], F.col(day_col))


def once_per_day_feedback(feedback: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    fb = first_delivery(feedback, "feedback_id").select(
        "feedback_id", "entry_id", "user_id", "event_ts", "mood", "energy", "perceived_exertion",
        "soreness_level")
    kept = once_per_day(fb, "event_ts", keys)
    return kept.select("feedback_id", "entry_id", "user_id", "day", "event_ts", "mood", "energy",
                       "perceived_exertion", "soreness_level")


def daily_cap(df: DataFrame, ts_col: str, n: int = 3, keys: tuple[str, ...] = ("user_id",),
              rank_col: str = "arrival_rank") -> DataFrame:
    """At most ``n`` rows per key and UTC day, earliest arrivals first.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    d = df.withColumn("day", utc_day(ts_col))
    w = Window.partitionBy(*keys, "day").orderBy(*entry_order("entry_id"), F.col("entry_id"))
    return d.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))


def daily_meal_cap(nutrition: DataFrame, n: int = 3) -> DataFrame:
    logs = first_delivery(nutrition, "log_id")
    return daily_cap(logs, "log_ts", n).select(
        "log_id", "entry_id", "user_id", "day", "arrival_rank", "meal_type", "calories")


def last_n_events(fitness: DataFrame, n: int = 30, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Newest ``n`` events per key, newest first (partial top-n before the shuffle)."""
    ev = first_delivery(fitness, "event_id").where(F.col("event_ts").isNotNull())
    if not keys:
        # Global newest n: a top-n (per-partition top n, one merge), then rank the n rows.
        ev = ev.orderBy(F.col("event_ts").desc(), F.col("event_id").desc()).limit(n)
    w = Window.partitionBy(*keys).orderBy(F.col("event_ts").desc(), F.col("event_id").desc())
    return ev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        *keys, F.col("rank").cast("int"), "event_id", "event_ts", "activity_type", "heart_rate_bpm",
        "step_increment")


def merged_activity_feed(fitness: DataFrame, sleep: DataFrame, nutrition: DataFrame,
                         feedback: DataFrame) -> DataFrame:
    """All records of a user in one time-ordered feed, numbered from 1.

    Numbering uses :func:`number_rows`, which splits a hot user's history over
    many range partitions instead of sorting it in one task.
    """
    parts = [
        (fitness, "fitness", "event_id", "event_ts"),
        (sleep, "sleep", "session_id", "end_ts"),
        (nutrition, "nutrition", "log_id", "log_ts"),
        (feedback, "feedback", "feedback_id", "event_ts"),
    ]
    feed = None
    for df, name, key, ts in parts:
        rows = first_delivery(df, key).where(F.col(ts).isNotNull()).select(
            "user_id", F.lit(name).alias("stream"), F.col(key).alias("record_id"),
            F.col(ts).alias("event_time"))
        feed = rows if feed is None else feed.unionByName(rows)
    numbered = number_rows(feed, "user_id", ["event_time", "stream", "record_id"], "seq")
    return numbered.select("user_id", "seq", "stream", "record_id", "event_time")


_DEDUP = """QUALIFY row_number() OVER (PARTITION BY {key}
      ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1"""
_ENTRY = "CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)"

# DuckDB statements over views named like the tables.
DAILY_ACTIVITY_ROLLUP_SQL = f"""
WITH f AS (SELECT * FROM fitness_events {_DEDUP.format(key='event_id')})
SELECT user_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
  CAST(coalesce(sum(step_increment), 0) AS BIGINT) AS steps,
  CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS active_s,
  CAST(coalesce(sum(calories_burned), 0) AS DOUBLE) AS calories,
  coalesce(list(DISTINCT lower(trim(activity_type)) ORDER BY lower(trim(activity_type)))
           FILTER (WHERE activity_type IS NOT NULL), []) AS activities
FROM f WHERE event_ts IS NOT NULL GROUP BY ALL"""

DAILY_CALORIE_BALANCE_SQL = f"""
WITH n AS (SELECT * FROM nutrition_logs {_DEDUP.format(key='log_id')}),
f AS (SELECT * FROM fitness_events {_DEDUP.format(key='event_id')}),
u AS (SELECT user_id, CAST(log_ts AT TIME ZONE 'UTC' AS DATE) AS day, calories AS kin, NULL::DOUBLE AS kout, 1 AS meal
      FROM n WHERE log_ts IS NOT NULL
      UNION ALL SELECT user_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE), NULL, calories_burned, 0
      FROM f WHERE event_ts IS NOT NULL),
a AS (SELECT user_id, day, CAST(coalesce(sum(kin), 0) AS BIGINT) AS intake,
             CAST(coalesce(sum(kout), 0) AS DOUBLE) AS burned, CAST(sum(meal) AS BIGINT) AS meals
      FROM u GROUP BY ALL)
SELECT user_id, day, intake, burned, intake - burned AS balance, meals FROM a"""

ONCE_PER_DAY_FEEDBACK_SQL = f"""
WITH b AS (SELECT * FROM feedback_events {_DEDUP.format(key='feedback_id')})
SELECT feedback_id, entry_id, user_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, event_ts, mood, energy,
       perceived_exertion, soreness_level
FROM b QUALIFY row_number() OVER (PARTITION BY user_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE)
                                  ORDER BY {_ENTRY}) = 1"""

DAILY_MEAL_CAP_SQL = f"""
WITH n AS (SELECT * FROM nutrition_logs {_DEDUP.format(key='log_id')}),
r AS (SELECT *, CAST(log_ts AT TIME ZONE 'UTC' AS DATE) AS day,
             row_number() OVER (PARTITION BY user_id, CAST(log_ts AT TIME ZONE 'UTC' AS DATE) ORDER BY {_ENTRY}) AS rk
      FROM n)
SELECT log_id, entry_id, user_id, day, CAST(rk AS INTEGER) AS arrival_rank, meal_type, calories FROM r WHERE rk <= 3"""

LAST_N_EVENTS_SQL = f"""
WITH f AS (SELECT * FROM fitness_events {_DEDUP.format(key='event_id')}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC) AS rk
      FROM f WHERE event_ts IS NOT NULL)
SELECT user_id, CAST(rk AS INTEGER) AS rank, event_id, event_ts, activity_type, heart_rate_bpm, step_increment
FROM r WHERE rk <= 30"""

MERGED_ACTIVITY_FEED_SQL = f"""
WITH u AS (
  SELECT user_id, 'fitness' AS stream, event_id AS record_id, event_ts AS event_time FROM
    (SELECT * FROM fitness_events {_DEDUP.format(key='event_id')}) WHERE event_ts IS NOT NULL
  UNION ALL SELECT user_id, 'sleep', session_id, end_ts FROM
    (SELECT * FROM sleep_sessions {_DEDUP.format(key='session_id')}) WHERE end_ts IS NOT NULL
  UNION ALL SELECT user_id, 'nutrition', log_id, log_ts FROM
    (SELECT * FROM nutrition_logs {_DEDUP.format(key='log_id')}) WHERE log_ts IS NOT NULL
  UNION ALL SELECT user_id, 'feedback', feedback_id, event_ts FROM
    (SELECT * FROM feedback_events {_DEDUP.format(key='feedback_id')}) WHERE event_ts IS NOT NULL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_time, stream, record_id) AS seq,
       stream, record_id, event_time
FROM u"""
