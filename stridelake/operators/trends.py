"""Extra weekly views for coaching: activity mix and sleep regularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.ids import first_delivery
from stridelake.functions.metrics import clean_activity, seconds_between
from stridelake.functions.time import week_start


def weekly_activity_mix(fitness: DataFrame) -> DataFrame:
    """Minutes and share of active time per activity, per user and week.

    One aggregate per (user, week, activity), then a window over the user's
    week (a handful of activities) for the share.
    """
    ev = first_delivery(fitness, "event_id").where(F.col("event_ts").isNotNull())
    per = ev.groupBy("user_id", week_start("event_ts").alias("week_start"),
                     F.coalesce(clean_activity("activity_type"), F.lit("unknown")).alias("activity")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.coalesce(F.sum("duration_s"), F.lit(0)) / 60.0).alias("minutes"))
    from pyspark.sql import Window
    week = Window.partitionBy("user_id", "week_start")
    total = F.sum("minutes").over(week)
    return per.withColumn("share", F.when(total > 0, F.col("minutes") / total).otherwise(F.lit(0.0)))


def weekly_sleep_regularity(sleep: DataFrame) -> DataFrame:
    """Per user and week of the night's end: nights, mean hours, and the spread
    (population standard deviation, in minutes) of bedtimes, measured from noon
    so that nights either side of midnight compare."""
    s = first_delivery(sleep, "session_id").where(
        F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    day_us = 86_400_000_000
    since_noon = F.pmod(F.unix_micros("start_ts") - day_us // 2, F.lit(day_us)) / 60_000_000.0
    return s.groupBy("user_id", week_start("end_ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("nights"),
        F.avg(seconds_between("start_ts", "end_ts") / 3600.0).alias("avg_hours"),
        F.stddev_pop(since_noon).alias("bedtime_spread_min"))


_DEDUP = """QUALIFY row_number() OVER (PARTITION BY {key}
      ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1"""

# DuckDB statements over views named like the tables.
WEEKLY_ACTIVITY_MIX_SQL = f"""
WITH f AS (SELECT * FROM fitness_events {_DEDUP.format(key='event_id')}),
per AS (SELECT user_id, CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS DATE) AS week_start,
               coalesce(lower(trim(activity_type)), 'unknown') AS activity, count(*) AS events,
               coalesce(sum(duration_s), 0) / 60.0 AS minutes
        FROM f WHERE event_ts IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(minutes) OVER w > 0 THEN minutes / sum(minutes) OVER w ELSE 0.0 END AS share
FROM per WINDOW w AS (PARTITION BY user_id, week_start)"""

WEEKLY_SLEEP_REGULARITY_SQL = f"""
WITH s AS (SELECT * FROM sleep_sessions {_DEDUP.format(key='session_id')})
SELECT user_id, CAST(date_trunc('week', end_ts AT TIME ZONE 'UTC') AS DATE) AS week_start, count(*) AS nights,
       avg((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 / 3600.0) AS avg_hours,
       stddev_pop(((epoch_us(start_ts) - 43200000000) % 86400000000 + 86400000000) % 86400000000 / 60000000.0)
         AS bedtime_spread_min
FROM s WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts GROUP BY ALL"""


# Heart-rate zones as shares of maximum heart rate: name and lower bound, in order.
HR_ZONES = [("below", 0.0), ("z1", 0.5), ("z2", 0.6), ("z3", 0.7), ("z4", 0.8), ("z5", 0.9)]


def hr_zone_minutes_weekly(fitness: DataFrame, users: DataFrame) -> DataFrame:
    """Minutes and events per heart-rate zone, per user and week.

    The zone is the reading's share of the user's maximum heart rate: the stored
    estimate, else ``220 - floor(days since birth / 365)`` on the event's day.
    Readings without a heart rate or a known maximum fall in ``unknown``.
    """
    from stridelake.functions.metrics import max_hr
    ev = first_delivery(fitness, "event_id").where(F.col("event_ts").isNotNull())
    owners = users.select("user_id", "max_hr_estimate", "date_of_birth").dropDuplicates(["user_id"])
    j = ev.join(owners, "user_id", "left")
    limit = F.coalesce(F.col("max_hr_estimate"), max_hr(F.col("date_of_birth"), F.to_date("event_ts")))
    share = F.col("heart_rate_bpm") / limit
    zone = F.lit("unknown")
    for name, lo in HR_ZONES:
        zone = F.when(share >= lo, F.lit(name)).otherwise(zone)
    zone = F.when(share.isNull() | (limit <= 0), F.lit("unknown")).otherwise(zone)
    return j.groupBy("user_id", week_start("event_ts").alias("week_start"), zone.alias("zone")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.coalesce(F.sum("duration_s"), F.lit(0)) / 60.0).alias("minutes"))


HR_ZONE_MINUTES_WEEKLY_SQL = f"""
WITH f AS (SELECT * FROM fitness_events {_DEDUP.format(key='event_id')}),
j AS (SELECT f.*, coalesce(u.max_hr_estimate,
             220 - floor(datediff('day', u.date_of_birth, CAST(f.event_ts AT TIME ZONE 'UTC' AS DATE)) / 365))
             AS lim
      FROM f LEFT JOIN users u USING (user_id) WHERE f.event_ts IS NOT NULL),
z AS (SELECT *, heart_rate_bpm / lim AS share FROM j)
SELECT user_id, CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS DATE) AS week_start,
       CASE WHEN share IS NULL OR lim <= 0 THEN 'unknown' WHEN share >= 0.9 THEN 'z5' WHEN share >= 0.8 THEN 'z4'
            WHEN share >= 0.7 THEN 'z3' WHEN share >= 0.6 THEN 'z2' WHEN share >= 0.5 THEN 'z1' ELSE 'below' END AS zone,
       count(*) AS events, coalesce(sum(duration_s), 0) / 60.0 AS minutes
FROM z GROUP BY ALL"""
