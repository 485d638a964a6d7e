"""Workouts as people see them: sessions made of single events, and plans held against what was done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.ids import first_delivery
from stridelake.functions.time import utc_day
from stridelake.operators.replies import parse_replies
from stridelake.operators.sequence import DEFAULT_BLOCK, carry_forward, number_rows


def activity_of(activity_type: Column | str) -> Column:
    """Trimmed lower-case activity; null for rest."""
    name = F.lower(F.trim(activity_type))
    return F.when(name != "rest", name)


def active_events(fitness: DataFrame) -> DataFrame:
    """First deliveries that have a time and an activity other than rest, with ``activity``."""
    return (first_delivery(fitness, "event_id").withColumn("activity", activity_of("activity_type"))
            .where("event_ts is not null and activity is not null"))


def workout_sessions(fitness: DataFrame, max_gap_minutes: int = 30, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Events that overlap or follow each other within ``max_gap_minutes``, joined into sessions.

    A session starts where an event begins more than the gap after the latest end of all
    earlier events. That end, and the number of sessions so far, are carried from block
    to block of a user's events, so a user with very many is spread over many tasks.
    Seconds covered by several events count once: each event adds what lies beyond the
    latest end before it.
    """
    start = F.unix_micros("event_ts")
    events = active_events(fitness).select(
        "user_id", "event_id", start.alias("start"), (start + F.greatest("duration_s", F.lit(0)).cast("long") * 1_000_000).alias("end"),
        F.col("step_increment").alias("steps"), "activity")
    ends = carry_forward(number_rows(events, "user_id", ["start", "event_id"]), "user_id", "seq", peaks={"latest": "end"}, block=block)
    # Every row hands its latest end on to the next one.
    shifted = ends.select("user_id", F.explode(F.array(
        F.struct("seq", F.struct("start", "end", "steps", "activity").alias("event"), F.lit(None).cast("long").alias("before")),
        F.struct((F.col("seq") + 1).alias("seq"), F.lit(None).cast("struct<start:bigint,end:bigint,steps:int,activity:string>").alias("event"),
                 F.col("latest").alias("before")))).alias("r"))
    paired = shifted.groupBy("user_id", "r.seq").agg(F.max("r.event").alias("event"), F.max("r.before").alias("before")).where("event is not null")
    opens = F.col("before").isNull() | (F.col("event.start") > F.col("before") + max_gap_minutes * 60_000_000)
    numbered = carry_forward(paired.withColumn("opens", opens.cast("long")), "user_id", "seq", sums={"session": "opens"}, block=block)
    covered = F.greatest(F.col("event.end") - F.greatest("event.start", "before"), F.lit(0))
    return numbered.groupBy("user_id", F.col("session").cast("long").alias("session")).agg(
        F.timestamp_micros(F.min("event.start")).alias("start_ts"), F.timestamp_micros(F.max("event.end")).alias("end_ts"),
        F.count(F.lit(1)).alias("events"), (F.sum(covered) / 1e6).alias("active_s"),
        F.coalesce(F.sum("event.steps"), F.lit(0)).cast("long").alias("steps"),
        F.sort_array(F.collect_set("event.activity")).alias("activities"))


def planned_workouts(replies: DataFrame) -> DataFrame:
    """``plan_id, user_id, time, planned_minutes, planned_days`` of every valid workout plan; rest days are left out."""
    plans = parse_replies(replies).where("valid and plan_type = 'workout'")
    items = F.filter("items", lambda item: activity_of(item["type"]).isNotNull())
    return plans.select("plan_id", "user_id", "time",
                        F.aggregate(items, F.lit(0).cast("long"), lambda total, item: total + item["total_time"]).alias("planned_minutes"),
                        F.size(F.array_distinct(F.transform(items, lambda item: item["day"]))).cast("long").alias("planned_days"))


def plan_adherence(replies: DataFrame, fitness: DataFrame, days: int = 7, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Each plan against its user's activity in the ``days`` after it; overlapping plans each count their events.

    Minutes are the difference of two running totals, one where the plan starts and one
    where it ends, so no plan is joined with its events. Days come from a table of
    active days with their first and last event.
    """
    plans = planned_workouts(replies)
    events = active_events(fitness).select("user_id", "event_ts", "event_id", F.col("duration_s").cast("long").alias("duration_s"))
    until = F.col("time") + F.make_dt_interval(F.lit(days))
    edge = lambda at, sign: F.struct(at.alias("t"), F.lit(sign).alias("sign"))
    edges = plans.select("user_id", "plan_id", F.explode(F.array(edge(F.col("time"), -1), edge(until, 1))).alias("e")).select(
        "user_id", F.col("e.t").alias("t"), F.lit(0).alias("kind"), F.concat("plan_id", F.col("e.sign").cast("string")).alias("id"),
        F.lit(None).cast("long").alias("seconds"), "plan_id", F.col("e.sign").alias("sign"))
    timeline = edges.unionByName(events.select("user_id", F.col("event_ts").alias("t"), F.lit(1).alias("kind"), F.col("event_id").alias("id"),
                                               F.col("duration_s").alias("seconds")), allowMissingColumns=True)
    totals = carry_forward(number_rows(timeline, "user_id", ["t", "kind", "id"]), "user_id", "seq", sums={"so_far": "seconds"}, block=block)
    done = totals.where("kind = 0").groupBy("plan_id").agg((F.sum(F.col("so_far") * F.col("sign")) / 60).alias("done_minutes"))

    active = events.groupBy("user_id", utc_day("event_ts").alias("date")).agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    dates = plans.select("plan_id", "user_id", "time", F.explode(F.sequence(utc_day("time"), utc_day(until))).alias("date"))
    met = (dates.join(active, ["user_id", "date"]).where((F.col("last") >= F.col("time")) & (F.col("first") < until))
           .groupBy("plan_id").agg(F.count(F.lit(1)).alias("active_days")))
    return plans.join(done, "plan_id").join(met, "plan_id", "left").select(
        "plan_id", "user_id", "planned_minutes", "planned_days", "done_minutes", F.coalesce("active_days", F.lit(0)).alias("active_days"),
        (F.col("done_minutes") / F.nullif("planned_minutes", F.lit(0))).alias("adherence"))


# DuckDB statement over views named like the tables; states what workout_sessions returns.
WORKOUT_SESSIONS_SQL = """
WITH f AS (SELECT * FROM fitness_events QUALIFY row_number() OVER (PARTITION BY event_id
      ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1),
e AS (SELECT user_id, event_id, event_ts AS s, event_ts + to_seconds(greatest(duration_s, 0)) AS e, step_increment,
             lower(trim(activity_type)) AS activity
      FROM f WHERE event_ts IS NOT NULL AND lower(trim(activity_type)) <> 'rest'),
b AS (SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM e),
n AS (SELECT *, sum(CASE WHEN latest IS NULL OR s > latest + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY s, event_id) AS session FROM b)
SELECT user_id, CAST(session AS BIGINT) AS session, min(s) AS start_ts, max(e) AS end_ts, count(*) AS events,
       CAST(sum(greatest(0, epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(latest), 0)))) / 1e6 AS DOUBLE) AS active_s,
       CAST(coalesce(sum(step_increment), 0) AS BIGINT) AS steps, list_sort(list(DISTINCT activity)) AS activities
FROM n GROUP BY user_id, session"""
