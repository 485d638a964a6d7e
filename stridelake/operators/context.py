"""Coaching context: one row per user summarising profile and recent behaviour.

Every per-user figure is an aggregate keyed by user (partial aggregation first,
so a user with a third of all events is still split across tasks), and the
results are joined onto the users dimension by its key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.ids import first_delivery
from stridelake.functions.metrics import age_on, clean_activity

DEFAULT_AS_OF = dt.datetime(2026, 4, 27)

# Profile defaults used when a field is unset.
DEFAULT_GENDER = "unspecified"
DEFAULT_FITNESS_LEVEL = "moderate"
DEFAULT_GOAL = "maintain weight"
DEFAULT_MINUTES = 30


def _ts(as_of) -> Column:
    return F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of


def _opt(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def profile(users: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profile fields with defaults; an absent optional column counts as null."""
    return users.select(
        "user_id",
        age_on(F.col("date_of_birth"), F.to_date(_ts(as_of))).alias("age"),
        F.coalesce(_opt(users, "gender", "string"), F.lit(DEFAULT_GENDER)).alias("gender"),
        F.col("height_cm"),
        F.col("weight_kg_start").alias("weight_kg"),
        F.coalesce(_opt(users, "fitness_level", "string"), F.lit(DEFAULT_FITNESS_LEVEL)).alias("fitness_level"),
        F.coalesce(_opt(users, "goal", "string"), F.col("goal_type"), F.lit(DEFAULT_GOAL)).alias("goal"),
        F.coalesce(_opt(users, "time_available_minutes", "int"), F.lit(DEFAULT_MINUTES)).cast("int")
        .alias("time_available"),
        _opt(users, "calorie_target", "int").cast("int").alias("calorie_target"),
    )


def trailing(df: DataFrame, ts_col: str, as_of, days: int, bounded: bool = False) -> DataFrame:
    """Rows with ``ts >= as_of - days`` (inclusive, no upper bound unless ``bounded``)."""
    cutoff = _ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    cond = F.col(ts_col) >= cutoff
    if bounded:
        cond = cond & (F.col(ts_col) <= _ts(as_of))
    return df.where(cond)


def trailing_first(df: DataFrame, record_key: str, ts_col: str, as_of, days: int) -> DataFrame:
    """First deliveries whose ``ts_col`` lies in the trailing ``days``.

    Only records with some delivery in that time are deduplicated, so older history
    stays out of the window's shuffle. Earlier deliveries of those records still count.
    """
    recent = trailing(df, ts_col, as_of, days).select(F.col(record_key).alias("_recent")).distinct()
    candidates = df.join(recent, F.col(record_key).eqNullSafe(F.col("_recent")), "left_semi")
    return trailing(first_delivery(candidates, record_key), ts_col, as_of, days)


def activity_summary(fitness: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Recent step average (trailing ``days`` of steps, integer-divided by ``days``) and
    favourite activity per user.

    Both come from one ``(user, activity)`` aggregate of the trailing events, so
    the window is scanned once.
    """
    recent = trailing_first(fitness, "event_id", "event_ts", as_of, days)
    per_act = recent.groupBy("user_id", clean_activity("activity_type").alias("activity")).agg(
        F.sum("step_increment").alias("steps"), F.count(F.lit(1)).alias("n"))
    known = F.col("activity").isNotNull()
    return per_act.groupBy("user_id").agg(
        F.expr(f"coalesce(sum(steps), 0) div {int(days)}").cast("bigint").alias("recent_steps_avg"),
        # Most frequent activity, ties to the alphabetically first; rows with a null
        # ordering are skipped, so a null activity never wins.
        F.min_by("activity", F.when(known, F.struct((-F.col("n")).alias("n"), F.col("activity"))))
        .alias("favorite_activity"),
    )


def recent_steps_avg(fitness: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Seven-day step total integer-divided by 7, per user with recent events."""
    return activity_summary(fitness, as_of).select("user_id", "recent_steps_avg")


def favorite_activity(fitness: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Most frequent activity of the last seven days, ties to the alphabetically first."""
    return activity_summary(fitness, as_of).select("user_id", "favorite_activity")


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """Mood, exertion and soreness of each user's single newest feedback row, any age."""
    fb = first_delivery(feedback, "feedback_id")
    order = F.struct(F.col("event_ts").isNotNull().alias("has_ts"), F.col("event_ts"), F.col("feedback_id"))
    latest = fb.groupBy("user_id").agg(
        F.max_by(F.struct("mood", "perceived_exertion", "soreness_level"), order).alias("x"))
    return latest.select(
        "user_id",
        F.col("x.mood").alias("recent_mood"),
        F.col("x.perceived_exertion").alias("recent_exertion"),
        F.col("x.soreness_level").alias("recent_soreness"),
    )


def recent_nutrition(nutrition: DataFrame, as_of=DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Each user's logs of the trailing ``days``, ordered by time then id."""
    logs = trailing_first(nutrition, "log_id", "log_ts", as_of, days)
    item = F.struct("log_ts", "log_id", "meal_type", "calories", "protein_g", "carbs_g", "fat_g")
    return logs.groupBy("user_id").agg(F.array_sort(F.collect_list(item)).alias("recent_nutrition"))


CONTEXT_COLUMNS = ["user_id", "age", "gender", "height_cm", "weight_kg", "fitness_level", "goal",
                   "time_available", "recent_steps_avg", "calorie_target", "recent_mood",
                   "recent_exertion", "recent_soreness", "favorite_activity", "recent_nutrition"]


def user_context(users: DataFrame, fitness: DataFrame, feedback: DataFrame, nutrition: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """One coaching context per users row, as of ``as_of``."""
    empty_meals = F.array().cast(
        "array<struct<log_ts:timestamp,log_id:string,meal_type:string,calories:int,"
        "protein_g:int,carbs_g:int,fat_g:int>>")
    out = (profile(users, as_of)
           .join(activity_summary(fitness, as_of), "user_id", "left")
           .join(latest_feedback(feedback), "user_id", "left")
           .join(recent_nutrition(nutrition, as_of), "user_id", "left"))
    return out.select(
        *[c for c in CONTEXT_COLUMNS if c not in ("recent_steps_avg", "recent_nutrition")],
        F.coalesce("recent_steps_avg", F.lit(0)).cast("bigint").alias("recent_steps_avg"),
        F.coalesce("recent_nutrition", empty_meals).alias("recent_nutrition"),
    ).select(*CONTEXT_COLUMNS)


def flag_known(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``known``: whether the request's user exists (exact id match)."""
    ids = users.select("user_id").distinct().withColumn("known", F.lit(True))
    return (requests.join(ids, "user_id", "left")
            .withColumn("known", F.coalesce("known", F.lit(False))))


def split_known(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests for known users, and those answered as not found."""
    ids = users.select("user_id")
    return requests.join(ids, "user_id", "left_semi"), requests.join(ids, "user_id", "left_anti")


def plan_history(plans: DataFrame, plan_type: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` newest plans per user (time, then id, descending), invalid ones included.

    The type filter applies before the limit. ``row_number() <= k`` lets Spark
    apply a partial per-user limit before the shuffle, so a hot user sends at
    most ``k`` rows per task.
    """
    if plan_type is not None:
        plans = plans.where(F.col("type") == F.lit(plan_type))
    w = Window.partitionBy("user_id").orderBy(F.col("time").desc(), F.col("plan_id").desc())
    return (plans.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "plan_id", "type", "time", "response"))


_DEDUP = """QUALIFY row_number() OVER (PARTITION BY {key}
      ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1"""

# DuckDB statement over views named like the tables; states what user_context returns (as of 2026-04-27).
USER_CONTEXT_SQL = f"""
WITH f AS (SELECT * FROM fitness_events {_DEDUP.format(key='event_id')}),
b AS (SELECT * FROM feedback_events {_DEDUP.format(key='feedback_id')}),
n AS (SELECT * FROM nutrition_logs {_DEDUP.format(key='log_id')}),
recent AS (SELECT * FROM f WHERE event_ts >= TIMESTAMPTZ '2026-04-27 00:00:00+00' - INTERVAL 7 DAY),
steps AS (SELECT user_id, CAST(trunc(sum(step_increment) / 7) AS BIGINT) AS s FROM recent GROUP BY 1),
acts AS (SELECT user_id, lower(trim(activity_type)) AS a, count(*) AS c FROM recent
         WHERE activity_type IS NOT NULL GROUP BY ALL),
fav AS (SELECT user_id, a FROM acts QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY c DESC, a) = 1),
fb AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY user_id
       ORDER BY event_ts DESC NULLS LAST, feedback_id DESC) = 1),
meals AS (SELECT user_id, list({{'log_ts': log_ts, 'log_id': log_id, 'meal_type': meal_type, 'calories': calories,
                'protein_g': protein_g, 'carbs_g': carbs_g, 'fat_g': fat_g}} ORDER BY log_ts, log_id) AS l
          FROM n WHERE log_ts >= TIMESTAMPTZ '2026-04-27 00:00:00+00' - INTERVAL 3 DAY GROUP BY 1)
SELECT u.user_id,
       CAST(2026 - year(u.date_of_birth)
            - CASE WHEN month(u.date_of_birth) > 4 OR (month(u.date_of_birth) = 4 AND day(u.date_of_birth) > 27)
                   THEN 1 ELSE 0 END AS INTEGER) AS age,
       coalesce(u.gender, 'unspecified') AS gender, u.height_cm, u.weight_kg_start AS weight_kg,
       coalesce(u.fitness_level, 'moderate') AS fitness_level,
       coalesce(u.goal, u.goal_type, 'maintain weight') AS goal,
       CAST(coalesce(u.time_available_minutes, 30) AS INTEGER) AS time_available,
       coalesce(steps.s, 0) AS recent_steps_avg, u.calorie_target,
       fb.mood AS recent_mood, fb.perceived_exertion AS recent_exertion, fb.soreness_level AS recent_soreness,
       fav.a AS favorite_activity, coalesce(meals.l, []) AS recent_nutrition
FROM users u
LEFT JOIN steps USING (user_id) LEFT JOIN fav USING (user_id)
LEFT JOIN fb USING (user_id) LEFT JOIN meals USING (user_id)
"""

SPLIT_KNOWN_REQUESTS_SQL = """
SELECT p.plan_id, p.user_id, EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id) AS known
FROM plan_responses p"""

PLAN_HISTORY_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, plan_id, type, time, response FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, plan_id DESC) AS rank
  FROM plan_responses) WHERE rank <= 10"""
