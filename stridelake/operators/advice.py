"""Advice rules and headline figures over the fused weekly table.

All inputs here are the small weekly table (one row per user and week), so
windows by user are cheap; the raw-event shuffles happen once, upstream, in
:func:`stridelake.operators.weekly.weekly_summary`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.weekly import WEEKLY_SUMMARY_SQL, latest_week

# Rule codes in the order the advice block lists them, and the two standalone codes.
RULE_CODES = ["low_workouts", "low_sleep", "low_steps"]
ALL_GOOD = "all_good"
NO_DATA = "no_data"


def _rule(order: int, code: str, value) -> F.Column:
    return F.struct(F.lit(order).alias("rule_order"), F.lit(code).alias("rule_code"),
                    value.cast("double").alias("value"))


def fired_rules(has_data: F.Column, workouts: F.Column, quality: F.Column, steps: F.Column, min_workouts: int = 3,
                min_sleep: float = 0.7, min_steps: int = 5000) -> F.Column:
    """The rules that one week's figures fire, in order; ``all_good`` or ``no_data`` alone where none does."""
    fired = F.array_compact(F.array(
        F.when(workouts < min_workouts, _rule(1, "low_workouts", workouts)),
        F.when(quality < min_sleep, _rule(2, "low_sleep", quality)),
        F.when(steps < min_steps, _rule(3, "low_steps", (steps / F.greatest(workouts, F.lit(1))).cast("bigint"))),
    ))
    return (F.when(~has_data, F.array(_rule(0, NO_DATA, F.lit(None))))
            .when(F.size(fired) == 0, F.array(_rule(0, ALL_GOOD, F.lit(None)))).otherwise(fired))


def recommendations(weekly: DataFrame, users: DataFrame | None = None, min_workouts: int = 3,
                    min_sleep: float = 0.7, min_steps: int = 5000) -> DataFrame:
    """Ordered advice rules on each user's newest week, one row per fired rule.

    Strict ``<`` comparisons: ``low_workouts`` (value: workout count),
    ``low_sleep`` (value: quality, so a week without sleep fires), ``low_steps``
    on weekly steps (value: truncated steps per workout). ``all_good`` when none
    fires; ``no_data`` for users listed in ``users`` that have no weekly rows.
    """
    latest = latest_week(weekly)
    if users is not None:
        latest = latest.join(users.select("user_id").distinct(), "user_id", "full")
    fired = fired_rules(F.col("week_start").isNotNull(), F.col("workout_count"), F.col("avg_sleep_quality"),
                        F.col("step_increment"), min_workouts, min_sleep, min_steps)
    return latest.select("user_id", "week_start", F.inline(fired)).select("user_id", "week_start", F.col("rule_order").cast("int"), "rule_code", "value")


def severity(recs: DataFrame, zero_quality: float = 0.005) -> DataFrame:
    """Warning / positive / plain per user, as the advice block is styled.

    A warning is a fired workout rule, or a sleep rule whose quality prints as
    ``0.00``. One small group per user (at most three rules).
    """
    warn = (F.col("rule_code") == "low_workouts") | (
        (F.col("rule_code") == "low_sleep") & (F.col("value") < zero_quality))
    agg = recs.groupBy("user_id").agg(
        F.bool_or(warn).alias("warning"),
        F.bool_or(F.col("rule_code") == ALL_GOOD).alias("_good"),
        F.array_sort(F.collect_list(F.struct("rule_order", "rule_code"))).alias("_codes"),
    )
    return agg.select(
        "user_id",
        F.when(F.col("warning"), "warning").when(F.col("_good"), "positive").otherwise("plain").alias("severity"),
        "warning",
        F.transform("_codes", lambda r: r["rule_code"]).alias("rule_codes"),
    )


def kpi_cards(weekly: DataFrame) -> DataFrame:
    """Headline cards from the newest week: workouts, steps (with thousands
    separators), heart rate and minutes rounded half-to-even to integers."""
    latest = latest_week(weekly)
    def as_int_text(c):
        return F.bround(c, 0).cast("bigint").cast("string")

    return latest.select(
        "user_id", "week_start",
        F.col("workout_count").cast("string").alias("workouts"),
        F.format_number(F.col("step_increment"), 0).alias("steps"),
        as_int_text(F.col("avg_hr")).alias("avg_hr"),
        as_int_text(F.col("avg_duration_s") / 60).alias("minutes"),
    )


def weekly_trend(weekly: DataFrame) -> DataFrame:
    """Week-over-week change in steps and workouts against the previous week row."""
    w = Window.partitionBy("user_id").orderBy("week_start")
    return weekly.select(
        "user_id", "week_start",
        F.lag("week_start").over(w).alias("prev_week_start"),
        "step_increment",
        (F.col("step_increment") - F.lag("step_increment").over(w)).alias("steps_change"),
        (F.col("workout_count") - F.lag("workout_count").over(w)).alias("workouts_change"),
    )


def goal_of(goal_type) -> F.Column:
    g = F.lower(F.trim(goal_type))
    return F.when(g.isNull() | (g == ""), F.lit("unknown")).otherwise(g)


def goal_cohort_weekly(weekly: DataFrame, users: DataFrame) -> DataFrame:
    """Weekly means of the fused metrics per goal cohort (``unknown`` when unset)."""
    goals = users.select("user_id", F.col("goal_type"))
    joined = weekly.join(goals, "user_id", "left")
    return (joined.groupBy(goal_of(F.col("goal_type")).alias("goal"), "week_start")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.avg("step_increment").alias("avg_steps"),
                 F.avg("workout_count").alias("avg_workouts"),
                 F.avg("avg_sleep_quality").alias("avg_sleep_quality")))


# DuckDB statements over views named like the tables.
_LATEST = ("WITH weekly AS (" + WEEKLY_SUMMARY_SQL + """),
latest AS (SELECT * FROM weekly QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY week_start DESC) = 1)""")

RECOMMENDATIONS_SQL = _LATEST + """,
fired AS (
  SELECT user_id, week_start, 1 AS rule_order, 'low_workouts' AS rule_code, CAST(workout_count AS DOUBLE) AS value
  FROM latest WHERE workout_count < 3
  UNION ALL SELECT user_id, week_start, 2, 'low_sleep', avg_sleep_quality FROM latest WHERE avg_sleep_quality < 0.7
  UNION ALL SELECT user_id, week_start, 3, 'low_steps', CAST(trunc(step_increment / greatest(workout_count, 1)) AS DOUBLE)
  FROM latest WHERE step_increment < 5000),
recs AS (
  SELECT * FROM fired
  UNION ALL SELECT user_id, week_start, 0, 'all_good', CAST(NULL AS DOUBLE) FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM fired f WHERE f.user_id = l.user_id)
  UNION ALL SELECT DISTINCT user_id, CAST(NULL AS DATE), 0, 'no_data', CAST(NULL AS DOUBLE) FROM users u
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id = u.user_id))
"""

LATEST_WEEK_RECOMMENDATIONS_SQL = RECOMMENDATIONS_SQL + """
SELECT user_id, week_start, CAST(rule_order AS INTEGER) AS rule_order, rule_code, value FROM recs"""

REPORT_SEVERITY_SQL = RECOMMENDATIONS_SQL + """,
per_user AS (
  SELECT user_id,
         bool_or(rule_code = 'low_workouts' OR (rule_code = 'low_sleep' AND value < 0.005)) AS warning,
         bool_or(rule_code = 'all_good') AS good,
         list(rule_code ORDER BY rule_order) AS rule_codes
  FROM recs GROUP BY user_id)
SELECT user_id, CASE WHEN warning THEN 'warning' WHEN good THEN 'positive' ELSE 'plain' END AS severity,
       warning, rule_codes
FROM per_user"""

KPI_CARDS_SQL = _LATEST + """
SELECT user_id, week_start, CAST(workout_count AS VARCHAR) AS workouts,
       format('{:,}', step_increment) AS steps,
       CAST(CAST(round_even(avg_hr, 0) AS BIGINT) AS VARCHAR) AS avg_hr,
       CAST(CAST(round_even(avg_duration_s / 60, 0) AS BIGINT) AS VARCHAR) AS minutes
FROM latest"""

USER_WEEKLY_TREND_SQL = "WITH weekly AS (" + WEEKLY_SUMMARY_SQL + """)
SELECT user_id, week_start,
       lag(week_start) OVER w AS prev_week_start, step_increment,
       step_increment - lag(step_increment) OVER w AS steps_change,
       workout_count - lag(workout_count) OVER w AS workouts_change
FROM weekly WINDOW w AS (PARTITION BY user_id ORDER BY week_start)"""

GOAL_COHORT_WEEKLY_SQL = "WITH weekly AS (" + WEEKLY_SUMMARY_SQL + """)
SELECT CASE WHEN nullif(lower(trim(u.goal_type)), '') IS NULL THEN 'unknown' ELSE lower(trim(u.goal_type)) END AS goal,
       w.week_start, count(*) AS users, avg(w.step_increment) AS avg_steps,
       avg(w.workout_count) AS avg_workouts, avg(w.avg_sleep_quality) AS avg_sleep_quality
FROM weekly w LEFT JOIN users u USING (user_id)
GROUP BY ALL"""
