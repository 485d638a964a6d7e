"""Per-record, per-day and feed jobs over the wearable tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import daily, records, sampling, workouts
from stridelake.sources.tables import Tables


def run_fitness_event_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MET calories, speed, step distance and calories, sedentary flag per event."""
    return records.fitness_event_metrics(Tables(spark, root).fitness_events)


def run_workout_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Events that overlap or follow each other within 30 minutes, joined into workouts."""
    return workouts.workout_sessions(Tables(spark, root).fitness_events)


def run_user_body_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Age, maximum heart rate and BMI per user as of 2026-04-27."""
    return records.user_body_metrics(Tables(spark, root).users)


def run_fill_missing_fat(spark: SparkSession, root: str) -> DataFrame:
    """Fat grams filled from the other macros where missing."""
    return records.fill_missing_fat(Tables(spark, root).nutrition_logs)


def run_sleep_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hours, REM share and interval check per sleep session."""
    return records.sleep_metrics(Tables(spark, root).sleep_sessions)


def run_sleep_stage_segments(spark: SparkSession, root: str) -> DataFrame:
    """Light, deep and REM segments of each night."""
    return records.sleep_stage_segments(Tables(spark, root).sleep_sessions)


def run_meal_nutrients(spark: SparkSession, root: str) -> DataFrame:
    """Nutrient totals of each logged meal from the food catalogue."""
    t = Tables(spark, root)
    return records.meal_nutrients(t.nutrition_logs, t.foods)


def run_enrich_events_with_owner(spark: SparkSession, root: str) -> DataFrame:
    """Owner and device attributes on every fitness event row."""
    t = Tables(spark, root)
    return records.enrich_events_with_owner(t.fitness_events, t.users, t.devices)


def run_devices_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's device ids."""
    return records.devices_by_user(Tables(spark, root).devices)


def run_daily_activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day activity totals."""
    return daily.daily_activity_rollup(Tables(spark, root).fitness_events)


def run_daily_calorie_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day calories eaten against burned."""
    t = Tables(spark, root)
    return daily.daily_calorie_balance(t.nutrition_logs, t.fitness_events)


def run_once_per_day_feedback(spark: SparkSession, root: str) -> DataFrame:
    """First feedback per user and day."""
    return daily.once_per_day_feedback(Tables(spark, root).feedback_events)


def run_daily_meal_cap(spark: SparkSession, root: str) -> DataFrame:
    """At most three meal logs per user and day, in arrival order."""
    return daily.daily_meal_cap(Tables(spark, root).nutrition_logs)


def run_last_n_events(spark: SparkSession, root: str) -> DataFrame:
    """Thirty newest fitness events per user."""
    return daily.last_n_events(Tables(spark, root).fitness_events)


def run_merged_activity_feed(spark: SparkSession, root: str) -> DataFrame:
    """One time-ordered feed of all records per user."""
    t = Tables(spark, root)
    return daily.merged_activity_feed(t.fitness_events, t.sleep_sessions, t.nutrition_logs, t.feedback_events)


def run_sample_users(spark: SparkSession, root: str) -> DataFrame:
    """A seeded sample of 100 users."""
    return sampling.sample_users(Tables(spark, root).users, 100, seed=42) \
        .select("user_id", "goal_type", "signup_ts")


def run_sample_active_events(spark: SparkSession, root: str) -> DataFrame:
    """A seeded quarter of the non-rest events."""
    return sampling.sample_active(Tables(spark, root).fitness_events, 0.25, seed=42) \
        .select("event_id", "user_id", "activity_type", "event_ts")


def run_weekly_activity_mix(spark: SparkSession, root: str) -> DataFrame:
    """Minutes and share of active time per activity, per user and week."""
    from stridelake.operators import trends
    return trends.weekly_activity_mix(Tables(spark, root).fitness_events)


def run_weekly_sleep_regularity(spark: SparkSession, root: str) -> DataFrame:
    """Nights, mean hours and bedtime spread per user and week."""
    from stridelake.operators import trends
    return trends.weekly_sleep_regularity(Tables(spark, root).sleep_sessions)


def run_hr_zone_minutes_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Minutes and events per heart-rate zone, per user and week."""
    from stridelake.operators import trends
    t = Tables(spark, root)
    return trends.hr_zone_minutes_weekly(t.fitness_events, t.users)
