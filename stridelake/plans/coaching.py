"""Coaching context, request routing and prompt jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import context, prompts
from stridelake.session import scratch_location
from stridelake.sources.tables import Tables, saved


def contexts(t: Tables, as_of=context.DEFAULT_AS_OF) -> DataFrame:
    return context.user_context(t.users, t.fitness_events, t.feedback_events, t.nutrition_logs, as_of)


def run_user_context(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """One coaching context per user, as of 2026-04-27, stored as the table ``<run_dir>/user_context``."""
    return saved(contexts(Tables(spark, root)), os.path.join(run_dir or scratch_location(spark, "coaching"), "user_context"))


def run_workout_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One workout-plan prompt per user."""
    return prompts.workout_prompts(contexts(Tables(spark, root)))


def run_nutrition_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One nutrition-plan prompt per user."""
    return prompts.nutrition_prompts(contexts(Tables(spark, root)))


def run_split_known_requests(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Every plan request flagged with whether its user exists; those without one also go to ``<run_dir>/not_found``."""
    t = Tables(spark, root)
    run_dir = run_dir or scratch_location(spark, "requests")
    flagged = context.flag_known(t.plan_responses.select("plan_id", "user_id"), t.users).select("plan_id", "user_id", "known")
    flagged = saved(flagged, os.path.join(run_dir, "requests"))
    flagged.where("not known").drop("known").write.parquet(os.path.join(run_dir, "not_found"))
    return flagged


def run_plan_history(spark: SparkSession, root: str) -> DataFrame:
    """Ten newest plan requests per user, of any type."""
    return context.plan_history(Tables(spark, root).plan_responses)
