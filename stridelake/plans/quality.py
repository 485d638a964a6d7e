"""Delivery-quality and approximate rollup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import quality
from stridelake.schemas import RECORD_KEY
from stridelake.sources.tables import Tables

REQUEST_TABLES = ["devices", "fitness_events", "sleep_sessions", "nutrition_logs", "feedback_events",
                  "feedback_posts", "plan_responses"]


def _facts(t: Tables) -> dict[str, DataFrame]:
    return {name: t.get(name) for name in RECORD_KEY}


def run_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How late each stream table's rows arrive."""
    return quality.late_arrivals(_facts(Tables(spark, root)))


def run_delivery_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and re-deliveries per stream table."""
    return quality.delivery_duplicates(_facts(Tables(spark, root)))


def run_orphan_user_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose user is missing from the users table, per table."""
    t = Tables(spark, root)
    return quality.orphan_user_rows(t.users, {n: t.get(n) for n in REQUEST_TABLES})


def run_active_users_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active users per day."""
    return quality.active_users_daily_approx(Tables(spark, root).fitness_events)


def run_heart_rate_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile heart rate per user and week."""
    return quality.heart_rate_percentiles_approx(Tables(spark, root).fitness_events)
