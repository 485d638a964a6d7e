"""Weekly summary, advice and report jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.operators import advice, corrections, report, weekly
from stridelake.session import scratch_location
from stridelake.sources.tables import Tables, saved
from stridelake.streaming import snapshots


def _weekly(t: Tables) -> DataFrame:
    return weekly.weekly_summary(t.fitness_events, t.sleep_sessions, t.nutrition_logs,
                                 t.feedback_events)


def run_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ten fused weekly metrics per user, gap weeks filled."""
    return _weekly(Tables(spark, root))


def run_latest_week_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ordered advice rules on every user's newest week; ``no_data`` for the rest."""
    t = Tables(spark, root)
    return advice.recommendations(_weekly(t), t.users)


def run_report_severity(spark: SparkSession, root: str) -> DataFrame:
    """Warning / positive / plain classification of each user's advice block."""
    t = Tables(spark, root)
    return advice.severity(advice.recommendations(_weekly(t), t.users))


def run_kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """Four headline cards from each user's newest week."""
    return advice.kpi_cards(_weekly(Tables(spark, root)))


def run_user_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change of steps and workouts per user."""
    return advice.weekly_trend(_weekly(Tables(spark, root)))


def run_goal_cohort_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly averages of the fused metrics per goal cohort."""
    t = Tables(spark, root)
    return advice.goal_cohort_weekly(_weekly(t), t.users)


def run_weekly_report_corrections(spark: SparkSession, root: str) -> DataFrame:
    """User weeks whose figures or advice changed after the week closed."""
    t = Tables(spark, root)
    return corrections.report_corrections(weekly.weekly_rows(t.fitness_events, t.sleep_sessions, t.nutrition_logs, t.feedback_events))


def weekly_reports_job(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Render every user's page and write the files; returns the written manifest."""
    t = Tables(spark, root)
    w = saved(_weekly(t), scratch_location(spark, "weekly"))
    pages = report.render_reports(w, advice.recommendations(w, t.users))
    manifest = os.path.join(output_dir, "_manifest")
    report.write_report_files(pages, output_dir).write.mode("errorifexists").parquet(manifest)
    return spark.read.parquet(manifest)


def publish_reports(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Write every user's page as a new edition at ``location`` and switch readers to it.

    An edition is a folder of its own, ``edition=<n>``; the list of its files appears
    once they are all written, so pages of users who have gone stay behind in the
    earlier one. :func:`current_reports` reads the latest list.
    """
    edition = (snapshots.latest_version(spark, location) or 0) + 1
    manifest = weekly_reports_job(spark, root, os.path.join(location, f"edition={edition}"))
    snapshots.write_snapshot(manifest.withColumn("edition", F.lit(edition)), location, edition)
    return current_reports(spark, location)


def current_reports(spark: SparkSession, location: str) -> DataFrame:
    """``user_id, file_name, bytes, edition`` of every current page."""
    return snapshots.read_snapshot(spark, location, T.StructType.fromDDL("user_id string, file_name string, bytes long, edition int"))


def run_weekly_reports_manifest(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Every user's weekly page with its file and size, after writing them all."""
    return publish_reports(spark, root, location or scratch_location(spark, "reports")).select("user_id", "file_name", "bytes")


def run_weekly_reports(spark: SparkSession, root: str) -> DataFrame:
    """One HTML report file per user, written to a fresh run folder; the manifest of files."""
    return weekly_reports_job(spark, root, os.path.join(scratch_location(spark, "reports"), "html"))
