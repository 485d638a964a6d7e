"""Delivery-quality measures over the stream tables, and approximate rollups.

Every measure is pre-aggregated before any join: orphan detection first counts
rows per (table, user), then joins that small table to the users dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.ids import entry_millis, first_delivery
from stridelake.functions.time import utc_day, week_start
from stridelake.schemas import EVENT_TIME, RECORD_KEY

LATE_AFTER_S = 3600.0


def late_arrivals(tables: dict[str, DataFrame], late_after_s: float = LATE_AFTER_S) -> DataFrame:
    """Lateness of delivery (entry millis minus event time) per table, repeats included."""
    parts = []
    for name, df in tables.items():
        ts = EVENT_TIME[name]
        lateness = (entry_millis("entry_id") - F.unix_millis(F.col(ts))) / 1000.0
        parts.append(df.select(F.lit(name).alias("table_name"), lateness.alias("lateness_s")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lateness_s") > late_after_s).cast("bigint").alias("late_rows"),
        F.max("lateness_s").alias("max_lateness_s"),
        F.count("lateness_s").alias("_timed"))
    return agg.select("table_name", "rows", "late_rows", "max_lateness_s",
                      (F.col("late_rows") / F.nullif(F.col("_timed"), F.lit(0))).alias("p_late"))


def delivery_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats (same entry id) and re-deliveries (same record, new entry id) per table."""
    out = None
    for name, df in tables.items():
        key = RECORD_KEY[name]
        one = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("entry_id").alias("entries"),
                     F.count_distinct(key).alias("records")).select(F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out.select("table_name", "rows", "entries", "records",
                      (F.col("rows") - F.col("entries")).alias("exact_repeats"),
                      (F.col("entries") - F.col("records")).alias("redeliveries"))


def orphan_user_rows(users: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose user is missing from ``users``, per table (exact id match)."""
    per_user = None
    for name, df in tables.items():
        c = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "*")
        per_user = c if per_user is None else per_user.unionByName(c)
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    j = per_user.join(known, "user_id", "left")
    orphan = F.col("_known").isNull()
    return j.groupBy("table_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col("user_id"))).cast("bigint").alias("orphan_users"))


def active_users_daily_approx(fitness: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users per UTC day (HyperLogLog++, mergeable partials)."""
    ev = fitness.where(F.col("event_ts").isNotNull())
    return ev.groupBy(utc_day("event_ts").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_users"))


def heart_rate_percentiles_approx(fitness: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile heart rate per user and week.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error at most
    ``n / accuracy``), so a hot user's week is summarised in parallel.
    """
    ev = first_delivery(fitness, "event_id").where(
        F.col("event_ts").isNotNull() & F.col("heart_rate_bpm").isNotNull())
    return ev.groupBy("user_id", week_start("event_ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("heart_rate_bpm", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("heart_rate_bpm", 0.9, accuracy).cast("int").alias("p90"))


# DuckDB statements over views named like the tables.
LATE_ARRIVALS_SQL = """
WITH u AS (
  SELECT 'fitness_events' AS table_name, entry_id, epoch_ms(event_ts) AS ms FROM fitness_events
  UNION ALL SELECT 'sleep_sessions', entry_id, epoch_ms(end_ts) FROM sleep_sessions
  UNION ALL SELECT 'nutrition_logs', entry_id, epoch_ms(log_ts) FROM nutrition_logs
  UNION ALL SELECT 'feedback_events', entry_id, epoch_ms(event_ts) FROM feedback_events),
l AS (SELECT table_name, (CAST(split_part(entry_id, '-', 1) AS BIGINT) - ms) / 1000.0 AS lateness_s FROM u)
SELECT table_name, count(*) AS rows, count(*) FILTER (WHERE lateness_s > 3600) AS late_rows,
       max(lateness_s) AS max_lateness_s,
       (count(*) FILTER (WHERE lateness_s > 3600)) / nullif(count(lateness_s), 0) AS p_late
FROM l GROUP BY table_name"""

DELIVERY_DUPLICATES_SQL = """
WITH c AS (
  SELECT 'fitness_events' AS table_name, count(*) AS rows, count(DISTINCT entry_id) AS entries,
         count(DISTINCT event_id) AS records FROM fitness_events
  UNION ALL SELECT 'sleep_sessions', count(*), count(DISTINCT entry_id), count(DISTINCT session_id) FROM sleep_sessions
  UNION ALL SELECT 'nutrition_logs', count(*), count(DISTINCT entry_id), count(DISTINCT log_id) FROM nutrition_logs
  UNION ALL SELECT 'feedback_events', count(*), count(DISTINCT entry_id), count(DISTINCT feedback_id)
  FROM feedback_events)
SELECT table_name, rows, entries, records, rows - entries AS exact_repeats, entries - records AS redeliveries FROM c"""

ORPHAN_USER_ROWS_SQL = """
WITH u AS (
  SELECT 'devices' AS table_name, user_id FROM devices
  UNION ALL SELECT 'fitness_events', user_id FROM fitness_events
  UNION ALL SELECT 'sleep_sessions', user_id FROM sleep_sessions
  UNION ALL SELECT 'nutrition_logs', user_id FROM nutrition_logs
  UNION ALL SELECT 'feedback_events', user_id FROM feedback_events
  UNION ALL SELECT 'feedback_posts', user_id FROM feedback_posts
  UNION ALL SELECT 'plan_responses', user_id FROM plan_responses),
j AS (SELECT u.*, EXISTS (SELECT 1 FROM users x WHERE x.user_id = u.user_id) AS known FROM u)
SELECT table_name, count(*) AS rows, count(*) FILTER (WHERE NOT known) AS orphan_rows,
       count(DISTINCT user_id) FILTER (WHERE NOT known) AS orphan_users
FROM j GROUP BY table_name"""
