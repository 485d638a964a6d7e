"""Weekly per-user summary fused from the four fact streams.

Plan shape: each stream is reduced to its first delivery per record id (a
shuffle on the record id, which has no hot key), projected to one shared row
layout and unioned, then a single ``groupBy(user_id, week_start)`` computes all
ten metrics. Partial (map-side) aggregation keeps a hot user cheap. Empty weeks
inside each stream's first-to-last range are generated from the small weekly
table with one window per user, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.ids import entry_millis, first_delivery
from stridelake.functions.time import week_start

METRICS = ["step_increment", "avg_duration_s", "avg_hr", "workout_count",
           "avg_sleep_quality", "sleep_sessions", "calories", "meals_logged",
           "avg_energy", "avg_exertion"]

_STREAMS = ("fitness", "sleep", "nutrition", "feedback")


def _rows(df: DataFrame, stream: str, ts: str, **values) -> DataFrame:
    cols = {
        "steps": "int", "duration": "int", "hr": "int", "quality": "double",
        "kcal": "int", "energy": "int", "exertion": "int",
    }
    out = [F.col("user_id"), week_start(ts).alias("week_start"), F.lit(stream).alias("stream")]
    for name, dtype in cols.items():
        src = values.get(name)
        out.append((F.col(src) if src else F.lit(None)).cast(dtype).alias(name))
    closes = F.unix_millis(F.date_add(week_start(ts), 7).cast("timestamp"))
    out.append((entry_millis("entry_id") >= closes).alias("late"))
    return df.where(F.col(ts).isNotNull()).select(*out)


def weekly_rows(fitness: DataFrame, sleep: DataFrame, nutrition: DataFrame,
                feedback: DataFrame, dedup: bool = True) -> DataFrame:
    """The four streams as one long table ``(user_id, week_start, stream, values..., late)``.

    A row is late when its entry arrived after the end of its week.
    """
    if dedup:
        fitness = first_delivery(fitness, "event_id")
        sleep = first_delivery(sleep, "session_id")
        nutrition = first_delivery(nutrition, "log_id")
        feedback = first_delivery(feedback, "feedback_id")
    return (_rows(fitness, "fitness", "event_ts", steps="step_increment",
                  duration="duration_s", hr="heart_rate_bpm")
            .unionByName(_rows(sleep, "sleep", "end_ts", quality="quality"))
            .unionByName(_rows(nutrition, "nutrition", "log_ts", kcal="calories"))
            .unionByName(_rows(feedback, "feedback", "event_ts", energy="energy",
                               exertion="perceived_exertion")))


def resample_weekly(rows: DataFrame, quality_scale: float = 100.0) -> DataFrame:
    """Weeks with data: sums, means and row counts per (user_id, week_start).

    Also keeps the feedback row count, which decides the feedback stream's range.
    """
    def is_(stream):
        return F.col("stream") == stream

    return rows.groupBy("user_id", "week_start").agg(
        F.sum("steps").cast("bigint").alias("step_increment"),
        F.avg("duration").alias("avg_duration_s"),
        F.avg("hr").alias("avg_hr"),
        F.count_if(is_("fitness")).cast("bigint").alias("workout_count"),
        (F.avg("quality") / F.lit(quality_scale)).alias("avg_sleep_quality"),
        F.count_if(is_("sleep")).cast("bigint").alias("sleep_sessions"),
        F.sum("kcal").cast("bigint").alias("calories"),
        F.count_if(is_("nutrition")).cast("bigint").alias("meals_logged"),
        F.avg("energy").alias("avg_energy"),
        F.avg("exertion").alias("avg_exertion"),
        F.count_if(is_("feedback")).cast("bigint").alias("_feedback_rows"),
    )


def fill_week_gaps(weekly: DataFrame) -> DataFrame:
    """Add every empty week inside each stream's first-to-last range, then fill 0.

    Each week row emits itself plus the empty weeks up to the user's next week
    with data; a generated week is kept only when some stream's range covers it.
    """
    counts = {"fitness": "workout_count", "sleep": "sleep_sessions",
              "nutrition": "meals_logged", "feedback": "_feedback_rows"}
    by_user = Window.partitionBy("user_id")
    ordered = by_user.orderBy("week_start")
    bounds = []
    for s, cnt in counts.items():
        wk = F.when(F.col(cnt) > 0, F.col("week_start"))
        bounds += [F.min(wk).over(by_user).alias(f"_lo_{s}"), F.max(wk).over(by_user).alias(f"_hi_{s}")]
    x = weekly.select("*", F.lead("week_start").over(ordered).alias("_next"), *bounds)
    gap_weeks = F.when(
        F.col("_next") > F.date_add("week_start", 7),
        F.sequence(F.date_add("week_start", 7), F.date_sub("_next", 7), F.expr("INTERVAL 7 DAYS")),
    ).otherwise(F.array().cast("array<date>"))
    ranges = F.array(*[F.struct(F.col(f"_lo_{s}").alias("lo"), F.col(f"_hi_{s}").alias("hi"))
                       for s in counts])

    def covered(g):
        return F.exists(ranges, lambda r: (r["lo"] <= g) & (g <= r["hi"]))

    weeks = F.concat(F.array("week_start"), F.filter(gap_weeks, covered))
    y = x.select("*", F.posexplode(weeks).alias("_pos", "_week"))
    keep = F.col("_pos") == 0
    out = [F.col("user_id"), F.col("_week").alias("week_start")]
    for m in METRICS:
        out.append(F.coalesce(F.when(keep, F.col(m)), F.lit(0)).cast(weekly.schema[m].dataType).alias(m))
    return y.select(*out)


_AGGS = {"sum": F.sum, "mean": F.avg, "avg": F.avg, "count": F.count, "min": F.min, "max": F.max}


def resample_by_week(df: DataFrame, ts_col: str, aggs: dict[str, str],
                     keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Monday-to-Sunday buckets labelled by their Monday, with one aggregate per
    column (``{"steps": "sum", "hr": "mean", "event_id": "count"}``); rows with a
    null time are skipped; empty in, empty out (with the schema kept)."""
    exprs = [_AGGS[how](F.col(c)).alias(c) for c, how in aggs.items()]
    return df.where(F.col(ts_col).isNotNull()).groupBy(*keys, week_start(ts_col).alias("week_start")).agg(*exprs)


def fill_gaps_one_stream(weekly: DataFrame, zero_cols: list[str], keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Add the empty weeks between each key's first and last week: ``zero_cols``
    (sums, counts) become 0, every other metric stays null."""
    w = Window.partitionBy(*keys).orderBy("week_start")
    nxt = F.col("_next")
    gaps = F.when(nxt > F.date_add("week_start", 7),
                  F.sequence(F.date_add("week_start", 7), F.date_sub(nxt, 7), F.expr("INTERVAL 7 DAYS"))) \
        .otherwise(F.array().cast("array<date>"))
    x = weekly.select("*", F.lead("week_start").over(w).alias("_next")) \
        .select("*", F.posexplode(F.concat(F.array("week_start"), gaps)).alias("_pos", "_week"))
    metrics = [c for c in weekly.columns if c not in (*keys, "week_start")]
    out = [*[F.col(k) for k in keys], F.col("_week").alias("week_start")]
    for m in metrics:
        filled = F.when(F.col("_pos") == 0, F.col(m))
        if m in zero_cols:
            filled = F.coalesce(filled, F.lit(0))
        out.append(filled.cast(weekly.schema[m].dataType).alias(m))
    return x.select(*out)


def weekly_activity(fitness: DataFrame) -> DataFrame:
    """Per user and week of ``event_ts``: steps (sum), mean duration and heart rate, workouts."""
    w = resample_by_week(first_delivery(fitness, "event_id"), "event_ts",
                         {"step_increment": "sum", "duration_s": "mean", "heart_rate_bpm": "mean",
                          "event_id": "count"})
    return w.select("user_id", "week_start", F.col("step_increment").cast("bigint").alias("step_increment"),
                    F.col("duration_s").alias("avg_duration_s"), F.col("heart_rate_bpm").alias("avg_hr"),
                    F.col("event_id").cast("bigint").alias("workout_count"))


def weekly_sleep(sleep: DataFrame, quality_scale: float = 100.0) -> DataFrame:
    """Per user and week of the night's **end**: mean quality (scaled to 0-1) and sessions."""
    w = resample_by_week(first_delivery(sleep, "session_id"), "end_ts", {"quality": "mean", "session_id": "count"})
    return w.select("user_id", "week_start", (F.col("quality") / quality_scale).alias("avg_sleep_quality"),
                    F.col("session_id").cast("bigint").alias("sleep_sessions"))


def weekly_nutrition(nutrition: DataFrame) -> DataFrame:
    """Per user and week of ``log_ts``: calories (sum) and meals logged."""
    w = resample_by_week(first_delivery(nutrition, "log_id"), "log_ts", {"calories": "sum", "log_id": "count"})
    return w.select("user_id", "week_start", F.col("calories").cast("bigint").alias("calories"),
                    F.col("log_id").cast("bigint").alias("meals_logged"))


def weekly_feedback(feedback: DataFrame) -> DataFrame:
    """Per user and week of ``event_ts``: mean energy and exertion."""
    w = resample_by_week(first_delivery(feedback, "feedback_id"), "event_ts",
                         {"energy": "mean", "perceived_exertion": "mean"})
    return w.select("user_id", "week_start", F.col("energy").alias("avg_energy"),
                    F.col("perceived_exertion").alias("avg_exertion"))


def week_spine(*weekly: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Distinct union of the week keys of several weekly tables."""
    out = None
    for w in weekly:
        k = w.select(*keys, "week_start")
        out = k if out is None else out.unionByName(k)
    return out.distinct()


def fill_metrics(weekly: DataFrame) -> DataFrame:
    """Every missing weekly metric becomes 0, means included."""
    return weekly.na.fill(0)


def weekly_summary(fitness: DataFrame, sleep: DataFrame, nutrition: DataFrame,
                   feedback: DataFrame, quality_scale: float = 100.0) -> DataFrame:
    """Ten weekly metrics per user with gap weeks filled and every missing value 0.

    Output: ``user_id, week_start`` and :data:`METRICS`.
    """
    weekly = resample_weekly(weekly_rows(fitness, sleep, nutrition, feedback), quality_scale)
    return fill_week_gaps(weekly)


def latest_week(weekly: DataFrame) -> DataFrame:
    """Each user's newest week with data (not the current calendar week)."""
    w = Window.partitionBy("user_id").orderBy(F.col("week_start").desc())
    return weekly.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# DuckDB statement over views named like the tables; states what weekly_summary returns.
FIRST_DELIVERY_CTES = """
f AS (SELECT * FROM fitness_events QUALIFY row_number() OVER (PARTITION BY event_id
      ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1),
s AS (SELECT * FROM sleep_sessions QUALIFY row_number() OVER (PARTITION BY session_id
      ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1),
n AS (SELECT * FROM nutrition_logs QUALIFY row_number() OVER (PARTITION BY log_id
      ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1),
b AS (SELECT * FROM feedback_events QUALIFY row_number() OVER (PARTITION BY feedback_id
      ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1)
"""

WEEKLY_SUMMARY_SQL = "WITH " + FIRST_DELIVERY_CTES + """,
fw AS (SELECT user_id, CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS DATE) AS week_start,
              sum(step_increment) AS step_increment, avg(duration_s) AS avg_duration_s,
              avg(heart_rate_bpm) AS avg_hr, count(*) AS workout_count
       FROM f WHERE event_ts IS NOT NULL GROUP BY ALL),
sw AS (SELECT user_id, CAST(date_trunc('week', end_ts AT TIME ZONE 'UTC') AS DATE) AS week_start,
              avg(quality) / 100 AS avg_sleep_quality, count(*) AS sleep_sessions
       FROM s WHERE end_ts IS NOT NULL GROUP BY ALL),
nw AS (SELECT user_id, CAST(date_trunc('week', log_ts AT TIME ZONE 'UTC') AS DATE) AS week_start,
              sum(calories) AS calories, count(*) AS meals_logged
       FROM n WHERE log_ts IS NOT NULL GROUP BY ALL),
bw AS (SELECT user_id, CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS DATE) AS week_start,
              avg(energy) AS avg_energy, avg(perceived_exertion) AS avg_exertion
       FROM b WHERE event_ts IS NOT NULL GROUP BY ALL),
spans AS (SELECT user_id, min(week_start) AS lo, max(week_start) AS hi FROM fw GROUP BY 1
          UNION ALL SELECT user_id, min(week_start), max(week_start) FROM sw GROUP BY 1
          UNION ALL SELECT user_id, min(week_start), max(week_start) FROM nw GROUP BY 1
          UNION ALL SELECT user_id, min(week_start), max(week_start) FROM bw GROUP BY 1),
keys AS (SELECT DISTINCT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start
         FROM spans)
SELECT k.user_id, k.week_start,
       CAST(coalesce(fw.step_increment, 0) AS BIGINT) AS step_increment,
       coalesce(fw.avg_duration_s, 0) AS avg_duration_s,
       coalesce(fw.avg_hr, 0) AS avg_hr,
       CAST(coalesce(fw.workout_count, 0) AS BIGINT) AS workout_count,
       coalesce(sw.avg_sleep_quality, 0) AS avg_sleep_quality,
       CAST(coalesce(sw.sleep_sessions, 0) AS BIGINT) AS sleep_sessions,
       CAST(coalesce(nw.calories, 0) AS BIGINT) AS calories,
       CAST(coalesce(nw.meals_logged, 0) AS BIGINT) AS meals_logged,
       coalesce(bw.avg_energy, 0) AS avg_energy,
       coalesce(bw.avg_exertion, 0) AS avg_exertion
FROM keys k
LEFT JOIN fw USING (user_id, week_start)
LEFT JOIN sw USING (user_id, week_start)
LEFT JOIN nw USING (user_id, week_start)
LEFT JOIN bw USING (user_id, week_start)
"""
