"""Weeks whose figures changed after they closed, because records arrived late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.advice import fired_rules
from stridelake.operators.weekly import FIRST_DELIVERY_CTES


def report_corrections(rows: DataFrame, quality_scale: float = 100.0) -> DataFrame:
    """Per user week with a late record, the figures and advice as sent and as they are now.

    ``rows`` are those of :func:`stridelake.operators.weekly.weekly_rows`. Both versions
    come from one aggregation; a late record never touches the sent one.
    """
    in_time = ~F.col("late")

    def figures(counts: Column | None) -> dict[str, Column]:
        of = lambda name: F.col(name) if counts is None else F.when(counts, F.col(name))
        return {"steps": F.coalesce(F.sum(of("steps")), F.lit(0)), "workouts": F.count(F.when(F.col("stream") == "fitness", of("stream"))),
                "quality": F.coalesce(F.avg(of("quality")) / quality_scale, F.lit(0.0)), "records": F.count(of("stream"))}

    versions = {"sent": figures(in_time), "now": figures(None)}
    weeks = rows.groupBy("user_id", "week_start").agg(
        F.count_if("late").alias("late_records"),
        *[column.alias(f"{name}_{version}") for version, columns in versions.items() for name, column in columns.items()]).where("late_records > 0")

    def rules(version: str) -> Column:
        fired = fired_rules(*(F.col(f"{name}_{version}") for name in ("records", "workouts", "quality", "steps")))
        return F.transform(fired, lambda rule: rule["rule_code"]).alias(f"rules_{version}")

    has_data = {f"records_{version}": F.col(f"records_{version}") > 0 for version in versions}
    return weeks.withColumns(has_data).select(
        "user_id", "week_start", "late_records", "steps_sent", "steps_now", "workouts_sent", "workouts_now", rules("sent"), rules("now")
    ).withColumn("advice_changed", F.col("rules_sent") != F.col("rules_now"))


def _version(name: str, condition: str) -> str:
    return f"""coalesce(sum(steps) FILTER ({condition}), 0) AS steps_{name},
       count(*) FILTER (stream = 'f' AND {condition}) AS workouts_{name},
       coalesce(avg(quality) FILTER ({condition}) / 100, 0) AS quality_{name}, count(*) FILTER ({condition}) AS records_{name}"""


def _codes(name: str) -> str:
    return f"""CASE WHEN records_{name} = 0 THEN ['no_data'] WHEN workouts_{name} >= 3 AND quality_{name} >= 0.7 AND steps_{name} >= 5000
       THEN ['all_good'] ELSE list_filter([CASE WHEN workouts_{name} < 3 THEN 'low_workouts' END, CASE WHEN quality_{name} < 0.7 THEN 'low_sleep' END,
       CASE WHEN steps_{name} < 5000 THEN 'low_steps' END], lambda x: x IS NOT NULL) END AS rules_{name}"""


# DuckDB statement over views named like the tables.
WEEKLY_REPORT_CORRECTIONS_SQL = "WITH " + FIRST_DELIVERY_CTES + f""",
r AS (SELECT user_id, event_ts AS t, entry_id, 'f' AS stream, step_increment AS steps, NULL AS quality FROM f
      UNION ALL SELECT user_id, end_ts, entry_id, 's', NULL, quality FROM s
      UNION ALL SELECT user_id, log_ts, entry_id, 'n', NULL, NULL FROM n
      UNION ALL SELECT user_id, event_ts, entry_id, 'b', NULL, NULL FROM b),
w AS (SELECT *, CAST(date_trunc('week', t AT TIME ZONE 'UTC') AS DATE) AS week_start FROM r WHERE t IS NOT NULL),
l AS (SELECT *, CAST(split_part(entry_id, '-', 1) AS BIGINT) >= epoch_ms(CAST(week_start + 7 AS TIMESTAMP)) AS late FROM w),
a AS (SELECT user_id, week_start, count(*) FILTER (late) AS late_records, {_version("sent", "NOT late")}, {_version("now", "true")}
      FROM l GROUP BY user_id, week_start HAVING late_records > 0),
c AS (SELECT *, {_codes("sent")}, {_codes("now")} FROM a)
SELECT user_id, week_start, late_records, CAST(steps_sent AS BIGINT) AS steps_sent, CAST(steps_now AS BIGINT) AS steps_now,
       workouts_sent, workouts_now, rules_sent, rules_now, rules_sent <> rules_now AS advice_changed FROM c"""
