import pytest
from pyspark.sql import functions as F

from stridelake.operators import advice
from stridelake.plans import reporting
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, duck

CASES = [
    (reporting.run_latest_week_recommendations, advice.LATEST_WEEK_RECOMMENDATIONS_SQL, ["user_id", "rule_code"]),
    (reporting.run_report_severity, advice.REPORT_SEVERITY_SQL, ["user_id"]),
    (reporting.run_kpi_cards, advice.KPI_CARDS_SQL, ["user_id"]),
    (reporting.run_user_weekly_trend, advice.USER_WEEKLY_TREND_SQL, ["user_id", "week_start"]),
    (reporting.run_goal_cohort_weekly, advice.GOAL_COHORT_WEEKLY_SQL, ["goal", "week_start"]),
]


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
@pytest.mark.parametrize("job,sql,key", CASES)
def test_advice_matches_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), duck(root, sql), key=key)


def test_rule_thresholds_are_strict(spark):
    rows = [("u1", "2025-07-07", 5000, 500.0, 120.0, 3, 0.7, 1, 0, 0, 0.0, 0.0),
            ("u2", "2025-07-07", 0, 0.0, 0.0, 0, 0.0, 0, 375, 1, 0.0, 0.0)]
    cols = ["user_id", "week_start", "step_increment", "avg_duration_s", "avg_hr", "workout_count",
            "avg_sleep_quality", "sleep_sessions", "calories", "meals_logged", "avg_energy", "avg_exertion"]
    weekly = spark.createDataFrame(rows, cols).withColumn("week_start", F.to_date("week_start"))
    users = spark.createDataFrame([("u1",), ("u2",), ("u3",)], ["user_id"])
    got = {(r.user_id, r.rule_code): r.value for r in advice.recommendations(weekly, users).collect()}
    assert got == {("u1", "all_good"): None, ("u2", "low_workouts"): 0.0, ("u2", "low_sleep"): 0.0,
                   ("u2", "low_steps"): 0.0, ("u3", "no_data"): None}
