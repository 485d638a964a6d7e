import datetime as dt

import pytest

from stridelake.operators import context, prompts
from stridelake.plans import coaching
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, duck

CASES = [
    (coaching.run_user_context, context.USER_CONTEXT_SQL, ["user_id"]),
    (coaching.run_workout_prompts, prompts.WORKOUT_PROMPTS_SQL, ["user_id"]),
    (coaching.run_nutrition_prompts, prompts.NUTRITION_PROMPTS_SQL, ["user_id"]),
    (coaching.run_split_known_requests, context.SPLIT_KNOWN_REQUESTS_SQL, ["plan_id"]),
    (coaching.run_plan_history, context.PLAN_HISTORY_SQL, ["plan_id"]),
]


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
@pytest.mark.parametrize("job,sql,key", CASES)
def test_coaching_matches_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), duck(root, sql), key=key)


def test_age_on_leap_birthday(spark):
    from pyspark.sql import functions as F

    from stridelake.functions.metrics import age_on
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], ["dob"])
    got = df.select(age_on(F.col("dob"), F.lit("2023-02-28")).alias("a"),
                    age_on(F.col("dob"), F.lit("2023-03-01")).alias("b")).first()
    assert (got.a, got.b) == (22, 23)


def test_trailing_window_is_inclusive(spark):
    rows = [("e1", "1-0", "u", "walking", 20, dt.datetime(2026, 4, 20))]
    fit = spark.createDataFrame(rows, "event_id string, entry_id string, user_id string, activity_type string, "
                                      "step_increment int, event_ts timestamp")
    got = context.activity_summary(fit, dt.datetime(2026, 4, 27)).first()
    assert (got.recent_steps_avg, got.favorite_activity) == (2, "walking")


def test_first_delivery_outside_the_window_still_counts(spark):
    recent, old = dt.datetime(2026, 4, 25), dt.datetime(2026, 4, 1)
    rows = [("e1", "2-0", "u", "running", 70, recent), ("e1", "1-0", "u", "running", 70, old),
            ("e2", "1-0", "u", "walking", 14, recent), ("e2", "2-0", "u", "walking", 700, old),
            (None, "3-0", "u", "cycling", 7, recent), ("e3", "3-0", "u", "rowing", 7000, old)]
    fit = spark.createDataFrame(rows, "event_id string, entry_id string, user_id string, activity_type string, "
                                      "step_increment int, event_ts timestamp")
    got = context.trailing_first(fit, "event_id", "event_ts", dt.datetime(2026, 4, 27), 7).collect()
    assert sorted(row.step_increment for row in got) == [7, 14]
