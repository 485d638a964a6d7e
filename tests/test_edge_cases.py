"""Hand-worked edge cases for per-row formulas, upserts, caps and filters."""

import datetime as dt

from pyspark.sql import functions as F

from stridelake.functions import metrics as M
from stridelake.operators.context import trailing
from stridelake.operators.daily import once_per_day
from stridelake.sources.tables import match


def test_met_calories_and_speed(spark):
    r = spark.range(1).select(
        M.met_calories(F.lit("running"), F.lit(1000), 70.0).alias("kcal"),
        M.speed_kmh(F.lit(" Running"), F.lit(3000.0), F.lit(1000)).alias("kmh"),
        M.speed_kmh(F.lit("walking"), F.lit(3000.0), F.lit(1000)).alias("walk"),
        M.speed_kmh(F.lit("cycling"), F.lit(3000.0), F.lit(0)).alias("zero"),
        M.met_calories(F.lit("dancing"), F.lit(1000)).alias("unknown")).first()
    assert (r.kcal, round(r.kmh, 9), r.walk, r.zero, r.unknown) == (163, 10.8, None, None, None)


def test_fat_from_macros_and_clamp(spark):
    r = spark.range(1).select(
        M.fat_from_macros(F.lit(200), F.lit(40), F.lit(80)).alias("zero"),
        M.fat_from_macros(F.lit(500), F.lit(20), F.lit(50)).alias("some"),
        M.fat_from_macros(F.lit(500), F.lit(None).cast("int"), F.lit(50)).alias("missing"),
        M.clamp(F.lit(12), 1, 10).alias("hi"), M.clamp(F.lit(-3.0), lo=0).alias("lo"),
        M.clamp(F.lit(None).cast("int"), 1, 10).alias("null")).first()
    assert (r.zero, r.some, r.missing, r.hi, r.lo, r.null) == (0, 24, None, 10, 0.0, None)


def test_body_formulas(spark):
    r = spark.range(1).select(
        M.max_hr(F.lit("2000-01-01"), F.lit("2026-04-27")).alias("mhr"),
        M.bmi(F.lit(70.0), F.lit(175.0)).alias("bmi"),
        M.weight_from_bmi(F.lit(22.9), F.lit(175.0)).alias("w")).first()
    assert (r.mhr, r.bmi, r.w) == (220 - 9613 // 365, 22.9, 70.1)


def test_once_per_day_per_user_and_global(spark):
    t = dt.datetime(2026, 3, 2, 9)
    rows = [("A", "1-0", t), ("B", "2-0", t), ("A", "3-0", t), ("A", "4-0", None), ("A", "5-0", None)]
    df = spark.createDataFrame(rows, "user_id string, entry_id string, event_ts timestamp")
    per_user = sorted((r.user_id, r.entry_id) for r in once_per_day(df, "event_ts").collect())
    assert per_user == [("A", "1-0"), ("A", "4-0"), ("B", "2-0")]
    overall = sorted(r.entry_id for r in once_per_day(df, "event_ts", keys=()).collect())
    assert overall == ["1-0", "4-0"]


def test_match_and_trailing(spark):
    as_of = dt.datetime(2026, 4, 27)
    rows = [("u1", "workout", as_of - dt.timedelta(days=7)), ("u1", "nutrition", as_of + dt.timedelta(days=1)),
            ("u2", "workout", as_of - dt.timedelta(days=8))]
    df = spark.createDataFrame(rows, "user_id string, type string, ts timestamp")
    assert match(df, user_id="u1", type="workout").count() == 1
    assert match(df, F.col("ts") > F.lit(as_of), user_id=["u1", "u2"]).count() == 1
    assert trailing(df, "ts", as_of, 7).count() == 2
    assert trailing(df, "ts", as_of, 7, bounded=True).count() == 1


def test_empty_inputs_give_empty_typed_outputs(spark):
    from stridelake.operators import agent, weekly
    fit = spark.createDataFrame([], "event_id string, entry_id string, user_id string, step_increment int, "
                                    "duration_s int, heart_rate_bpm int, event_ts timestamp")
    sleep = spark.createDataFrame([], "session_id string, entry_id string, user_id string, end_ts timestamp, "
                                      "quality double")
    meals = spark.createDataFrame([], "log_id string, entry_id string, user_id string, calories int, log_ts timestamp")
    fb = spark.createDataFrame([], "feedback_id string, entry_id string, user_id string, energy int, "
                                   "perceived_exertion int, event_ts timestamp")
    w = weekly.weekly_summary(fit, sleep, meals, fb)
    assert w.count() == 0 and w.columns == ["user_id", "week_start", *weekly.METRICS]
    f = agent.step_features(fit, fb, sleep)
    assert f.count() == 0 and {"avg_hr", "exertion", "episode"} <= set(f.columns)
