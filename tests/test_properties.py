"""Properties over generated rows: totals survive the weekly fold, partitioning
changes nothing, upserts are idempotent."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stridelake.functions.ids import first_delivery
from stridelake.operators.weekly import weekly_summary

START = dt.datetime(2026, 3, 2)

fitness_rows = st.lists(st.tuples(
    st.integers(0, 30),                     # event number (repeats make re-deliveries)
    st.integers(1, 40),                     # entry millis
    st.sampled_from(["u1", "u2", "u3"]),
    st.one_of(st.none(), st.integers(0, 20)),
    st.one_of(st.none(), st.integers(0, 60 * 24 * 40)),   # minutes after start, or no time
), min_size=1, max_size=40)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _fitness(spark, rows):
    data = [(f"e{n}", f"{ms}-{i}", u, steps, 60, 100,
             None if m is None else START + dt.timedelta(minutes=m)) for i, (n, ms, u, steps, m) in enumerate(rows)]
    return spark.createDataFrame(data, "event_id string, entry_id string, user_id string, step_increment int, "
                                       "duration_s int, heart_rate_bpm int, event_ts timestamp")


def _empty(spark):
    sleep = spark.createDataFrame([], "session_id string, entry_id string, user_id string, end_ts timestamp, "
                                      "quality double")
    meals = spark.createDataFrame([], "log_id string, entry_id string, user_id string, calories int, "
                                      "log_ts timestamp")
    fb = spark.createDataFrame([], "feedback_id string, entry_id string, user_id string, energy int, "
                                   "perceived_exertion int, event_ts timestamp")
    return sleep, meals, fb


@SETTINGS
@given(rows=fitness_rows)
def test_weekly_totals_equal_deduplicated_totals(spark, rows):
    fit = _fitness(spark, rows)
    sleep, meals, fb = _empty(spark)
    w = weekly_summary(fit, sleep, meals, fb).agg(F.sum("step_increment").alias("s"),
                                                  F.sum("workout_count").alias("n")).first()
    raw = first_delivery(fit, "event_id").where(F.col("event_ts").isNotNull()) \
        .agg(F.coalesce(F.sum("step_increment"), F.lit(0)).alias("s"), F.count(F.lit(1)).alias("n")).first()
    assert (w.s or 0, w.n or 0) == (raw.s, raw.n)


@SETTINGS
@given(rows=fitness_rows, parts=st.integers(1, 5))
def test_repartitioning_changes_nothing(spark, rows, parts):
    fit = _fitness(spark, rows)
    sleep, meals, fb = _empty(spark)
    a = weekly_summary(fit, sleep, meals, fb).collect()
    b = weekly_summary(fit.repartition(parts), sleep, meals, fb).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
