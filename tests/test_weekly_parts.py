import datetime as dt

from pyspark.sql import functions as F
from stridelake.operators import weekly


def _fit(spark, rows):
    return spark.createDataFrame(rows, "event_id string, entry_id string, user_id string, step_increment int, "
                                       "duration_s int, heart_rate_bpm int, event_ts timestamp")


def test_week_boundary(spark):
    rows = [("a", "1-0", "u", 1, 60, 100, dt.datetime(2025, 7, 6, 23, 59, 59, 999999)),
            ("b", "1-1", "u", 1, 60, 100, dt.datetime(2025, 7, 7, 0, 0))]
    got = [str(r.week_start) for r in weekly.weekly_activity(_fit(spark, rows)).orderBy("week_start").collect()]
    assert got == ["2025-06-30", "2025-07-07"]


def test_single_stream_gap_fill(spark):
    rows = [("a", "1-0", "u", 5, 60, 100, dt.datetime(2025, 7, 1)), ("b", "1-1", "u", 7, 60, 100,
                                                                    dt.datetime(2025, 7, 15))]
    w = weekly.weekly_activity(_fit(spark, rows))
    filled = weekly.fill_gaps_one_stream(w, ["step_increment", "workout_count"]).orderBy("week_start").collect()
    assert [(str(r.week_start), r.step_increment, r.workout_count, r.avg_hr) for r in filled] == [
        ("2025-06-30", 5, 1, 100.0), ("2025-07-07", 0, 0, None), ("2025-07-14", 7, 1, 100.0)]
    zeroed = weekly.fill_metrics(weekly.fill_gaps_one_stream(w, ["step_increment", "workout_count"]))
    assert zeroed.where(F.col("avg_hr").isNull()).count() == 0


def test_sleep_counts_in_week_of_its_end(spark):
    s = spark.createDataFrame([("s", "1-0", "u", dt.datetime(2025, 7, 6, 23), dt.datetime(2025, 7, 7, 7), 80.0)],
                              "session_id string, entry_id string, user_id string, start_ts timestamp, "
                              "end_ts timestamp, quality double")
    r = weekly.weekly_sleep(s).first()
    assert (str(r.week_start), r.avg_sleep_quality, r.sleep_sessions) == ("2025-07-07", 0.8, 1)
