"""Workout sessions, plan adherence, corrected weeks and nutrition days against SQL or plain Python."""

import datetime as dt
import json
import re

import pytest

from stridelake.operators import corrections, meals, workouts
from stridelake.plans import reporting
from stridelake.sources.tables import Tables
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, duck

ROOTS = [sf_dir("0.01"), odd_dir()]
EVENTS = "event_id string, entry_id string, user_id string, activity_type string, duration_s int, step_increment int, event_ts timestamp"


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("block", [20, 16384])
def test_sessions_match_sql(spark, root, block):
    got = workouts.workout_sessions(Tables(spark, root).fitness_events, block=block)
    assert_same(got, duck(root, workouts.WORKOUT_SESSIONS_SQL), key=["user_id", "session"])


def test_sessions_join_over_a_long_event(spark):
    """Made-up events: a long ride holds two short ones; exactly 30 minutes later still joins, a second more does not."""
    at = lambda h, m=0, s=0: dt.datetime(2026, 3, 2, h, m, s)
    rows = [("a", "1-0", "u", " Cycling", 7200, None, at(8)), ("b", "2-0", "u", "running ", 60, 5, at(8, 10)), ("c", "3-0", "u", "yoga", -5, None, at(9)),
            ("d", "4-0", "u", "running", 600, 7, at(10, 30)), ("e", "5-0", "u", "REST", 9999, 1, at(10, 50)), ("f", "6-0", "u", "walking", 0, 1, at(11, 10, 1))]
    got = workouts.workout_sessions(spark.createDataFrame(rows, EVENTS), block=2).orderBy("session").collect()
    assert [(r.start_ts, r.end_ts, r.events, r.active_s, r.steps, r.activities) for r in got] == [
        (at(8), at(10, 40), 4, 7800.0, 12, ["cycling", "running", "yoga"]), (at(11, 10, 1), at(11, 10, 1), 1, 0.0, 1, ["walking"])]


def test_planned_workouts_leave_out_rest(spark):
    """Made-up reply."""
    item = lambda day, kind, total: {"day": day, "type": kind, "total_time": total, "exercises": []}
    reply = json.dumps([item(1, "run", 30), item("Monday", "yoga", "20"), item(3, " Rest ", 99)])
    rows = [("p", "u", "workout", dt.datetime(2026, 3, 2), reply), ("q", "u", "workout", dt.datetime(2026, 3, 2), "[]")]
    got = workouts.planned_workouts(spark.createDataFrame(rows, "plan_id string, user_id string, type string, time timestamp, response string"))
    assert {r.plan_id: (r.planned_minutes, r.planned_days) for r in got.collect()} == {"p": (50, 1), "q": (0, 0)}


@pytest.mark.parametrize("root", ROOTS)
def test_corrections_match_sql(spark, root):
    assert_same(reporting.run_weekly_report_corrections(spark, root), duck(root, corrections.WEEKLY_REPORT_CORRECTIONS_SQL), key=["user_id", "week_start"])


def plain_days(reply):
    """The three days of a parsed reply: items by meal."""
    entries = lambda value: [(key.strip().lower(), v) for key, v in value.items()] if isinstance(value, dict) else []
    for number in (1, 2, 3):
        found = [entries(day) for name, day in entries(reply) if name == f"day{number}"]
        yield number, [(meal, item) for day in found for meal, listed in day if isinstance(listed, list) for item in listed if isinstance(item, dict)]


def amount(value):
    if isinstance(value, str):
        digits = re.search(r"\d+(\.\d+)?", value)
        return float(digits[0]) if digits else 0.0
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else 0.0


def test_nutrition_days_match_plain_python(spark):
    """Made-up replies with names in any case and spacing, wrong kinds of values and numbers as text."""
    item = lambda **values: {"name": "x"} | values
    plans = [{"day1": {"breakfast": [item(calories=100, protein="12.5 g")], " Lunch ": [item(calories="about 300")], "snacks": [item(fat=2), "nut", 3]},
              " DAY1": {"dinner": [item(carbs=None, calories=True)], "BREAKFAST": [item(calories=1.5)]}, "Day2 ": ["no object"], "day4": {}},
             [1, 2], "text", {"day3": {"lunch": {"calories": 5}, "dinner": []}}]
    rows = [(str(i), "u" if i % 2 else "v", "nutrition" if i else None, json.dumps(plan)) for i, plan in enumerate(plans)]
    rows += [("w", "u", "workout", "{}"), ("bad", "u", "nutrition", "no plan today")]
    users = spark.createDataFrame([("u", 2000)], "user_id string, calorie_target int")
    got = meals.nutrition_plan_days(spark.createDataFrame(rows, "plan_id string, user_id string, type string, response string"), users).collect()
    table = {(r.plan_id, r.day): r for r in got}
    assert len(got) == len(table) == 3 * len(plans)
    for i, plan in enumerate(plans):
        for day, items in plain_days(plan):
            r, calories = table[str(i), day], sum(amount(v.get("calories")) for _, v in items)
            assert (r["items"], r.missing_meals) == (len(items), [m for m in ("breakfast", "lunch", "dinner") if m not in {meal for meal, _ in items}])
            assert (r.calories, r.protein_g, r.carbs_g, r.fat_g) == (calories, *(sum(amount(v.get(k)) for _, v in items) for k in ("protein", "carbs", "fat")))
            assert r.calorie_gap == (calories - 2000 if i % 2 else None)
