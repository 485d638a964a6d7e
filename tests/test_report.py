import datetime as dt
import os


from stridelake.operators import advice, report, weekly
from stridelake.plans import reporting
from tests.conftest import sf_dir


def _golden(spark):
    """Constructed input that reproduces a known report: 200 events in one week, feedback, one meal."""
    ts = dt.datetime(2025, 7, 28, 12, 0)
    fit = [(f"e{i}", f"{i}-0", "u1", 10 + (i < 146), 515 + (i < 126), 122 + (i < 130), ts) for i in range(200)]
    fit = spark.createDataFrame(fit, "event_id string, entry_id string, user_id string, step_increment int, "
                                     "duration_s int, heart_rate_bpm int, event_ts timestamp")
    fb = [(f"f{i}", f"{i}-1", "u1", 3 + (i < 9), 5 + (i < 21), ts) for i in range(100)]
    fb = spark.createDataFrame(fb, "feedback_id string, entry_id string, user_id string, energy int, "
                                   "perceived_exertion int, event_ts timestamp")
    meals = spark.createDataFrame([("m1", "1-2", "u1", 375, dt.datetime(2025, 7, 2, 13, 0))],
                                  "log_id string, entry_id string, user_id string, calories int, log_ts timestamp")
    sleep = spark.createDataFrame([], "session_id string, entry_id string, user_id string, end_ts timestamp, "
                                      "quality double")
    return weekly.weekly_summary(fit, sleep, meals, fb)


def test_golden_weekly_rows_cards_and_rules(spark):
    w = _golden(spark).orderBy("week_start").collect()
    assert [str(r.week_start) for r in w] == ["2025-06-30", "2025-07-28"]
    first, last = w
    assert (first.calories, first.meals_logged, first.workout_count) == (375, 1, 0)
    assert (last.step_increment, last.workout_count, round(last.avg_duration_s, 2), round(last.avg_hr, 2),
            round(last.avg_energy, 2), round(last.avg_exertion, 2)) == (2146, 200, 515.63, 122.65, 3.09, 5.21)
    cards = advice.kpi_cards(_golden(spark)).first()
    assert (cards.workouts, cards.steps, cards.avg_hr, cards.minutes) == ("200", "2,146", "123", "9")
    recs = advice.recommendations(_golden(spark))
    assert [(r.rule_code, r.value) for r in recs.orderBy("rule_order").collect()] == [
        ("low_sleep", 0.0), ("low_steps", 10.0)]
    sev = advice.severity(recs).first()
    assert (sev.severity, sev.warning) == ("warning", True)
    page = report.render_reports(_golden(spark), recs).first()
    assert "sleep scored 0.00" in page.html and "brought 10 steps" in page.html
    assert "515.63" in page.html and "<th>2025-06-30</th>" in page.html


def test_values_are_escaped(spark):
    w = spark.createDataFrame([("<b>x</b>", dt.date(2026, 3, 2), 1, 1.0, 1.0, 5, 0.9, 1, 1, 1, 1.0, 1.0)],
                              ["user_id", "week_start", *weekly.METRICS])
    page = report.render_reports(w, advice.recommendations(w)).first()
    assert "<b>x</b>" not in page.html and "&lt;b&gt;x&lt;/b&gt;" in page.html
    assert page.file_name == "%3Cb%3Ex%3C%2Fb%3E_weekly.html"


def test_report_files_written(spark, scratch_dir):
    out = os.path.join(scratch_dir, "html")
    manifest = reporting.weekly_reports_job(spark, sf_dir("0.01"), out)
    rows = manifest.collect()
    users = spark.read.parquet(os.path.join(sf_dir("0.01"), "users.parquet")).select("user_id")
    assert len(rows) >= users.count()
    for r in rows[:5]:
        with open(os.path.join(out, r.file_name), encoding="utf-8") as fh:
            assert len(fh.read().encode("utf-8")) == r.bytes


def test_report_files_written_to_a_file_uri(spark, scratch_dir):
    pages = spark.createDataFrame([("u1", "u1_weekly.html", "<p>x</p>")], "user_id string, file_name string, html string")
    rows = report.write_report_files(pages, "file:" + os.path.join(scratch_dir, "uri")).collect()
    assert rows[0].bytes == 8 and os.path.exists(os.path.join(scratch_dir, "uri", "u1_weekly.html"))


def test_a_new_edition_replaces_all_pages(spark, scratch_dir):
    """The second edition is made from a copy of the tables that lacks most users and records."""
    names = ["users", "fitness_events", "sleep_sessions", "nutrition_logs", "feedback_events"]
    few = os.path.join(scratch_dir, "few")
    users = spark.read.parquet(os.path.join(sf_dir("0.01"), "users.parquet")).orderBy("user_id").limit(3)
    for name in names:
        spark.read.parquet(os.path.join(sf_dir("0.01"), f"{name}.parquet")).join(users.select("user_id"), "user_id", "left_semi") \
            .write.parquet(os.path.join(few, f"{name}.parquet"))
    out = os.path.join(scratch_dir, "reports")
    first = reporting.run_weekly_reports_manifest(spark, sf_dir("0.01"), out).collect()
    second = reporting.run_weekly_reports_manifest(spark, few, out).collect()
    assert {r.user_id for r in second} == {r.user_id for r in users.collect()} and len(first) > len(second)
    for r in reporting.current_reports(spark, out).collect():
        path = os.path.join(out, f"edition={r.edition}", r.file_name)
        page = open(path, encoding="utf-8").read()
        assert r.edition == 2 and os.path.getsize(path) == r.bytes and r.user_id in page and "2026-04-27 00:00" in page


def test_file_names_never_coincide(spark):
    ids = ["a.b", "a b", "a+b", "a*b", "a%20b", "~é", "A-_9"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select(report.safe_file_name("id")).collect()
    assert [r[0] for r in rows] == [f"{name}_weekly.html" for name in ("a%2Eb", "a%20b", "a%2Bb", "a%2Ab", "a%2520b", "%7E%C3%A9", "A-_9")]
