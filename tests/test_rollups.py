import os

import pytest

from pyspark.sql import functions as F

from stridelake.functions.ids import entry_order, first_delivery
from stridelake.operators import agent
from stridelake.sources.tables import Tables
from stridelake.streaming import rollups
from tests.conftest import odd_dir, sf_dir


def _batch_daily(fit):
    ev = first_delivery(fit, "event_id")
    return rollups.daily_totals(ev)


def _split(spark, df, directory, parts=4, reverse_within=False):
    ordered = df.withColumn("_o", F.struct(*entry_order("entry_id"))).orderBy("_o").drop("_o").collect()
    step = len(ordered) // parts + 1
    for i in range(0, len(ordered), step):
        chunk = ordered[i:i + step]
        if reverse_within:
            chunk = chunk[::-1]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(directory, f"part={i:06d}"))
    return sorted(os.listdir(directory))


@pytest.mark.parametrize("reverse", [False, True])
def test_daily_steps_stream_restart(spark, scratch_dir, reverse):
    """Split over files, one file a batch, stopped and resumed; also with rows reversed
    inside each file, so a later delivery of an event is read before the first."""
    fit = Tables(spark, sf_dir("0.01")).fitness_events
    src = os.path.join(scratch_dir, "src")
    files = _split(spark, fit, src, reverse_within=reverse)
    stage = os.path.join(scratch_dir, "stage")
    os.makedirs(stage)
    target, ck = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ck")
    for group in (files[:2], files[2:]):
        for name in group:
            os.symlink(os.path.join(src, name), os.path.join(stage, name))
        rollups.drain(rollups.start_daily_steps(spark, stage, fit.schema, target, ck,
                                                trigger={"availableNow": True}, max_files_per_trigger=1))
    got = rollups.read_daily_totals(spark, target)
    want = _batch_daily(fit)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


@pytest.mark.parametrize("shuffled", [False, True])
def test_feature_stream_takes_its_inputs_in_any_order(spark, scratch_dir, shuffled):
    """All three inputs cut into files, one file of each a batch, stopped and resumed in between."""
    from stridelake.streaming import features
    t = Tables(spark, sf_dir("0.01"))
    names = ["fitness_events", "feedback_events", "sleep_sessions"]
    for i, name in enumerate(names):
        table = t.get(name)
        order = F.xxhash64("entry_id", F.lit(i)) if shuffled else F.struct(*entry_order("entry_id"))
        (table.withColumn("_o", order).repartitionByRange(4, "_o").drop("_o").write.parquet(os.path.join(scratch_dir, name)))
    out, ck = os.path.join(scratch_dir, "feat"), os.path.join(scratch_dir, "ck")
    for group in ("part-0000[01]*", "part-*"):
        streams = [rollups.fact_stream(spark, os.path.join(scratch_dir, name), t.get(name).schema, path_glob=group, max_files_per_trigger=1)
                   for name in names]
        rollups.drain(features.start(spark, *streams, out, ck, trigger={"availableNow": True}))
    got = features.FeatureStore(out).read(spark)
    want = agent.step_features(t.fitness_events, t.feedback_events, t.sleep_sessions).select(*features.OUTPUT.fieldNames())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_an_earlier_delivery_moves_or_removes_a_step(spark, scratch_dir):
    """Made-up records: a later batch brings first deliveries with another day, and one without a time."""
    import datetime as dt
    from stridelake.streaming import features
    day = lambda d, h=9: dt.datetime(2026, 3, d, h)
    fit = "event_id string, entry_id string, user_id string, heart_rate_bpm int, step_increment int, event_ts timestamp"
    fb = spark.createDataFrame([("f1", "7-0", "u", 5, day(2, 12)), ("f2", "8-0", "u", None, day(4))],
                               "feedback_id string, entry_id string, user_id string, perceived_exertion int, event_ts timestamp")
    sl = spark.createDataFrame([("s1", "9-0", "u", 80.0, day(3, 7))], "session_id string, entry_id string, user_id string, quality double, end_ts timestamp")
    batches = [[("a", "20-0", "u", 100, 10, day(2)), ("b", "21-0", "u", 90, 20, day(3)), ("c", "22-0", "u", 80, 30, day(5))],
               [("a", "5-0", "u", 60, 1, day(4, 8)), ("b", "30-0", "u", 1, 1, day(9)), ("d", "6-0", "u", None, None, day(1))],
               [("c", "4-0", "u", 80, 30, None), ("e", "40-0", "v", 50, 5, day(5))]]
    store = features.FeatureStore(scratch_dir, window_size=2)
    for i, rows in enumerate(batches):
        events = spark.createDataFrame(rows, fit)
        store(features.timeline(events, fb.limit(i), sl.limit(i)), i)
        store(features.timeline(events, fb.limit(i), sl.limit(i)), i)  # a batch may run again
    everything = spark.createDataFrame(sum(batches, []), fit)
    want = agent.step_features(everything, fb, sl, window_size=2).select(*features.OUTPUT.fieldNames())
    got = store.read(spark)
    assert sorted(got.collect()) == sorted(want.collect())
    assert [(r.user_id, r.event_id) for r in got.orderBy("user_id", "step").collect()] == [("u", "d"), ("u", "b"), ("u", "a"), ("v", "e")]


def test_daily_meal_cap_stream_equals_batch(spark, scratch_dir):
    from stridelake.operators.daily import daily_meal_cap
    logs = Tables(spark, sf_dir("0.01")).nutrition_logs
    src = os.path.join(scratch_dir, "src")
    _split(spark, logs, src, parts=3, reverse_within=True)
    target = os.path.join(scratch_dir, "cap")
    rollups.drain(rollups.start_daily_cap(spark, src, logs.schema, target, os.path.join(scratch_dir, "ck"),
                                          trigger={"availableNow": True}, max_files_per_trigger=1))
    got = rollups.read_daily_cap(spark, target)
    want = daily_meal_cap(logs)
    cols = want.columns
    assert sorted(got.select(*cols).collect()) == sorted(want.collect())


@pytest.fixture()
def stored_in_folders(spark, scratch_dir):
    """The odd tables, each as a folder of three files."""
    for name in ("fitness_events", "feedback_events", "sleep_sessions", "nutrition_logs", "stream_log"):
        Tables(spark, odd_dir()).get(name).repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def _same_from_folders(spark, folders, job):
    got, want = job(spark, folders), job(spark, odd_dir())
    assert want.count() > 0 and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_daily_deltas_replace_a_later_delivery(spark, scratch_dir):
    """The first delivery (smaller entry id) read in a later batch replaces the counted one."""
    import datetime as dt
    cols = "event_id string, entry_id string, user_id string, step_increment int, duration_s int, event_ts timestamp"
    later = spark.createDataFrame([("e1", "5000-0", "u", 10, 60, dt.datetime(2026, 3, 3, 9)),
                                   ("e2", "5000-1", "u", 1, 30, dt.datetime(2026, 3, 3, 10))], cols)
    first = spark.createDataFrame([("e1", "3000-0", "u", 7, 40, dt.datetime(2026, 3, 2, 9))], cols)
    sink = rollups.DailyStepDeltas(scratch_dir)
    sink(later, 0)
    sink(first, 1)
    got = {(str(r.day), r.steps, r.workouts, r.active_s) for r in rollups.read_daily_totals(spark, scratch_dir).collect()}
    assert got == {("2026-03-02", 7, 1, 40), ("2026-03-03", 1, 1, 30)}


def test_daily_cap_earlier_entry_in_later_batch_pushes_one_out(spark, scratch_dir):
    import datetime as dt
    t = dt.datetime(2026, 3, 2, 12)
    cols = "log_id string, entry_id string, user_id string, meal_type string, calories int, log_ts timestamp"
    first = spark.createDataFrame([(f"m{i}", f"{i}-0", "u", "lunch", 100 * i, t) for i in (5, 6, 7)], cols)
    late = spark.createDataFrame([("m1", "1-0", "u", "breakfast", 100, t)], cols)
    sink = rollups.DailyCap(scratch_dir, "log_ts", 3, ("user_id",), "log_id")
    sink(first, 0)
    sink(late, 1)
    got = [(r.log_id, r.arrival_rank) for r in rollups.read_daily_cap(spark, scratch_dir).orderBy("arrival_rank").collect()]
    assert got == [("m1", 1), ("m5", 2), ("m6", 3)]
