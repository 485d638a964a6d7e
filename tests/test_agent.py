import pytest
from pyspark.sql import functions as F

from stridelake.operators import agent
from stridelake.plans import agent as agent_jobs
from stridelake.sources.tables import Tables
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, duck

CASES = [
    (agent_jobs.run_attach_latest_signals, agent.ATTACH_LATEST_SIGNALS_SQL, ["user_id", "step"]),
    (agent_jobs.run_rolling_step_features, agent.ROLLING_STEP_FEATURES_SQL, ["user_id", "step"]),
    (agent_jobs.run_assign_episodes, agent.ASSIGN_EPISODES_SQL, ["user_id", "step"]),
    (agent_jobs.run_observation_vectors, agent.OBSERVATION_VECTORS_SQL, ["user_id", "step"]),
    (agent_jobs.run_step_rewards, agent.STEP_REWARDS_SQL, ["user_id", "step"]),
    (agent_jobs.run_cumulative_reward, agent.CUMULATIVE_REWARD_SQL, ["user_id", "step"]),
    (agent_jobs.run_agent_transitions, agent.AGENT_TRANSITIONS_SQL, ["user_id", "step"]),
    (agent_jobs.run_episode_returns, agent.EPISODE_RETURNS_SQL, ["user_id", "episode"]),
    (agent_jobs.run_standardize_observations, agent.STANDARDIZE_OBSERVATIONS_SQL, ["user_id", "step"]),
]


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
@pytest.mark.parametrize("job,sql,key", CASES)
def test_agent_matches_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), duck(root, sql), key=key, tol=1e-6)


def test_block_size_does_not_change_features(spark):
    t = Tables(spark, sf_dir("0.01"))
    cols = ["user_id", "step", "event_id", "avg_hr", "avg_step", "exertion", "sleep_quality", "episode"]
    small = agent.step_features(t.fitness_events, t.feedback_events, t.sleep_sessions, block=32).select(*cols)
    large = agent.step_features(t.fitness_events, t.feedback_events, t.sleep_sessions).select(*cols)
    assert sorted(small.collect()) == sorted(large.collect())


def test_first_step_reward_example(spark):
    feats = spark.createDataFrame([("u", 1, 0, 1, 4.0, 0.8)],
                                  "user_id string, step long, episode long, episode_step int, "
                                  "exertion double, sleep_quality double")
    acts = spark.createDataFrame([("u", 1, 0.6, 0.8)],
                                 "user_id string, step long, delta_intensity double, delta_duration double")
    r = agent.rewards(feats, acts).first().reward
    assert abs(r - 0.46) < 1e-12


def test_signal_at_same_instant_counts(spark):
    fit = spark.createDataFrame(
        [("e1", "1-0", "u", 100, 5, "2026-03-02 10:00:00"), ("e2", "2-0", "u", None, 7, "2026-03-02 11:00:00")],
        "event_id string, entry_id string, user_id string, heart_rate_bpm int, step_increment int, event_ts string"
    ).withColumn("event_ts", F.to_timestamp("event_ts"))
    fb = spark.createDataFrame(
        [("f1", "1-1", "u", 4, "2026-03-02 10:00:00"), ("f2", "1-2", "u", None, "2026-03-02 10:30:00")],
        "feedback_id string, entry_id string, user_id string, perceived_exertion int, event_ts string"
    ).withColumn("event_ts", F.to_timestamp("event_ts"))
    sl = spark.createDataFrame([], "session_id string, entry_id string, user_id string, end_ts timestamp, "
                                   "quality double")
    got = agent.step_features(fit, fb, sl).orderBy("step").collect()
    assert [(r.step, r.exertion, r.sleep_quality, r.avg_hr) for r in got] == [(1, 4.0, 0.0, 100.0),
                                                                             (2, 4.0, 0.0, 50.0)]
