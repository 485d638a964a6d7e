"""Workout-agent data jobs: step features, episodes, observations, rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import agent
from stridelake.session import scratch_location
from stridelake.sources.tables import Tables, saved


def features(t: Tables) -> DataFrame:
    return agent.step_features(t.fitness_events, t.feedback_events, t.sleep_sessions)


def scored(t: Tables) -> DataFrame:
    return agent.rewards(features(t), agent.latest_actions(t.plan_updates))


def run_attach_latest_signals(spark: SparkSession, root: str) -> DataFrame:
    """Each step with the latest exertion and sleep quality known at its time."""
    t = Tables(spark, root)
    return agent.attach_latest_signals(t.fitness_events, t.feedback_events, t.sleep_sessions).select(
        "user_id", "step", "event_id", "event_ts", "exertion", "sleep_quality", "nutrition_score")


def run_rolling_step_features(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 30-step mean heart rate and steps per step."""
    steps = agent.number_steps(Tables(spark, root).fitness_events)
    return agent.rolling_step_features(steps).select("user_id", "step", "event_id", "avg_hr", "avg_step")


def run_assign_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episode position of every step (episodes of 100 steps)."""
    steps = agent.number_steps(Tables(spark, root).fitness_events)
    return agent.assign_episodes(steps).select("user_id", "step", "episode", "episode_step", "terminated")


def run_observation_vectors(spark: SparkSession, root: str) -> DataFrame:
    """150-value observation per step."""
    return agent.observations(features(Tables(spark, root))).select("user_id", "step", "obs")


def run_step_rewards(spark: SparkSession, root: str) -> DataFrame:
    """Reward of every logged action."""
    return scored(Tables(spark, root)).select("user_id", "step", "episode", "episode_step", "reward")


def run_cumulative_reward(spark: SparkSession, root: str) -> DataFrame:
    """Running reward per episode, up to 100 steps."""
    return agent.cumulative_reward(scored(Tables(spark, root)))


def run_episode_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return and length per episode, with the mean return."""
    rewards = saved(scored(Tables(spark, root)).select("user_id", "episode", "reward"), scratch_location(spark, "rewards"))
    return agent.episode_returns(rewards).select(
        "user_id", "episode", "episode_return", "length", "mean_return")


def run_standardize_observations(spark: SparkSession, root: str) -> DataFrame:
    """Z-scored step features with whole-table statistics, clipped to ±10; the statistics are saved."""
    return standardize_job(spark, root, scratch_location(spark, "scaler"))


def standardize_job(spark: SparkSession, root: str, stats_path: str) -> DataFrame:
    """Fit the scaler, save its statistics to ``stats_path`` and return the z-scores."""
    f = saved(features(Tables(spark, root)).select("user_id", "step", *agent.FEATURES), scratch_location(spark, "features"))
    stats = agent.fit_scaler(f)
    agent.save_scaler(stats, stats_path)
    return agent.standardize(f, agent.load_scaler(spark, stats_path)).select("user_id", "step", *[f"z_{c}" for c in agent.FEATURES])


def run_train_workout_policy(spark: SparkSession, root: str) -> DataFrame:
    """Fit the adjustment policy from logged features, actions and rewards (episodes of
    100 steps, discount 0.995); the policy's coefficient table."""
    from stridelake.operators import policy
    t = Tables(spark, root)
    f = agent.observations(features(t))
    s = agent.rewards(f, agent.latest_actions(t.plan_updates))
    fitted = policy.train_policy(saved(policy.training_rows(f, s, gamma=0.995), scratch_location(spark, "training")))
    return fitted.to_frame(spark)


def transitions_job(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Write the agent's training log to ``location`` and return it."""
    t = Tables(spark, root)
    return saved(agent.transitions(features(t), agent.latest_actions(t.plan_updates)), location)


def run_agent_transitions(spark: SparkSession, root: str) -> DataFrame:
    """What the agent saw, did and earned at every logged action, and what it saw next."""
    return transitions_job(spark, root, scratch_location(spark, "transitions"))


def run_policy_coefficients(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The policy fitted to the whole action log; ``location`` gets its coefficients with the scaling they need."""
    from stridelake.operators import policy
    fitted = policy.fit_coefficients(run_agent_transitions(spark, root))
    return saved(fitted.coalesce(1), location or scratch_location(spark, "policy")).select("action", "intercept", "coefficients", "n_rows")


def score_and_publish(spark: SparkSession, root: str, policy_table: DataFrame, stream_location: str) -> DataFrame:
    """Score every observation with a stored policy and append the actions as envelopes."""
    from stridelake.operators import policy
    from stridelake.sources.envelopes import append_envelopes
    obs = agent.observations(features(Tables(spark, root)))
    actions = saved(policy.score_policy(obs, policy.LinearPolicy.from_frame(policy_table)), scratch_location(spark, "actions"))
    append_envelopes(policy.action_envelopes(actions), stream_location)
    return actions.select("user_id", "step", *policy.ACTIONS)
