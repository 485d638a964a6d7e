"""Step features, episodes, observations and rewards for the workout agent.

A step is one fitness event of a user (first delivery per event id, null times
dropped), numbered from 1 by ``(event_ts, event_id)``. Numbering and as-of
signal lookup go through :mod:`stridelake.operators.sequence`, so no task ever
holds one user's whole history; episode-level windows are partitioned by
``(user_id, episode)`` and hold at most ``max_episode_steps`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.ids import first_delivery, last_delivery
from stridelake.operators.sequence import DEFAULT_BLOCK, carry_forward, number_rows, rolling_mean

WINDOW_SIZE = 30
MAX_EPISODE_STEPS = 100
# Feature order of one step vector.
FEATURES = ["avg_hr", "avg_step", "exertion", "sleep_quality", "nutrition_score"]


def _step_rows(fitness: DataFrame) -> DataFrame:
    return first_delivery(fitness, "event_id").where(F.col("event_ts").isNotNull()).select(
        "user_id", "event_id", "event_ts", "heart_rate_bpm", "step_increment")


def number_steps(fitness: DataFrame) -> DataFrame:
    """Steps without signals: ``user_id, step, event_id, event_ts, heart_rate_bpm, step_increment``."""
    return number_rows(_step_rows(fitness), "user_id", ["event_ts", "event_id"], "step")


def attach_latest_signals(fitness: DataFrame, feedback: DataFrame, sleep: DataFrame,
                          quality_scale: float = 100.0, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Steps with the latest exertion and sleep quality known at the step's time.

    Steps and signals form one timeline per user ordered by time, signals
    before steps at the same instant, then record id (the greater id wins a
    tie). One blocked scan of that timeline yields the last non-null exertion,
    the last sleep quality and the running step count. Missing signals are 0;
    no nutrition score is defined, so it is 0.
    """
    none_d = F.lit(None).cast("double")
    steps = _step_rows(fitness).select(
        "user_id", F.col("event_ts").alias("t"), F.lit(1).alias("kind"), F.col("event_id").alias("rid"),
        "event_id", "heart_rate_bpm", "step_increment", none_d.alias("ex"), none_d.alias("sq"),
        F.lit(1).alias("is_step"))
    fb = first_delivery(feedback, "feedback_id").where(
        F.col("event_ts").isNotNull() & F.col("perceived_exertion").isNotNull()).select(
        "user_id", F.col("event_ts").alias("t"), F.lit(0).alias("kind"), F.col("feedback_id").alias("rid"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("int").alias("heart_rate_bpm"),
        F.lit(None).cast("int").alias("step_increment"), F.col("perceived_exertion").cast("double").alias("ex"),
        none_d.alias("sq"), F.lit(0).alias("is_step"))
    sl = first_delivery(sleep, "session_id").where(
        F.col("end_ts").isNotNull() & F.col("quality").isNotNull()).select(
        "user_id", F.col("end_ts").alias("t"), F.lit(0).alias("kind"), F.col("session_id").alias("rid"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("int").alias("heart_rate_bpm"),
        F.lit(None).cast("int").alias("step_increment"), none_d.alias("ex"),
        (F.col("quality") / quality_scale).alias("sq"), F.lit(0).alias("is_step"))
    timeline = number_rows(steps.unionByName(fb).unionByName(sl), "user_id", ["t", "kind", "rid"], "seq")
    filled = carry_forward(timeline, "user_id", "seq", fills={"exertion": "ex", "sleep_quality": "sq"},
                           sums={"step": "is_step"}, block=block)
    return filled.where(F.col("is_step") == 1).select(
        "user_id", F.col("step").cast("bigint"), "event_id", F.col("t").alias("event_ts"),
        "heart_rate_bpm", "step_increment",
        F.coalesce("exertion", F.lit(0.0)).alias("exertion"),
        F.coalesce("sleep_quality", F.lit(0.0)).alias("sleep_quality"),
        F.lit(0.0).alias("nutrition_score"))


def rolling_step_features(steps: DataFrame, window_size: int = WINDOW_SIZE,
                          block: int = DEFAULT_BLOCK, keep_block: bool = False) -> DataFrame:
    """Mean heart rate and steps over each step and up to ``window_size - 1``
    preceding steps of the user, a missing value counting as 0."""
    return rolling_mean(steps, "user_id", "step", {
        "avg_hr": F.coalesce(F.col("heart_rate_bpm"), F.lit(0)).cast("double"),
        "avg_step": F.coalesce(F.col("step_increment"), F.lit(0)).cast("double"),
    }, window_size, max(block, window_size), keep_block)


def episode_aligned_block(block: int, window_size: int, max_episode_steps: int) -> int:
    """A block size of whole episodes, at least ``window_size`` steps."""
    b = max(block, window_size)
    return -(-b // max_episode_steps) * max_episode_steps


def assign_episodes(steps: DataFrame, max_episode_steps: int = MAX_EPISODE_STEPS) -> DataFrame:
    """Episode (from 0), position in it (from 1) and whether the step ends a full episode."""
    n = int(max_episode_steps)
    return steps.withColumn("episode", F.expr(f"(step - 1) div {n}").cast("bigint")) \
        .withColumn("episode_step", (F.pmod(F.col("step") - 1, F.lit(n)) + 1).cast("int")) \
        .withColumn("terminated", F.col("episode_step") == n)


def step_features(fitness: DataFrame, feedback: DataFrame, sleep: DataFrame,
                  window_size: int = WINDOW_SIZE, max_episode_steps: int = MAX_EPISODE_STEPS,
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every step with its five features and its episode position."""
    s = attach_latest_signals(fitness, feedback, sleep, block=block)
    # Blocks hold whole episodes, so episode windows below can reuse the rolling
    # window's (user_id, _blk) partitioning instead of shuffling again.
    aligned = episode_aligned_block(block, window_size, max_episode_steps)
    s = rolling_step_features(s, window_size, aligned, keep_block=True)
    return assign_episodes(s, max_episode_steps)


def _episode_window(features: DataFrame) -> Window:
    """Window over a user's episode: the episode itself, or the episode-aligned
    block that holds it (callers then keep only same-episode rows)."""
    if "_blk" in features.columns:
        return Window.partitionBy("user_id", "_blk").orderBy("step")
    return Window.partitionBy("user_id", "episode").orderBy("step")


def observations(features: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """The last ``window_size`` step vectors of the episode, oldest first,
    zero-padded in front and flattened; computed in double, stored as float."""
    w = _episode_window(features).rowsBetween(-(window_size - 1), 0)
    vec = F.array(*[F.col(c).cast("double") for c in FEATURES])
    items = F.collect_list(F.struct(F.col("episode").alias("e"), vec.alias("v"))).over(w)
    hist = F.transform(F.filter(items, lambda x: x["e"] == F.col("episode")), lambda x: x["v"])
    zero = F.array(*[F.lit(0.0)] * len(FEATURES))
    padded = F.concat(F.array_repeat(zero, F.lit(window_size) - F.size(hist)), hist)
    return features.withColumn("obs", F.flatten(padded).cast("array<float>"))


def latest_actions(plan_updates: DataFrame) -> DataFrame:
    """One action per (user, step): the greatest entry id wins; null deltas count as 0."""
    a = last_delivery(plan_updates, ["user_id", "step"])
    return a.select("user_id", F.col("step").cast("bigint"),
                    F.coalesce("delta_intensity", F.lit(0.0)).alias("delta_intensity"),
                    F.coalesce("delta_duration", F.lit(0.0)).alias("delta_duration"))


def rewards(features: DataFrame, actions: DataFrame, size_penalty: float = 0.5,
            improvement_bonus: float = 0.2, keep: tuple[str, ...] = ()) -> DataFrame:
    """``-0.5 * |action| + 0.2 * (Δexertion + Δsleep_quality)`` per step with an action.

    Deltas are against the previous step of the same episode (0 at its first step).
    Columns named in ``keep`` come along.
    """
    w = _episode_window(features)
    same = F.lag("episode").over(w) == F.col("episode")
    prev = features.select(
        "user_id", "step", "episode", "episode_step", "exertion", "sleep_quality", *keep,
        F.when(same, F.lag("exertion").over(w)).otherwise(F.lit(0.0)).alias("prev_exertion"),
        F.when(same, F.lag("sleep_quality").over(w)).otherwise(F.lit(0.0)).alias("prev_sleep_quality"))
    j = prev.join(actions, ["user_id", "step"])
    reward = (-size_penalty * F.hypot("delta_intensity", "delta_duration")
              + improvement_bonus * ((F.col("exertion") - F.col("prev_exertion"))
                                     + (F.col("sleep_quality") - F.col("prev_sleep_quality"))))
    return j.select("user_id", "step", "episode", "episode_step", reward.alias("reward"),
                    "delta_intensity", "delta_duration", *keep)


def transitions(features: DataFrame, actions: DataFrame, window_size: int = WINDOW_SIZE, gamma: float = 0.995) -> DataFrame:
    """What the agent saw, did and earned at every logged action, and what it saw next.

    ``next_obs`` is the step's own observation, ``obs`` the one before it in the episode,
    whether or not an action was logged there; an episode starts with zeros.
    """
    seen = observations(features, window_size)
    before = F.when(F.col("episode_step") > 1, F.lag("obs").over(_episode_window(seen)))
    nothing = F.array_repeat(F.lit(0.0).cast("float"), window_size * len(FEATURES))
    both = seen.withColumn("before", F.coalesce(before, nothing))
    logged = rewards(both, actions, keep=("before", "obs", "terminated"))
    return discounted_returns(logged, gamma).select(
        "user_id", "step", "episode", "episode_step", F.col("before").alias("obs"), "delta_intensity", "delta_duration", "reward",
        F.col("obs").alias("next_obs"), "terminated", "return_to_go")


def cumulative_reward(scored: DataFrame, num_steps: int = MAX_EPISODE_STEPS) -> DataFrame:
    """Running reward total within each episode, up to ``num_steps``."""
    w = Window.partitionBy("user_id", "episode").orderBy("episode_step") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return scored.where(F.col("episode_step") <= num_steps).select(
        "user_id", "step", "episode", "episode_step", F.sum("reward").over(w).alias("cum_reward"))


def _with_global(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics table to every row (broadcast: exactly one row)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one") \
        .drop("_one")


def episode_returns(scored: DataFrame) -> DataFrame:
    """Return and length per episode, and the mean return over all episodes."""
    per = scored.groupBy("user_id", "episode").agg(F.sum("reward").alias("episode_return"),
                                                    F.count(F.lit(1)).alias("length"))
    mean = per.agg(F.avg("episode_return").alias("mean_return"))
    return _with_global(per, mean)


def fit_scaler(features: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Whole-table mean and population variance per feature: a one-row table."""
    cols = cols or FEATURES
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.var_pop(c).alias(f"var_{c}")]
    return features.agg(*aggs)


def standardize(features: DataFrame, stats: DataFrame, cols: list[str] | None = None,
                clip: float = 10.0, eps: float = 1e-8) -> DataFrame:
    """``z = (x - mean) / sqrt(var + eps)`` clipped to ``[-clip, clip]``."""
    cols = cols or FEATURES
    j = _with_global(features, stats)
    out = [F.col(c) for c in features.columns]
    for c in cols:
        z = (F.col(c) - F.col(f"mean_{c}")) / F.sqrt(F.col(f"var_{c}") + eps)
        out.append(F.least(F.greatest(z, F.lit(-clip)), F.lit(clip)).alias(f"z_{c}"))
    return j.select(*out)


def save_scaler(stats: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Persist the statistics for reuse at scoring time (one row)."""
    stats.coalesce(1).write.mode(mode).parquet(path)


def load_scaler(spark, path: str) -> DataFrame:
    """Statistics saved by :func:`save_scaler`."""
    return spark.read.parquet(path)


def discounted_returns(scored: DataFrame, gamma: float = 0.995) -> DataFrame:
    """Discounted reward-to-go within each episode: ``G_t = r_t + gamma * G_{t+1}``.

    Written as a suffix sum of ``r_k * gamma^k`` rescaled by ``gamma^-t`` over the
    (bounded) episode window.
    """
    w = Window.partitionBy("user_id", "episode").orderBy("episode_step") \
        .rowsBetween(0, Window.unboundedFollowing)
    g = F.lit(float(gamma))
    weighted = F.col("reward") * F.pow(g, F.col("episode_step"))
    return scored.withColumn("return_to_go", F.sum(weighted).over(w) / F.pow(g, F.col("episode_step")))


def feature_vector(c: Column | str = "obs"):
    """Array column to an ML vector."""
    from pyspark.ml.functions import array_to_vector
    return array_to_vector(F.col(c) if isinstance(c, str) else c)


_DEDUP = """QUALIFY row_number() OVER (PARTITION BY {key}
      ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1"""

# DuckDB statements over views named like the tables (window 30, episodes of 100 steps).
STEP_FEATURES_CTES = f"""
f AS (SELECT * FROM fitness_events {_DEDUP.format(key='event_id')}),
b AS (SELECT * FROM feedback_events {_DEDUP.format(key='feedback_id')}),
s AS (SELECT * FROM sleep_sessions {_DEDUP.format(key='session_id')}),
u AS (
  SELECT user_id, event_ts AS t, 1 AS kind, event_id AS rid, event_id, heart_rate_bpm, step_increment,
         CAST(NULL AS DOUBLE) AS ex, CAST(NULL AS DOUBLE) AS sq FROM f WHERE event_ts IS NOT NULL
  UNION ALL SELECT user_id, event_ts, 0, feedback_id, NULL, NULL, NULL, CAST(perceived_exertion AS DOUBLE), NULL
  FROM b WHERE event_ts IS NOT NULL AND perceived_exertion IS NOT NULL
  UNION ALL SELECT user_id, end_ts, 0, session_id, NULL, NULL, NULL, NULL, quality / 100.0
  FROM s WHERE end_ts IS NOT NULL AND quality IS NOT NULL),
x AS (SELECT *, last_value(ex IGNORE NULLS) OVER w AS exf, last_value(sq IGNORE NULLS) OVER w AS sqf
      FROM u WINDOW w AS (PARTITION BY user_id ORDER BY t, kind, rid
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
steps AS (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY t, event_id) AS step, event_id,
                 t AS event_ts, heart_rate_bpm, step_increment, coalesce(exf, 0.0) AS exertion,
                 coalesce(sqf, 0.0) AS sleep_quality, 0.0 AS nutrition_score
          FROM x WHERE kind = 1),
feat AS (SELECT *, avg(coalesce(heart_rate_bpm, 0)) OVER r AS avg_hr,
                avg(coalesce(step_increment, 0)) OVER r AS avg_step,
                (step - 1) // 100 AS episode, CAST((step - 1) % 100 + 1 AS INTEGER) AS episode_step
         FROM steps WINDOW r AS (PARTITION BY user_id ORDER BY step ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
acts AS (SELECT user_id, step, coalesce(delta_intensity, 0.0) AS di, coalesce(delta_duration, 0.0) AS dd
         FROM plan_updates QUALIFY row_number() OVER (PARTITION BY user_id, step
              ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT) DESC,
                       CAST(split_part(entry_id, '-', 2) AS BIGINT) DESC) = 1),
prev AS (SELECT *, coalesce(lag(exertion) OVER e, 0.0) AS pex, coalesce(lag(sleep_quality) OVER e, 0.0) AS psq
         FROM feat WINDOW e AS (PARTITION BY user_id, episode ORDER BY step)),
rewards AS (SELECT p.user_id, p.step, p.episode, p.episode_step,
                   -0.5 * sqrt(a.di * a.di + a.dd * a.dd)
                   + 0.2 * ((p.exertion - p.pex) + (p.sleep_quality - p.psq)) AS reward
            FROM prev p JOIN acts a ON a.user_id = p.user_id AND a.step = p.step)
"""

ATTACH_LATEST_SIGNALS_SQL = "WITH " + STEP_FEATURES_CTES + """
SELECT user_id, step, event_id, event_ts, exertion, sleep_quality, nutrition_score FROM steps"""

ROLLING_STEP_FEATURES_SQL = "WITH " + STEP_FEATURES_CTES + """
SELECT user_id, step, event_id, avg_hr, avg_step FROM feat"""

ASSIGN_EPISODES_SQL = "WITH " + STEP_FEATURES_CTES + """
SELECT user_id, step, episode, episode_step, episode_step = 100 AS terminated FROM feat"""

OBSERVATION_VECTORS_SQL = "WITH " + STEP_FEATURES_CTES + """,
hist AS (SELECT user_id, step,
                flatten(list([avg_hr, avg_step, exertion, sleep_quality, nutrition_score]) OVER (
                  PARTITION BY user_id, episode ORDER BY step ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) AS flat
         FROM feat)
SELECT user_id, step, CAST(list_concat(list_transform(range(150 - len(flat)), lambda i: 0.0), flat) AS FLOAT[]) AS obs
FROM hist"""

STEP_REWARDS_SQL = "WITH " + STEP_FEATURES_CTES + """
SELECT user_id, step, episode, episode_step, reward FROM rewards"""

AGENT_TRANSITIONS_SQL = "WITH " + STEP_FEATURES_CTES + """,
hist AS (SELECT user_id, step, episode,
                flatten(list([avg_hr, avg_step, exertion, sleep_quality, nutrition_score]) OVER (
                  PARTITION BY user_id, episode ORDER BY step ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)) AS flat
         FROM feat),
o AS (SELECT user_id, step, episode, CAST(list_concat(list_transform(range(150 - len(flat)), lambda i: 0.0), flat) AS FLOAT[]) AS obs FROM hist),
p AS (SELECT *, lag(obs) OVER (PARTITION BY user_id, episode ORDER BY step) AS before FROM o)
SELECT r.user_id, r.step, r.episode, r.episode_step,
       coalesce(p.before, CAST(list_transform(range(150), lambda i: 0.0) AS FLOAT[])) AS obs,
       a.di AS delta_intensity, a.dd AS delta_duration, r.reward, p.obs AS next_obs, r.episode_step = 100 AS terminated,
       sum(r.reward * pow(0.995, r.episode_step)) OVER (PARTITION BY r.user_id, r.episode ORDER BY r.step
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / pow(0.995, r.episode_step) AS return_to_go
FROM rewards r JOIN p USING (user_id, step) JOIN acts a USING (user_id, step)"""

CUMULATIVE_REWARD_SQL = "WITH " + STEP_FEATURES_CTES + """
SELECT user_id, step, episode, episode_step,
       sum(reward) OVER (PARTITION BY user_id, episode ORDER BY episode_step
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_reward
FROM rewards WHERE episode_step <= 100"""

EPISODE_RETURNS_SQL = "WITH " + STEP_FEATURES_CTES + """,
per AS (SELECT user_id, episode, sum(reward) AS episode_return, count(*) AS length FROM rewards GROUP BY ALL)
SELECT *, avg(episode_return) OVER () AS mean_return FROM per"""

STANDARDIZE_OBSERVATIONS_SQL = "WITH " + STEP_FEATURES_CTES + """,
st AS (SELECT *, avg(avg_hr) OVER () AS m1, var_pop(avg_hr) OVER () AS v1,
              avg(avg_step) OVER () AS m2, var_pop(avg_step) OVER () AS v2,
              avg(exertion) OVER () AS m3, var_pop(exertion) OVER () AS v3,
              avg(sleep_quality) OVER () AS m4, var_pop(sleep_quality) OVER () AS v4,
              avg(nutrition_score) OVER () AS m5, var_pop(nutrition_score) OVER () AS v5 FROM feat)
SELECT user_id, step,
  greatest(-10.0, least(10.0, (avg_hr - m1) / sqrt(v1 + 1e-8))) AS z_avg_hr,
  greatest(-10.0, least(10.0, (avg_step - m2) / sqrt(v2 + 1e-8))) AS z_avg_step,
  greatest(-10.0, least(10.0, (exertion - m3) / sqrt(v3 + 1e-8))) AS z_exertion,
  greatest(-10.0, least(10.0, (sleep_quality - m4) / sqrt(v4 + 1e-8))) AS z_sleep_quality,
  greatest(-10.0, least(10.0, (nutrition_score - m5) / sqrt(v5 + 1e-8))) AS z_nutrition_score
FROM st"""
