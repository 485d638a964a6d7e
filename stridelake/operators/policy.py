"""Workout-adjustment policy: offline training from logged data and batch scoring.

Training is reward-weighted regression, a distributed offline alternative to
on-line policy-gradient training: each logged action is weighted by
``exp(advantage / temperature)``, where the advantage is the discounted
return-to-go within its episode minus the mean return at that episode
position, and one weighted linear regression per action dimension (Spark ML,
normal-equation solver: one distributed pass over the Gram matrix) maps the
150-value observation to the action. The fitted policy is a small table of
coefficients; scoring is a native dot product plus clipping to ``[-1, 1]``,
with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.agent import discounted_returns, feature_vector

ACTIONS = ["delta_intensity", "delta_duration"]


@dataclass
class LinearPolicy:
    """``action_k = clip(intercept_k + coefficients_k . obs, -1, 1)``."""

    intercepts: list[float]
    coefficients: list[list[float]]

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(a, float(b), [float(x) for x in w]) for a, b, w in zip(ACTIONS, self.intercepts, self.coefficients)],
            "action string, intercept double, coefficients array<double>")

    @classmethod
    def from_frame(cls, df: DataFrame) -> LinearPolicy:
        rows = {r.action: r for r in df.collect()}
        return cls([rows[a].intercept for a in ACTIONS], [list(rows[a].coefficients) for a in ACTIONS])


def _dot(obs: Column, weights: list[float]) -> Column:
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(obs, w, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda acc, x: acc + x)


def score_policy(observations: DataFrame, policy: LinearPolicy, obs_col: str = "obs") -> DataFrame:
    """Deterministic actions for every observation, each in ``[-1, 1]``."""
    out = observations
    for name, b, w in zip(ACTIONS, policy.intercepts, policy.coefficients):
        raw = _dot(F.col(obs_col), w) + F.lit(float(b))
        out = out.withColumn(name, F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)))
    return out


def action_envelopes(actions: DataFrame) -> DataFrame:
    """Actions as ``plan_updates`` envelopes: entry id ``<millis of the step>-<n>``,
    numbered within each millisecond, with user and step carried as fields."""
    from pyspark.sql import Window

    from stridelake.sources.envelopes import publish
    ms = F.unix_millis("event_ts")
    seq = F.row_number().over(Window.partitionBy(ms).orderBy("user_id", "step")) - 1
    rows = actions.select(F.concat(ms.cast("string"), F.lit("-"), seq.cast("string")).alias("entry_id"),
                          "user_id", F.col("step").cast("bigint"), *ACTIONS)
    return publish(rows, "plan_updates")


def training_rows(features_with_obs: DataFrame, scored: DataFrame, gamma: float = 0.995,
                  temperature: float = 1.0, max_log_weight: float = 5.0) -> DataFrame:
    """Logged (observation, action) pairs with reward-weighted-regression weights."""
    g = discounted_returns(scored, gamma)
    baseline = g.groupBy("episode_step").agg(F.avg("return_to_go").alias("_baseline"))
    adv = g.join(baseline, "episode_step")
    logw = F.least(F.greatest((F.col("return_to_go") - F.col("_baseline")) / temperature,
                              F.lit(-max_log_weight)), F.lit(max_log_weight))
    rows = adv.select("user_id", "step", *ACTIONS, F.exp(logw).alias("weight"))
    return rows.join(features_with_obs.select("user_id", "step", "obs"), ["user_id", "step"]) \
        .withColumn("features", feature_vector("obs"))


def train_policy(rows: DataFrame, reg_param: float = 1e-3) -> LinearPolicy:
    """One weighted least-squares fit per action dimension (distributed normal equations)."""
    from pyspark.ml.regression import LinearRegression
    intercepts, coefs = [], []
    for name in ACTIONS:
        model = LinearRegression(featuresCol="features", labelCol=name, weightCol="weight", solver="normal",
                                 regParam=reg_param, elasticNetParam=0.0).fit(rows)
        intercepts.append(float(model.intercept))
        coefs.append([float(x) for x in model.coefficients.toArray()])
    return LinearPolicy(intercepts, coefs)


def scaling_of(transitions: DataFrame) -> dict[str, list[float]]:
    """Mean and population variance of every observation value, the latter exactly 0 where the value never changes."""
    wanted = Summarizer.metrics("mean", "variance", "min", "max", "count").summary(feature_vector("obs"))
    found = transitions.select(wanted.alias("s")).select("s.*").first()
    constant = found["min"].toArray() == found["max"].toArray()
    variance = found["variance"].toArray() * (found["count"] - 1) / max(found["count"], 1)
    return {"means": found["mean"].toArray().tolist(), "variances": np.where(constant, 0.0, variance).tolist()}


def fit_coefficients(transitions: DataFrame, penalty: float = 0.01, clip: float = 10.0, epsilon: float = 1e-8) -> DataFrame:
    """``action, intercept, coefficients, n_rows, means, variances``: the policy that logged returns favour.

    Each logged action weighs e to the power of its advantage, which is its return
    compared with the mean at that place in an episode, in standard deviations of all
    returns. The coefficients minimise the weighted mean squared error plus ``penalty``
    times the sum of their squares, on scaled and clipped observation values. Tasks
    only add up products of the columns, so one small system of equations remains.
    An empty log gives a policy of zeros.
    """
    spark = transitions.sparkSession
    spread = transitions.agg(F.stddev_pop("return_to_go")).first()[0]
    if spread is None:
        return spark.createDataFrame([(a, 0.0, [], 0, [], []) for a in ACTIONS], FITTED)
    scaling = scaling_of(transitions)
    means, variances = (np.array(scaling[name]) for name in ("means", "variances"))
    usual = transitions.groupBy("episode_step").agg(F.avg("return_to_go").alias("usual"))
    advantage = (F.col("return_to_go") - F.col("usual")) / spread if spread else F.lit(0.0)
    rows = transitions.join(usual, "episode_step").select(F.exp(advantage).alias("weight"), "obs", *ACTIONS)
    width = len(means) + 1 + len(ACTIONS)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((width, width)), 0
        for batch in batches:
            x = batch.column("obs").flatten().to_numpy().reshape(batch.num_rows, -1)
            scaled = np.where(variances > 0, np.clip((x - means) / np.sqrt(variances + epsilon), -clip, clip), 0.0)
            table = np.column_stack([np.ones(len(x)), scaled, *(batch.column(name).to_numpy() for name in ACTIONS)])
            total += table.T @ (batch.column("weight").to_numpy()[:, None] * table)
            count += len(x)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width + 1)), pa.array(np.append(total.ravel(), float(count)))], ["place", "value"])

    summed = dict(rows.mapInArrow(products, "place long, value double").groupBy("place").sum("value").collect())
    total = np.array([summed[i] for i in range(width * width)]).reshape(width, width) / summed[0]
    n = len(means) + 1
    system = total[:n, :n] + penalty * np.diag([0.0] + [1.0] * (n - 1))
    solved = np.linalg.solve(system, total[:n, n:])
    solved[1:][variances == 0] = 0.0
    return spark.createDataFrame([(a, float(solved[0, i]), solved[1:, i].tolist(), int(summed[width * width]), scaling["means"], scaling["variances"])
                                  for i, a in enumerate(ACTIONS)], FITTED)


FITTED = "action string, intercept double, coefficients array<double>, n_rows long, means array<double>, variances array<double>"
