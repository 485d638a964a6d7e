import numpy as np
from pyspark.sql import functions as F

from stridelake.operators import agent, policy
from stridelake.plans import agent as agent_jobs
from tests.conftest import sf_dir


def test_score_matches_numpy(spark):
    rng = np.random.default_rng(3)
    obs = rng.normal(size=(20, 150)).astype("float32")
    pol = policy.LinearPolicy([0.1, -0.2], [list(rng.normal(size=150) * 0.1), list(rng.normal(size=150) * 0.1)])
    df = spark.createDataFrame([(i, [float(x) for x in o]) for i, o in enumerate(obs)], "i int, obs array<float>")
    got = {r.i: (r.delta_intensity, r.delta_duration) for r in policy.score_policy(df, pol).collect()}
    for i, o in enumerate(obs):
        want = np.clip(np.array(pol.coefficients) @ o.astype("float64") + np.array(pol.intercepts), -1, 1)
        assert np.allclose(got[i], want, atol=1e-9)


def test_train_recovers_a_linear_policy(spark):
    """Logged actions that follow a known linear rule are recovered by the weighted fit."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 150))
    w = np.zeros(150)
    w[0], w[7] = 0.3, -0.2
    rows = [(float(a), float(b), 1.0 + (i % 3), [float(v) for v in xi])
            for i, (xi, a, b) in enumerate(zip(x, x @ w + 0.1, x @ -w))]
    df = spark.createDataFrame(rows, "delta_intensity double, delta_duration double, weight double, obs array<double>")
    fitted = policy.train_policy(df.withColumn("features", agent.feature_vector("obs")), reg_param=0.0)
    assert abs(fitted.intercepts[0] - 0.1) < 1e-6 and abs(fitted.coefficients[0][0] - 0.3) < 1e-6
    assert abs(fitted.coefficients[1][7] - 0.2) < 1e-6


def test_saved_scaler_statistics_are_reused(spark, scratch_dir):
    import os
    path = os.path.join(scratch_dir, "scaler")
    z = agent_jobs.standardize_job(spark, sf_dir("0.01"), path)
    stats = agent.load_scaler(spark, path)
    assert stats.count() == 1 and len(stats.columns) == 2 * len(agent.FEATURES)
    want = agent_jobs.run_standardize_observations(spark, sf_dir("0.01"))
    assert z.exceptAll(want).count() == 0 and want.exceptAll(z).count() == 0
    assert z.where((F.abs("z_avg_hr") > 10) | (F.abs("z_avg_step") > 10)).count() == 0


def test_coefficients_are_the_exact_ridge_solution(spark):
    """Against one least-squares problem over all rows in memory."""
    log = agent_jobs.run_agent_transitions(spark, sf_dir("0.01"))
    rows = log.toPandas()
    x, g = np.array(rows.obs.tolist(), float), rows.return_to_go
    same = (x == x[0]).all(axis=0)
    z = np.where(same, 0, np.clip((x - x.mean(axis=0)) / np.sqrt(x.var(axis=0) + 1e-8), -10, 10))
    w = np.exp((g - g.groupby(rows.episode_step).transform("mean")) / g.std(ddof=0)).to_numpy()
    root = np.sqrt(w / w.sum())[:, None]
    penalty = np.sqrt(0.01) * np.eye(151)
    penalty[0] = 0
    for found in policy.fit_coefficients(log).collect():
        logged = np.append(rows[found.action] * root[:, 0], np.zeros(151))
        want = np.linalg.lstsq(np.vstack([np.column_stack([np.ones(len(z)), z]) * root, penalty]), logged, rcond=None)[0]
        assert np.allclose([found.intercept, *found.coefficients], want, atol=1e-9) and found.n_rows == len(rows)
        assert all(c == 0.0 for c, constant in zip(found.coefficients, same) if constant) and same.any()
        assert np.allclose(found.means, x.mean(axis=0)) and np.allclose(found.variances, x.var(axis=0))
    assert [r.n_rows for r in policy.fit_coefficients(log.limit(0)).collect()] == [0, 0]


def test_last_row_of_an_episode_returns_its_reward(spark):
    log = agent_jobs.run_agent_transitions(spark, sf_dir("0.01"))
    last = log.groupBy("user_id", "episode").agg(F.max_by(F.abs(F.col("return_to_go") - F.col("reward")), "step").alias("off"))
    assert last.where("off > 1e-12").count() == 0
