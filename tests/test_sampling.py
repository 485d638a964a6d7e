import math

import pytest
from pyspark.sql import functions as F

from stridelake.operators import sampling
from stridelake.plans import activity
from stridelake.sources.tables import Tables
from tests.conftest import odd_dir, sf_dir


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
def test_sample_users_size_and_stability(spark, root):
    users = Tables(spark, root).users
    total = users.count()
    a = [r.user_id for r in sampling.sample_users(users, 10, seed=1).collect()]
    b = [r.user_id for r in sampling.sample_users(users, 10, seed=1).collect()]
    c = [r.user_id for r in sampling.sample_users(users, 10, seed=2).collect()]
    assert len(a) == len(set(a)) == min(10, total)
    assert sorted(a) == sorted(b)
    assert total <= 10 or sorted(a) != sorted(c)
    everyone = sampling.sample_users(users, total + 5, seed=3).count()
    assert everyone == total
    goal = users.where(F.col("goal_type").isNotNull()).first().goal_type
    filtered = sampling.sample_users(users, 1000, seed=3, goal_type=goal).collect()
    assert filtered and all(r.goal_type == goal for r in filtered)


@pytest.mark.parametrize("root", [sf_dir("0.1"), odd_dir()])
def test_sample_active_events_share(spark, root):
    fit = Tables(spark, root).fitness_events
    act = F.lower(F.trim("activity_type"))
    eligible = fit.where(act.isNotNull() & (act != "rest")).select("event_id").distinct().count()
    got = activity.run_sample_active_events(spark, root)
    kept = got.count()
    assert got.select("event_id").distinct().count() == kept
    assert abs(kept / eligible - 0.25) <= 3 * math.sqrt(0.25 * 0.75 / eligible)
    assert got.where(F.lower(F.trim("activity_type")) == "rest").count() == 0
