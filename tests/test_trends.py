import pytest

from stridelake.operators import trends
from stridelake.plans import activity
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
def test_activity_mix_matches_sql(spark, root):
    assert_same(activity.run_weekly_activity_mix(spark, root), duck(root, trends.WEEKLY_ACTIVITY_MIX_SQL),
                key=["user_id", "week_start", "activity"])


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
def test_sleep_regularity_matches_sql(spark, root):
    assert_same(activity.run_weekly_sleep_regularity(spark, root),
                duck(root, trends.WEEKLY_SLEEP_REGULARITY_SQL), key=["user_id", "week_start"], tol=1e-6)


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
def test_hr_zones_match_sql(spark, root):
    assert_same(activity.run_hr_zone_minutes_weekly(spark, root), duck(root, trends.HR_ZONE_MINUTES_WEEKLY_SQL),
                key=["user_id", "week_start", "zone"])
