import pytest

from stridelake.operators.weekly import WEEKLY_SUMMARY_SQL
from stridelake.plans.reporting import run_weekly_summary
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
def test_weekly_summary_matches_sql(spark, root):
    assert_same(run_weekly_summary(spark, root), duck(root, WEEKLY_SUMMARY_SQL),
                key=["user_id", "week_start"])
