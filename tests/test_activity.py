import math

import pytest

from stridelake.operators import quality
from stridelake.plans import quality as quality_jobs
from tests.conftest import odd_dir, sf_dir
from tests.oracle import duck


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
def test_active_users_within_five_percent(spark, root):
    got = {r.day: r.active_users for r in quality_jobs.run_active_users_daily_approx(spark, root).collect()}
    exact = duck(root, "SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT user_id) AS n "
                       "FROM fitness_events WHERE event_ts IS NOT NULL GROUP BY 1")
    want = {r.day.date(): r.n for r in exact.itertuples()}
    assert got.keys() == want.keys()
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


@pytest.mark.parametrize("root", [sf_dir("0.01"), odd_dir()])
def test_heart_rate_percentiles_rank_error(spark, root):
    got = quality_jobs.run_heart_rate_percentiles_approx(spark, root).toPandas()
    hrs = duck(root, """
        WITH f AS (SELECT * FROM fitness_events QUALIFY row_number() OVER (PARTITION BY event_id
              ORDER BY CAST(split_part(entry_id, '-', 1) AS BIGINT), CAST(split_part(entry_id, '-', 2) AS BIGINT)) = 1)
        SELECT user_id, CAST(date_trunc('week', event_ts AT TIME ZONE 'UTC') AS DATE) AS week_start,
               list(heart_rate_bpm ORDER BY heart_rate_bpm) AS hr
        FROM f WHERE event_ts IS NOT NULL AND heart_rate_bpm IS NOT NULL GROUP BY ALL""")
    lists = {(r.user_id, r.week_start.date()): list(r.hr) for r in hrs.itertuples()}
    assert len(lists) == len(got)
    for r in got.itertuples():
        hr = lists[(r.user_id, r.week_start)]
        n = len(hr)
        assert r.n_readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(hr) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1), (q, v, n)
