"""approx_mau against the exact distinct count, month by month."""

import os

import pytest

from compare import duck
from metricseal.plans import queries as q


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_approx_mau_within_two_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r.month_start: r.approx_active_users for r in q.approx_mau(spark, data_dir).collect()}
    exact = dict(
        duck(data_dir)
        .execute(
            "select cast(date_trunc('month', cast(event_ts as date)) as date), count(distinct user_id) "
            "from usage_events group by 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert (got[month] == 0) == (n == 0)
        assert abs(got[month] - n) <= 0.02 * n
